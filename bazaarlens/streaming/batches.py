"""Result tables of streams, kept in one folder per micro-batch.

A batch that runs again after a crash replaces its own folder, so its rows
count once, and readers see finished folders only.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


class BatchFolders:
    """Parquet folders ``<path>/<kind>=<batch id>``, all with one schema (DDL text)."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._made: set[tuple[str, int]] = set()

    def _hadoop(self, path: str):
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}={batch_id}"

    def finished(self, kind: str) -> list[int]:
        """Ids of the batches whose folder is complete, ascending."""
        root, fs = self._hadoop(self.path)
        if not fs.exists(root):
            return []
        names = [(status.getPath(), re.fullmatch(rf"{kind}=(\d+)", status.getPath().getName())) for status in fs.listStatus(root)]
        return sorted(int(name[1]) for place, name in names if name and fs.exists(place.suffix("/_SUCCESS")))

    def read(self, kind: str, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self.folder(kind, i) for i in batch_ids])

    def write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.folder(kind, batch_id))
        self._made.add((kind, batch_id))

    def forget(self, kind: str, below: int) -> None:
        """Delete the folders of earlier batches, as far as this object wrote them."""
        for made in [m for m in self._made if m[0] == kind and m[1] < below]:
            place, fs = self._hadoop(self.folder(*made))
            fs.delete(place, True)
            self._made.remove(made)

    def check_progress(self, checkpoint_path: str) -> None:
        """Refuse to start a new stream over the results of another one."""
        place, fs = self._hadoop(checkpoint_path)
        if not fs.exists(place) and fs.exists(self._hadoop(self.path)[0]):
            raise ValueError(f"{self.path} holds the results of a stream whose progress is not at {checkpoint_path}")


class SnapshotTable(BatchFolders):
    """A table written whole by every batch; readers get the newest."""

    def before(self, batch_id: int) -> DataFrame:
        """The table as it stood when this batch began."""
        return self.read("batch", [i for i in self.finished("batch") if i < batch_id][-1:])

    def current(self) -> DataFrame:
        return self.read("batch", self.finished("batch")[-1:])

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write the table anew. The one before stays for its readers and for a replay."""
        self.write(df, "batch", batch_id)
        self.forget("batch", batch_id - 1)
