"""Reading the corpus and cutting lineage through tables that every executor can reach."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bazaarlens.llm.words import text_slices

MOST_BITMAPS = 1 << 16
"""Bitmaps of 4 KB, for 32,768 ids each, that are broadcast at most."""
_PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table below ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without one gets its own."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="bazaarlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table of this run in the shared folder."""
    return os.path.join(_shared_root(spark), "bazaarlens-llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    What follows starts from the stored rows: nothing is computed twice, and
    a lost executor costs only the tasks it was running.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _put_on_workers_path(spark: SparkSession) -> None:
    """Let Python workers import this package.

    A cluster gets the package through ``--py-files``; a local session may
    have been started from another folder.
    """
    settings = spark.sparkContext.environment
    if _PACKAGE_ROOT not in settings.get("PYTHONPATH", "").split(os.pathsep):
        settings["PYTHONPATH"] = os.pathsep.join(filter(None, [_PACKAGE_ROOT, settings.get("PYTHONPATH")]))


def map_batches(df: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with a function of this package."""
    _put_on_workers_path(df.sparkSession)
    return df.mapInArrow(function, schema)


def with_text_column(df: DataFrame, name: str, function: Callable[[pa.Array], pa.Array], kind: str) -> DataFrame:
    """Add (or replace) a column computed from the whole ``text`` column, slice by slice.

    ``function`` gets Arrow arrays of texts of a few megabytes. Other columns
    stay in Spark, whatever their names and types.
    """
    _put_on_workers_path(df.sparkSession)

    def apply(texts: pa.Array) -> pa.Array:
        parts = [function(part) for part in text_slices(texts)]
        return pa.concat_arrays(parts) if parts else function(texts)

    return df.withColumn(name, F.arrow_udf(apply, kind)(F.col("text").cast("string")))


def free_name(df: DataFrame, name: str = "held") -> str:
    """``name`` with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def with_text_columns(df: DataFrame, function: Callable[[pa.Array], pa.StructArray], fields: dict[str, str]) -> DataFrame:
    """Like ``with_text_column``, for several columns (name and type) that ``function`` returns as one struct."""
    held = free_name(df)
    struct = with_text_column(df, held, function, f"struct<{','.join(f'{name}:{kind}' for name, kind in fields.items())}>")
    return struct.withColumns({name: F.col(f"{held}.{name}") for name in fields}).drop(held)


def with_membership(df: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Add the boolean column ``name``: whether a row's doc_id is among those of ``ids``. NULL never is.

    Ids are sent to the rows as bitmaps, so no text is moved. Where the ids are
    no whole numbers, or too scattered for that, rows are joined with them.
    """
    wanted = ids.where("doc_id IS NOT NULL").select("doc_id")
    bucket = F.bitmap_bucket_number("doc_id")
    whole = all(isinstance(t.schema["doc_id"].dataType, IntegralType) for t in (df, ids))
    if not whole or wanted.select(bucket).distinct().count() > MOST_BITMAPS:
        return df.join(wanted.distinct().withColumn(name, F.lit(True)), "doc_id", "left").fillna(False, [name])
    place, held = free_name(df, "id_range"), free_name(df, "id_bits")
    bitmaps = wanted.groupBy(bucket.alias(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position("doc_id")).alias(held))
    position = F.bitmap_bit_position("doc_id")
    byte = F.conv(F.hex(F.substring(held, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    member = F.coalesce(F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1, F.lit(False))
    return df.withColumn(place, bucket).join(F.broadcast(bitmaps), place, "left").withColumn(name, member).drop(place, held)
