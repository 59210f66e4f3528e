"""Where jobs write: a folder every executor can reach.

Jobs that write tables take an explicit output folder. When a caller has none,
``shared_dir`` derives one from the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for lineage cuts. It is read from the session;
only a local-mode session without one gets a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``); this raises
    otherwise. A local-mode session, whose one machine is the whole cluster,
    gets a fresh folder of its own when none is set.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="bazaarlens-")
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: give the session a folder that every "
                "executor can reach (for example on the cluster's shared file system)"
            )
        sc.setCheckpointDir(root)
    return root or sc.getCheckpointDir()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A new sub-folder of the shared checkpoint folder for one run's output.

    Every call gives another folder, so a run never replaces what an earlier
    or concurrent one wrote.
    """
    return os.path.join(checkpoint_root(spark), "bazaarlens", *parts, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(tables: dict[str, DataFrame], out_dir: str, parallelism: int = 4) -> dict[str, DataFrame]:
    """Write independent tables to ``<out_dir>/<name>``, several at a time.

    Each write is its own Spark job; submitting a few from separate threads
    keeps executors busy while one job waits on its last tasks. The threads
    inherit the caller's job group and scheduler pool. Returns the written
    tables, read back.
    """
    if not tables:
        return {}
    session = next(iter(tables.values())).sparkSession
    write = inheritable_thread_target(session)(write_table)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(write, df, os.path.join(out_dir, name)) for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}
