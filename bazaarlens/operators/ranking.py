"""Orderings, top-k and positional ranks.

Top-k keeps the k best rows per partition before anything moves
(``TakeOrderedAndProject``), so no task ever holds more than k rows per input
partition. Ranking every row of a large table is a distributed sort followed
by per-partition offsets, never a window without a partition key, which
would pull the whole table into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.plans.output import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str) -> DataFrame:
    """The first ``k`` rows under ``order`` (all rows if fewer), with ranks 1..k.

    ``order`` must be a total order (end it with a key) so ranks are
    deterministic. The rank window runs over at most ``k`` rows.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order))).orderBy(
        rank_col
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, with ranks 1..k per group.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so at most k rows per group leave each map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Every row with its position 1..n under ``order``, returned in that order.

    The rows are range-partitioned and sorted, tagged with an id that holds
    the partition index and the row's place in it, and materialised once with
    ``checkpoint()`` (under the session's ``spark.checkpoint.dir``) so the
    tags cannot change between the two reads below. Per-partition row counts
    (one row per partition) are turned into starting offsets and joined back.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright("_pos", _PARTITION_SHIFT)
    tagged = tagged.withColumns(
        {"_part": part, "_row": F.col("_pos") - F.shiftleft(part, _PARTITION_SHIFT)}
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, cumulated in one small task.
    offsets = sizes.select(
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_row") + 1).cast("int")
    )
    return ranked.drop("_pos", "_part", "_row", "_offset").orderBy(rank_col)
