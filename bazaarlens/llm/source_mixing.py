"""Mixing sources to target weights by weighted sampling without replacement.

Every source has a target in words. Whole passes over a source come first;
what is left of its target is filled with documents in the order of their
Efraimidis-Spirakis keys ``-ln(u) / quality``, smallest first, where u is a
uniform number hashed from the document's id. Better documents tend to come
earlier, each document is drawn at most once per pass, and reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlens.llm.tables import documents, stored


@dataclass(frozen=True)
class MixParams:
    """Sources, in code point order with NULL last, take ``weights`` in turn.

    The mix holds ``share`` times the words of all documents; no source gives
    more than ``most_passes`` times its own. At most about
    ``bin_rows`` documents are sorted together, so a source of any size is
    spread over many tasks. Gaps that are too small for the next document are
    filled ``fill_rounds`` times.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    share: float = 1.5
    most_passes: float = 2.0
    bin_rows: int = 1_000_000
    fill_rounds: int = 2
    seed: int = 17


def source_targets(sources: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """Add ``target`` to a table of sources (source, source_size).

    The total is shared out by weight. Sources that would exceed their limit
    stop there, and their excess goes to the others by weight: with sources
    ordered by how soon they fill up, the common level is found in one pass.
    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in params.weights])
    place = (F.row_number().over(by_name) - 1) % len(params.weights) + 1
    table = sources.withColumn("weight", F.element_at(weights, place)).withColumn("most", params.most_passes * F.col("source_size"))
    everything = Window.partitionBy()
    fills = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    left = params.share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("level", left / open_weight)
    # The first source that stays below its limit at its level fixes the level for all that follow.
    first_open = F.first(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level")), ignorenulls=True)
    common = first_open.over(fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.coalesce(F.least(F.col("most"), common * F.col("weight")), F.col("most"))
    return table.withColumn("target", target).select("source", "source_size", "target")


def word_count(text: str = "text") -> Column:
    """Runs of characters other than space and the controls from tab to carriage return; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(rows: DataFrame, budget: str) -> DataFrame:
    """Mark as ``drawn`` the documents that fit into their source's budget, smallest key first.

    Sums run within bins of neighbouring keys; each bin starts from the total of the bins before it.
    """
    filled = rows.groupBy("source", "bin").agg(F.sum("open").alias("in_bin"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.select(
        F.col("source").alias("of_source"), F.col("bin").alias("of_bin"), F.coalesce(F.sum("in_bin").over(earlier), F.lit(0)).alias("before")
    )
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bin") == F.col("of_bin"))
    order = Window.partitionBy("source", "bin").orderBy("key", "doc_id", "size")
    upto = F.sum("open").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("upto", upto).join(filled, same)
    drawn = F.col("open").isNotNull() & (F.col("before") + F.col("upto") <= F.col(budget))
    return placed.withColumn("drawn", F.col("drawn") | drawn).drop("upto", "of_source", "of_bin", "before")


def mix_sources(sized: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """Decide how often the mix takes each document of ``sized`` (doc_id, source, size, quality).

    Returns doc_id, size, source_size, target, passes (how often the document
    is taken) and taken (its words in the mix). Documents are taken whole.
    Where the next one is too long for what is left of the target, later
    ones that fit fill the gap. Sizes of 0 add nothing. A quality that is
    NULL or not positive counts as 1. Rows that repeat an id are documents of
    their own.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    counts = totals.select(F.col("source").alias("of_source"), "n")
    # One row per source; once stored, its size is known and Spark can choose to broadcast it.
    sources = source_targets(totals, params).join(counts, F.col("source").eqNullSafe(F.col("of_source")))
    whole = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    sources = sources.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    sources = stored(sources.drop("of_source").withColumnRenamed("source", "of_source"), "sources")

    uniform = (F.pmod(F.xxhash64(F.lit(params.seed), F.col("doc_id"), F.col("source")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    rows = sized.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("key", -F.ln(uniform) / quality)
    rows = rows.select("doc_id", "source", "size", "source_size", "target", "whole", "rest", "key", F.lit(False).alias("drawn"))
    # Ranges of equally many rows, however the keys are spread.
    n_rows = sources.agg(F.sum("n")).first()[0] or 0
    bins = max(sized.sparkSession.sparkContext.defaultParallelism, ceil(n_rows / params.bin_rows))
    rows = stored(rows.repartitionByRange(bins, "source", "key", "doc_id", "size").withColumn("bin", F.spark_partition_id()), "keys")
    rows = stored(_draw(rows.withColumn("open", F.col("size")), "rest"), "drawn")
    for _ in range(params.fill_rounds):
        used = rows.groupBy("source").agg(F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0)).alias("used"))
        used = stored(used.withColumnRenamed("source", "of_source"), "used")
        gaps = rows.join(used, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("gap", F.col("rest") - F.col("used"))
        fits = F.when(~F.col("drawn") & (F.col("size") <= F.col("gap")), F.col("size"))
        rows = stored(_draw(gaps.drop("of_source", "used").withColumn("open", fits), "gap").drop("gap"), "drawn")
    passes = (F.col("whole") + F.col("drawn").cast("int")).cast("int")
    return rows.select("doc_id", "size", "source_size", "target", passes.alias("passes"), (passes * F.col("size")).alias("taken"))


def sized_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sizes and quality weights of documents: good ones weigh 2, bad ones 0.5, unlabelled ones 1."""
    counted = docs.select("doc_id", "source", word_count().alias("size"))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("mark"))
    weighed = counted.join(marks, "doc_id", "left")
    weight = F.when(F.col("mark") == 1, 2.0).when(F.col("mark") == 0, 0.5).otherwise(1.0)
    return stored(weighed.select("doc_id", "source", "size", weight.alias("quality")), "sizes")


def mixed_documents(docs: DataFrame, labels: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns.

    Rows that repeat an id are taken equally often.
    """
    passes = mix_sources(sized_documents(docs, labels), params).groupBy(F.col("doc_id").alias("of_doc")).agg(F.max("passes").alias("passes"))
    taken = stored(passes.where("passes > 0"), "passes").withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("passes"))))
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["of_doc"])).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    sized = sized_documents(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "passes")
