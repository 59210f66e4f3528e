"""What each filter of a chain removes, in every order the filters can be applied.

Documents count only by which filters they fail, so a corpus becomes a small
table of failure masks per part. The step at which an order removes a mask is
a min-plus product: over all filters, the least of the filter's position in
the order plus 0 where the mask fails it, or infinity where it passes. Counts
are scattered to these steps for all orders at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlens.llm.tables import documents, map_batches, with_text_column
from bazaarlens.llm.words import column_bytes, counts_per_row, find_words

PARTS_AT_ONCE = 500


@dataclass(frozen=True)
class TextFilterParams:
    """Limits of the text filters, in the order of their letters."""

    min_words: int = 50
    min_distinct_percent: int = 65
    max_capitals_percent: int = 5
    symbols: str = "#$%&*|"


TEXT_FILTERS = "ABCDE"
"""Too few words, too few distinct words, too many capitals, symbols, a copy of an earlier text."""


class RemovalSteps:
    """For all failure masks and all orders of some filters: who is removed when."""

    def __init__(self, filters: str) -> None:
        n = len(filters)
        self.orders = np.array(list(permutations(range(n))))
        self.names = ["".join(filters[f] for f in order) for order in self.orders]
        position = np.argsort(self.orders, axis=1)  # the inverse permutations: when each filter has its turn
        fails = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(bool)
        never = np.where(fails, 0, n)
        self.removed_at = np.minimum((never[:, None, :] + position[None]).min(axis=2), n)  # mask by order; n: kept
        steps, at = np.arange(n), self.removed_at[:, :, None]
        self.removed = at == steps
        self.kept = at > steps
        self.redundant = fails[:, self.orders] & (at < steps)

    def counts(self, indicator: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the weights (part by mask) of all masks that the indicator (mask by order by step) marks."""
        return (weights @ indicator.reshape(len(indicator), -1).astype(np.int64)).reshape(len(weights), *indicator.shape[1:])


def audit_filters(failures: DataFrame, filters: str, weights: dict[str, str]) -> DataFrame:
    """Count what every step of every order of ``filters`` does to each part.

    ``failures`` has part, mask (bit i set: fails the i-th filter), n (documents
    of this kind) and columns of further counts among them; ``weights`` names
    these and the result columns for what is lost of them.

    Returns, for each part, order and step (from 1): kept after the step,
    removed by it, redundant (failing its filter but removed before),
    unique_fails (failing its filter only), the lost weights, and shapley (what
    the filter removes, summed over all orders). Parts without documents have
    no rows. Seven filters at most, as the orders grow with the factorial.
    """
    if not 1 <= len(filters) <= 7 or len(set(filters)) < len(filters):
        raise ValueError("name one to seven different filters by a letter each")
    sums = [F.sum(c).cast("long").alias(c) for c in ("n", *weights)]
    masks = failures.groupBy("part", "mask").agg(*sums)
    parts = masks.groupBy("part").agg(*[F.collect_list(c).alias(c) for c in ("mask", "n", *weights)])  # a row per mask at most

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = RemovalSteps(filters)
        n_orders, n = steps.orders.shape
        for batch in batches:
            for first in range(0, batch.num_rows, PARTS_AT_ONCE):
                own = batch.slice(first, PARTS_AT_ONCE)
                lists = own.column("mask")
                rows = np.repeat(np.arange(len(own)), np.diff(lists.offsets.to_numpy()))
                counted = {}
                for name in ("n", *weights):
                    counted[name] = np.zeros((len(own), 1 << n), np.int64)
                    counted[name][rows, lists.flatten().to_numpy()] = own.column(name).flatten().to_numpy()
                removed = steps.counts(steps.removed, counted["n"])
                total = np.zeros((len(own), n), np.int64)  # per filter, over all orders
                for order in range(n_orders):
                    total[:, steps.orders[order]] += removed[:, order]
                columns = {
                    "kept": steps.counts(steps.kept, counted["n"]),
                    "removed": removed,
                    "redundant": steps.counts(steps.redundant, counted["n"]),
                    "unique_fails": counted["n"][:, 1 << steps.orders],
                    **{lost: steps.counts(steps.removed, counted[name]) for name, lost in weights.items()},
                    "shapley": total[:, steps.orders],
                }
                keys = {
                    "part": own.column("part").take(pa.array(np.repeat(np.arange(len(own)), n_orders * n))),
                    "filter_order": pa.array(np.tile(np.repeat(steps.names, n), len(own)).tolist()),
                    "step": pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(own) * n_orders)),
                }
                yield pa.RecordBatch.from_pydict(keys | {name: pa.array(c.reshape(-1)) for name, c in columns.items()})

    counts = ["kept", "removed", "redundant", "unique_fails", *weights.values(), "shapley"]
    return map_batches(parts, audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts))


def text_failures(texts: pa.Array, params: TextFilterParams) -> pa.Array:
    """Masks of the filters that look at one text alone (the first four)."""
    text = column_bytes(texts)
    words = find_words(text)
    n_words = np.diff(words.first)
    order = np.lexsort((words.hashes, words.rows()))
    hashes = words.hashes[order]
    new = np.ones(len(hashes), np.int64)
    new[1:] = hashes[1:] != hashes[:-1]
    new[words.first[:-1][n_words > 0]] = 1
    distinct = counts_per_row(words.first, new)
    characters = counts_per_row(text.offsets, (text.data & 0xC0) != 0x80)
    capitals = counts_per_row(text.offsets, (text.data >= ord("A")) & (text.data <= ord("Z")))
    symbols = counts_per_row(text.offsets, np.isin(text.data, np.frombuffer(params.symbols.encode("ascii"), np.uint8)))
    failed = [
        n_words < params.min_words,
        100 * distinct < params.min_distinct_percent * n_words,
        100 * capitals > params.max_capitals_percent * characters,
        symbols > 0,
    ]
    return pa.array(sum(f.astype(np.int64) << i for i, f in enumerate(failed)))


def count_failures(docs: DataFrame, labels: DataFrame, params: TextFilterParams = TextFilterParams()) -> DataFrame:
    """How many documents of each source fail which text filters: part, mask, n, good and toxic.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic;
    other columns are ignored. A NULL text counts as empty, a NULL source as
    "". Copies fail the last filter if a smaller doc_id has the same text;
    rows without an id neither fail it nor make others fail. A document is good
    or toxic if any label row of its id says so.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    masks = with_text_column(rows, "mask", lambda texts: text_failures(texts, params), "long")
    slim = masks.select("doc_id", "part", "mask", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    marked = slim.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Copies are counted before they meet: per document, then per kind of document with the same text.
    kind = ["digest", "part", "mask", "good", "toxic"]
    per_id = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    lead = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("lead")
    without_id = F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("without_id")
    kinds = per_id.groupBy(*kind).agg(F.sum("n").alias("n"), lead, without_id)
    first = F.min("lead.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("without_id") + F.when(F.col("lead.doc_id") == first, F.col("lead.n")).otherwise(0)
    split = kinds.withColumn("originals", originals).select(
        "part",
        "good",
        "toxic",
        F.explode(
            F.array(
                F.struct(F.col("mask"), F.col("originals").alias("n")),
                F.struct(F.col("mask").bitwiseOR(F.lit(1 << 4)).alias("mask"), (F.col("n") - F.col("originals")).alias("n")),
            )
        ).alias("kind"),
    )
    counted = split.select("part", "kind.*", *[(F.col(c) * F.col("kind.n")).alias(c) for c in ("good", "toxic")])
    return counted.where("n > 0")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from each source, in all 120 orders."""
    failures = count_failures(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))
    return audit_filters(failures, TEXT_FILTERS, {"good": "good_lost", "toxic": "toxic_lost"})
