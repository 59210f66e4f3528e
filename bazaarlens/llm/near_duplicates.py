"""Near-duplicate documents: similar sets of word shingles, found by MinHash signatures.

Every distinct shingle set gets a signature of short MinHash values. Two
similar sets disagree in few of them, so similar pairs are found by a
multi-index Hamming join: the signature is split into chunks, and if two
signatures differ in at most ``distance`` values, some chunk of theirs differs
in at most ``distance // chunks`` (pigeonhole). Leaving out each possible
choice of that many values from each chunk gives keys of which such a pair
shares at least one. Every pair within the distance therefore meets, and each
link is then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.components import connected_components
from bazaarlens.llm.tables import documents, map_batches, stored
from bazaarlens.llm.words import column_bytes, counts_per_row, find_words, mix, slices, windows


@dataclass(frozen=True)
class NearDuplicateParams:
    """``percent``: similarity (shared shingles per hundred of the union) from which documents are linked.

    A signature has ``values`` numbers of ``bits`` bits. At 85 percent
    similarity each differs with a chance of 0.15, so more than ``distance``
    of 16 differ for about one pair in a thousand; most of those still share
    a key by chance. ``sketch`` is the size, in 64-bit numbers, of the bit
    sketch that rules out pairs before their sets are compared.
    """

    percent: int = 85
    shingle: int = 5
    values: int = 16
    bits: int = 16
    chunks: int = 4
    distance: int = 7
    sketch: int = 16


def shingle_sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, sorted: (hashes, offsets of the rows).

    Words are lower-cased (A-Z only). A text with fewer words than ``size``
    is one shingle as a whole; one without words has none.
    """
    words = find_words(column_bytes(batch.column("text")), fold_case=True)
    counts = np.diff(words.first)
    hashes, at = windows(words, size)
    first = np.searchsorted(at, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        whole = np.uint64(counts[row])
        for h in words.hashes[words.first[row] : words.first[row + 1]]:
            whole = mix(np.array([whole ^ h]))[0]
        sets[row] = np.array([whole])
    offsets = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=offsets[1:])
    return np.concatenate(sets), offsets


def _signer(params: NearDuplicateParams):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, params.values + 3, dtype=np.uint64))
        for batch in slices(batches):
            hashes, offsets = shingle_sets(batch, params.shingle)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            columns = {"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes)}
            ids = np.zeros((len(sizes), 2), np.uint64)
            signatures = np.zeros((len(sizes), params.values), np.int32)
            if len(full):
                for k in range(2):  # two sums over all shingles identify the set
                    ids[full, k] = np.add.reduceat(mix(hashes ^ seeds[k]), offsets[full])
                for k in range(params.values):
                    low = np.minimum.reduceat(mix(hashes ^ seeds[k + 2]), offsets[full])
                    signatures[full, k] = mix(low) & np.uint64((1 << params.bits) - 1)
            names = pa.array([x.tobytes() if n else None for x, n in zip(ids, sizes)], pa.binary())
            flat = pa.array(signatures.ravel())
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * params.values)
            yield pa.RecordBatch.from_pydict(columns | {"set_id": names, "signature": pa.ListArray.from_arrays(ends, flat)})

    return sign


def _shingler(params: NearDuplicateParams):
    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = 64 * params.sketch
        for batch in slices(batches):
            hashes, offsets = shingle_sets(batch, params.shingle)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            uses = np.bincount(rows * bits + (mix(hashes) % np.uint64(bits)).astype(np.int64), minlength=batch.num_rows * bits)
            sketches = np.packbits((uses & 1).astype(bool), bitorder="little").view(np.int64)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * params.sketch
            columns = {"set_id": batch.column("set_id")}
            columns["sketch"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(sketches))
            columns["shingles"] = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_pydict(columns)

    return shingle


def chunk_keys(signature: Column, params: NearDuplicateParams) -> Column:
    """The index keys of a signature: each chunk without each choice of differing values."""
    bounds = [round(k * params.values / params.chunks) for k in range(params.chunks + 1)]
    errors = params.distance // params.chunks
    keys = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        for kept in combinations(range(start, end), end - start - errors):
            keys.append(F.xxhash64(F.lit(len(keys)), *[signature[i] for i in kept]))
    return F.array(*keys)


def _near_in_size(params: NearDuplicateParams) -> Column:
    """Sets whose sizes differ too much cannot be similar enough."""
    return 100 * F.least("n_a", "n_b") >= params.percent * F.greatest("n_a", "n_b")


def _confirmed(pairs: DataFrame, sets: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """The pairs (a, b, n_a, n_b) that are similar on their full shingle sets."""
    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(one, "a").join(two, "b").withColumn("both", F.size(F.array_intersect("of_a", "of_b")))
    return both.where(100 * F.col("both") >= params.percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def _pairs_with_hubs(shared: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """Hold all sets under a key against one hub.

    Of several edited copies, the one nearest to their common origin shares
    most keys, so the set with the most neighbours is the hub.
    """
    central = shared.groupBy("set_id").agg(F.sum("uses").alias("rank"))
    placed = shared.join(central, "set_id")
    hubs = placed.groupBy("key").agg(F.max(F.struct("rank", "set_id", "n")).alias("hub"))
    pairs = placed.join(hubs, "key").where("set_id != hub.set_id")
    pairs = pairs.select(F.col("hub.set_id").alias("a"), F.col("set_id").alias("b"), F.col("hub.n").alias("n_a"), F.col("n").alias("n_b"))
    return pairs.where(_near_in_size(params)).distinct()


def _pairs_across(shared: DataFrame, parts: DataFrame, sets: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """All possible links between sets that share a key but no component.

    A sketch holds, for each of its bits, whether an odd number of the set's
    shingles falls on it. Two sketches differ in no more bits than their sets
    differ in shingles, so a pair whose sketches differ in too many cannot be
    similar enough and is passed over within the join. Each other pair comes
    out once, at the smallest key it shares.
    """
    placed = shared.join(parts, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    spans = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(spans.where("low != high").select("key"), "key")
    own = placed.groupBy("set_id").agg(F.collect_list("key").alias("keys")).join(sets.select("set_id", "sketch"), "set_id")
    placed = stored(placed.select("key", "set_id", "n", "component").join(own, "set_id"), "open_keys")
    one, two = (placed.select("key", *[F.col(c).alias(f"{c}_{x}") for c in placed.columns if c != "key"]) for x in "ab")
    differ = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(params.sketch)), F.lit(0))
    most = (100 - params.percent) * (F.col("n_a") + F.col("n_b"))  # shingles in one set only, times 100 + percent
    first = F.array_min(F.array_intersect("keys_a", "keys_b")) == F.col("key")
    near = (F.col("set_id_a") < F.col("set_id_b")) & (F.col("component_a") != F.col("component_b")) & _near_in_size(params)
    met = one.join(two, "key").where(near & ((100 + params.percent) * differ <= most) & first)
    return met.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"), "n_a", "n_b")


def near_duplicates(docs: DataFrame, params: NearDuplicateParams = NearDuplicateParams()) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets are similar, directly or through others.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id of its group) and kept (whether it is that document).
    Texts that are NULL, empty or blank have no shingles and stand alone.
    Rows without doc_id join groups but do not name them; in a group without
    any doc_id, component_id is NULL and kept is true. Equal sets are folded
    into one before the search, so copies cost nothing there.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    signed = stored(
        map_batches(rows, _signer(params), f"doc_id {id_type}, n_shingles long, set_id binary, signature array<int>"), "signatures"
    )
    sets = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")
    )
    keys = sets.select(F.explode(chunk_keys(F.col("signature"), params)).alias("key"), "set_id", "n")
    used = keys.groupBy("key").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = stored(keys.join(used, "key"), "shared_keys")
    met = shared.select("set_id").distinct()
    texts = rows.join(sets.join(met, "set_id").select("doc_id", "set_id"), "doc_id")
    shingles = stored(map_batches(texts, _shingler(params), "set_id binary, sketch array<long>, shingles array<long>"), "shingles")
    links = stored(_confirmed(_pairs_with_hubs(shared, params), shingles, params), "links")
    parts = connected_components(links).withColumnRenamed("node", "set_id")
    more = stored(_confirmed(_pairs_across(shared, parts, shingles, params), shingles, params), "links")
    parts = connected_components(links.unionAll(more)).withColumnRenamed("node", "set_id")

    named = sets.join(parts, "set_id").select("set_id", "component", "doc_id")
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = sets.select("set_id", "doc_id").join(named.join(names, "component").select("set_id", "component_id"), "set_id", "left")
    found = found.select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    alone = signed.where("set_id IS NULL").withColumn("component_id", F.col("doc_id"))
    grouped = signed.where("set_id IS NOT NULL").join(found, "set_id").select(*alone.columns).unionAll(alone)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return grouped.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, params: NearDuplicateParams = NearDuplicateParams()) -> DataFrame:
    """Keep one document of each group, with all its columns.

    Rows without doc_id stay. Rows that repeat an id stay if one of them is kept.
    """
    verdicts = near_duplicates(docs, params).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return docs.join(verdicts.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents below ``base_dir``."""
    return near_duplicates(documents(spark, base_dir))
