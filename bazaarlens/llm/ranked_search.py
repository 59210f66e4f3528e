"""Exact top-k search by BM25 over an inverted index in shards, with block-max pruning.

A shard indexes a few thousand documents. For a query, terms that few
documents of the shard use are added up from their postings. What the frequent
terms can still add is bounded by their greatest weights within each block of
documents. Only blocks that could hold a document as good as the query's
current k-th best are scored in full, so the results are exactly those of
scoring everything. Document frequencies and lengths are those of the whole corpus,
which makes scores of different shards comparable when they are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlens.llm.tables import documents, map_batches, new_folder, stored
from bazaarlens.llm.words import column_bytes, find_words, slices


@dataclass(frozen=True)
class SearchParams:
    """``k`` results per query; ``saturation`` and ``length_weight`` are BM25's k1 and b.

    A term counts as frequent in a shard if over one in ``frequent`` of its
    documents use it. Queries are handled ``query_block`` at a time.
    """

    k: int = 10
    saturation: float = 1.2
    length_weight: float = 0.75
    frequent: int = 10
    block: int = 64
    query_block: int = 3000


SHARD_BYTES, SHARD_ROWS = 4_000_000, 2000
"""Text and documents of a shard at most: a table of all its documents by all queries of a block must fit in memory."""
INDEX_SCHEMA = "doc_ids array<long>, n_words long, lengths binary, terms binary, uses binary, docs binary, counts binary"


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard: its terms in order, and the documents and counts of each."""
    for batch in slices(batches, SHARD_BYTES, SHARD_ROWS):
        words = find_words(column_bytes(batch.column("text")), fold_case=True)
        rows = words.rows()
        order = np.lexsort((rows, words.hashes))
        terms, docs = words.hashes[order], rows[order]
        new = np.ones(len(terms), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])
        at = np.flatnonzero(new)
        counts = np.diff(np.append(at, len(terms)))
        own, uses = np.unique(terms[at], return_counts=True)
        arrays = (np.diff(words.first), own, uses, docs[at], counts)
        kinds = ("<u4", "<u8", "<u4", "<u4", "<u4")
        ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id"))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(rows)]), *[pa.array([a.astype(k).tobytes()], pa.binary()) for a, k in zip(arrays, kinds)]],
            names=["doc_ids", "n_words", "lengths", "terms", "uses", "docs", "counts"],
        )


def _query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = find_words(column_bytes(batch.column("text")), fold_case=True)
        sets = [np.unique(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
        ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(s) for s in sets])
        terms = np.concatenate(sets).view(np.int64)
        yield pa.RecordBatch.from_pydict({"query_id": pa.array(ids, pa.int64()), "term": pa.array(terms)})


def _term_uses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, uses in zip(batch.column("terms"), batch.column("uses")):
            found = np.frombuffer(terms.as_buffer(), "<i8"), np.frombuffer(uses.as_buffer(), "<u4").astype(np.int64)
            yield pa.RecordBatch.from_pydict({"term": pa.array(found[0]), "uses": pa.array(found[1])})


@dataclass
class Queries:
    """A block of queries: entry i says that query ``rows[i]`` gives term ``terms[i]`` the weight ``weights[i]``."""

    ids: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class Searcher:
    """Runs a block of queries over one shard after another, keeping the best k of each."""

    def __init__(self, queries: Queries, mean_length: float, params: SearchParams) -> None:
        self.queries, self.mean_length, self.params = queries, mean_length, params
        self.scores = np.full((len(queries.ids), params.k), -np.inf)
        self.found = np.full((len(queries.ids), params.k), np.iinfo(np.int64).max)

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, uses: np.ndarray, docs: np.ndarray, counts: np.ndarray) -> None:
        q, p, n = self.queries, self.params, len(doc_ids)
        norm = p.saturation * (1 - p.length_weight + p.length_weight * lengths / self.mean_length)
        weights = counts * (p.saturation + 1) / (counts + norm[docs])
        place = np.minimum(np.searchsorted(terms, q.terms), max(len(terms) - 1, 0))
        hit = np.flatnonzero(terms[place] == q.terms) if len(terms) else np.empty(0, np.int64)
        place, first = place[hit], np.cumsum(uses) - uses
        common = uses[place] * p.frequent > n

        # Rare terms: add up all their postings.
        rare, term = hit[~common], place[~common]
        size = uses[term]
        at = np.arange(size.sum()) + np.repeat(first[term] - (np.cumsum(size) - size), size)
        cells = np.repeat(q.rows[rare] * n, size) + docs[at]
        partial = np.bincount(cells, np.repeat(q.weights[rare], size) * weights[at], len(q.ids) * n).reshape(-1, n)

        # Frequent terms: a table of their weights, and the greatest of each block.
        used, column = np.unique(place[common], return_inverse=True)
        table = np.zeros((len(used), -(-n // p.block) * p.block))
        for row, term in enumerate(used):
            own = slice(first[term], first[term] + uses[term])
            table[row, docs[own]] = weights[own]
        asked = np.zeros((len(q.ids), len(used)))
        asked[q.rows[hit[common]], column] = q.weights[hit[common]]
        bounds = asked @ table.reshape(len(used), -1, p.block).max(axis=2) if len(used) else np.zeros((len(q.ids), table.shape[1] // p.block))

        # Block by block, score the queries whose best could still enter their top k there.
        for number, start in enumerate(range(0, n, p.block)):
            part = slice(start, min(start + p.block, n))
            best = partial[:, part].max(axis=1) + bounds[:, number] * (1 + 1e-9) + 1e-6
            rows = np.flatnonzero(best >= self.scores[:, -1])
            scores = np.round(partial[rows, part] + asked[rows] @ table[:, part], 6)
            row, column = np.nonzero((scores > 0) & (scores >= self.scores[rows, -1:]))
            self._merge(rows[row], doc_ids[part][column], scores[row, column])

    def _merge(self, rows: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored documents of queries ``rows`` into the best k; of equal scores the smaller doc_id comes first."""
        k, touched = self.params.k, np.unique(rows)
        rows = np.concatenate([rows, np.repeat(touched, k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        doc_ids = np.concatenate([doc_ids, self.found[touched].ravel()])
        order = np.lexsort((doc_ids, -scores, rows))
        rows = rows[order]
        best = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        self.scores[touched] = scores[best].reshape(-1, k)
        self.found[touched] = doc_ids[best].reshape(-1, k)


def _search_shards(shared, mean_length: float, params: SearchParams):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(shared.value, mean_length, params)
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("doc_ids")[row].values.to_numpy(zero_copy_only=False)
                names = (("lengths", "<u4"), ("terms", "<u8"), ("uses", "<u4"), ("docs", "<u4"), ("counts", "<u4"))
                arrays = [np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in names]
                arrays = [a if a.dtype == np.uint64 else a.astype(np.int64) for a in arrays]
                searcher.add(ids, *arrays)
        good = searcher.scores > 0
        queries = np.repeat(shared.value.ids, good.sum(axis=1))
        yield pa.RecordBatch.from_pydict(
            {"query_id": pa.array(queries), "doc_id": pa.array(searcher.found[good]), "score": pa.array(searcher.scores[good])}
        )

    return search


def search(docs: DataFrame, is_query: Column, params: SearchParams = SearchParams()) -> DataFrame:
    """Find the ``k`` documents of ``docs`` (doc_id, text) that match each query best.

    Queries are the rows where ``is_query`` holds; each asks for the distinct
    words of its whole text and may find itself. Returns query_id, rank,
    doc_id and score. Equal scores are ordered by doc_id. Documents without a
    common word are not found, so queries without words find nothing. Rows
    without doc_id are left out.
    """
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), is_query.alias("asks"))
    index = stored(map_batches(rows.select("doc_id", "text"), _index, INDEX_SCHEMA), "index")
    totals = index.agg(F.sum(F.size("doc_ids")).alias("n"), F.sum("n_words").alias("words")).first()
    mean_length = max((totals.words or 0) / max(totals.n or 0, 1), 1.0)
    uses = map_batches(index.select("terms", "uses"), _term_uses, "term long, uses long").groupBy("term").agg(F.sum("uses").alias("uses"))
    weight = F.log(1 + ((totals.n or 0) - F.col("uses") + 0.5) / (F.col("uses") + 0.5))
    asked = map_batches(rows.where("asks").select("doc_id", "text"), _query_terms, "query_id long, term long").distinct()
    n_queries = rows.where("asks").count()
    blocks = -(-n_queries // params.query_block)
    block = F.pmod(F.xxhash64("query_id"), F.lit(max(blocks, 1))).cast("int")
    asked = stored(asked.join(uses, "term").select("query_id", "term", weight.alias("weight"), block.alias("block")), "queries")

    path = new_folder(docs.sparkSession, "matches")
    schema = "query_id long, doc_id long, score double"
    for number in range(max(blocks, 1)):
        # A block of queries has a bounded number of rows, whatever the corpus.
        table = asked.where(F.col("block") == number).toArrow()
        ids, rows_of = np.unique(table["query_id"].to_numpy(), return_inverse=True)
        queries = Queries(ids, rows_of, table["term"].to_numpy().view(np.uint64), table["weight"].to_numpy())
        shared = docs.sparkSession.sparkContext.broadcast(queries)
        map_batches(index, _search_shards(shared, mean_length, params), schema).write.mode("append").parquet(path)
        shared.unpersist()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = docs.sparkSession.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= params.k).select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best matches, among all documents, of every document whose id is divisible by 100."""
    return search(documents(spark, base_dir), F.col("doc_id") % 100 == 0)
