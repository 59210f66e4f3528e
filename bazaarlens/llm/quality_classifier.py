"""A quality classifier: a linear support vector machine on naive Bayes features.

A document is the set of its single words and word pairs, hashed into
buckets. Each bucket is scaled by the log-ratio of how often the two classes
use it, and a linear hinge-loss model is fitted on the scaled, length-
normalised vectors by dual coordinate descent. A logistic curve fitted on
documents that the model has not seen turns its margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.tables import documents, free_name, map_batches, with_text_column
from bazaarlens.llm.words import column_bytes, find_words, ngram_buckets, slices


@dataclass(frozen=True)
class ClassifierParams:
    """``sample`` labelled documents at most are used for fitting, chosen by a hash of doc_id.

    ``cost`` weighs errors against the size of the weights; the rarer class
    weighs more, so that both count alike. Documents whose score reaches
    ``threshold`` are predicted to be of class 1.
    """

    sample: int = 12_000
    bits: int = 18
    cost: float = 1.0
    passes: int = 12
    threshold: float = 0.7


@dataclass
class Model:
    """Bucket scales and weights, and the logistic curve from margin to probability."""

    scales: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, rows: np.ndarray, buckets: np.ndarray, n_rows: int) -> np.ndarray:
        """The margin of each row, given its distinct buckets."""
        scaled = self.scales[buckets]
        length = np.sqrt(np.bincount(rows, scaled * scaled, n_rows))
        return np.bincount(rows, scaled * self.weights[buckets], n_rows) / np.maximum(length, 1e-9) + self.weights[-1]

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def _distinct_buckets(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    rows, buckets = ngram_buckets(find_words(column_bytes(texts), fold_case=True), bits)
    both = np.unique(rows << bits | buckets)
    return both >> bits, both & ((1 << bits) - 1)


def _fit_weights(scales: np.ndarray, sets: list[np.ndarray], labels: np.ndarray, params: ClassifierParams) -> np.ndarray:
    """Hinge-loss weights by dual coordinate descent; the last weight is the bias."""
    weights = np.zeros(len(scales) + 1)
    vectors = [v / max(np.sqrt(v @ v), 1e-9) for v in (scales[s] for s in sets)]
    signs = np.where(labels == 1, 1.0, -1.0)
    most = params.cost * len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))[labels]
    duals, order = np.zeros(len(labels)), np.random.default_rng(0)
    for _ in range(params.passes):
        for i in order.permutation(len(labels)):
            gap = signs[i] * (vectors[i] @ weights[sets[i]] + weights[-1]) - 1
            new = min(max(duals[i] - gap / 2, 0.0), most[i])  # a vector and its bias have squared length 2
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[sets[i]] += step * vectors[i]
                weights[-1] += step
                duals[i] = new
    return weights


def fit(sets: list[np.ndarray], labels: np.ndarray, params: ClassifierParams) -> Model:
    """Fit on documents given as arrays of distinct buckets, with labels 0 and 1.

    Every fifth document is left out of the fit and used for the logistic
    curve. With one class only, or nothing to learn from, all documents score
    that class's smoothed share.
    """
    aside = np.arange(len(labels)) % 5 == 4
    used = [s for s, out in zip(sets, aside) if not out]
    uses = np.ones((2, 1 << params.bits))
    for s, label in zip(used, labels[~aside]):
        uses[label, s] += 1
    shares = uses / uses.sum(axis=1, keepdims=True)
    scales = np.log(shares[1] / shares[0])
    model = Model(scales, np.zeros((1 << params.bits) + 1))
    if len(set(labels[~aside].tolist())) == 2:
        model.weights = _fit_weights(scales, used, labels[~aside], params)
    rest = [s for s, out in zip(sets, aside) if out]
    rows = np.repeat(np.arange(len(rest)), [len(s) for s in rest]).astype(np.int64)
    margins = model.margins(rows, np.concatenate([*rest, np.empty(0, np.int64)]).astype(np.int64), len(rest))
    model.slope, model.shift = _logistic(margins, labels[aside] if len(rest) else labels)
    return model


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve, by Newton steps on smoothed labels."""
    positive = int((labels == 1).sum())
    if len(margins) != len(labels) or positive in (0, len(labels)):
        return 0.0, float(np.log((positive + 1) / (len(labels) - positive + 1)))
    goal = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    x, at = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slope = x @ (goal - p) - 1e-3 * at
        at += np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def _fitter(params: ClassifierParams):
    def fit_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in slices(batches):
            rows, buckets = _distinct_buckets(batch.column("text"), params.bits)
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            found += zip(
                batch.column("doc_hash").to_pylist(), batch.column("label").to_pylist(), np.split(buckets.astype(np.int32), ends[1:-1])
            )
        found.sort(key=lambda x: x[:2])
        model = fit([x[2] for x in found], np.array([x[1] for x in found], dtype=np.int64), params)
        yield pa.RecordBatch.from_pydict(
            {
                "scales": pa.array([model.scales.astype(np.float32).tobytes()]),
                "weights": pa.array([model.weights.astype(np.float32).tobytes()]),
                "slope": pa.array([model.slope]),
                "shift": pa.array([model.shift]),
            }
        )

    return fit_sample


def fit_classifier(labelled: DataFrame, docs: DataFrame, params: ClassifierParams = ClassifierParams()) -> Model:
    """Fit on the documents named in ``labelled`` (doc_id, label 0 or 1).

    Rows without an id or label are ignored. The sample is bounded, so its
    ids are broadcast and one task fits the model.
    """
    chosen = labelled.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = chosen.withColumn("doc_hash", F.xxhash64("doc_id")).orderBy("doc_hash", "label").limit(params.sample)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    one = texts.select("doc_hash", "label", "text").repartition(1)
    row = map_batches(one, _fitter(params), "scales binary, weights binary, slope double, shift double").first()
    if row is None:
        return fit([], np.empty(0, np.int64), params)
    return Model(np.frombuffer(row.scales, np.float32), np.frombuffer(row.weights, np.float32), row.slope, row.shift)


def score_quality(docs: DataFrame, model: Model, params: ClassifierParams = ClassifierParams(), score: str = "score") -> DataFrame:
    """Add a score (0 to 1) to documents, in the column that ``score`` names.

    Only the text is looked at. NULL, empty and blank texts get the score of a
    document without words. A column of that name is replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pa.Array) -> pa.Array:
        rows, buckets = _distinct_buckets(texts, params.bits)
        return pa.array(shared.value.scores(shared.value.margins(rows, buckets, len(texts))))

    return with_text_column(docs, score, scores, "double")


def keep_good(docs: DataFrame, model: Model, params: ClassifierParams = ClassifierParams()) -> DataFrame:
    """The documents whose score reaches the threshold, with their own columns only."""
    score = free_name(docs, "score")
    return score_quality(docs, model, params, score).where(F.col(score) >= params.threshold).drop(score)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from ``labels.quality``.

    A quarter of the ids (crc32 of the id modulo 4 is 2) is held out from learning.
    """
    docs = documents(spark, base_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_classifier(labels.where(~held_out), docs)
    ids = docs.withColumn("held_out", held_out)
    predicted = (F.col("score") >= ClassifierParams().threshold).cast("int").alias("predicted")
    return score_quality(ids, model).select("doc_id", "held_out", "score", predicted)
