"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that the one before it kept: low-quality ones
go, one of each group of near-duplicates stays, personal data gets pseudonyms,
sources are mixed to their target weights, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.near_duplicates import NearDuplicateParams, drop_near_duplicates
from bazaarlens.llm.piece_encoding import encode_pieces, load_piece_model
from bazaarlens.llm.pseudonyms import pseudonymize
from bazaarlens.llm.quality_classifier import fit_classifier, keep_good
from bazaarlens.llm.source_mixing import mixed_documents
from bazaarlens.llm.tables import documents, stored
from bazaarlens.llm.tokens import default_tokenizer_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return keep_good(docs, fit_classifier(labels, docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share 80 percent of their shingles with others."""
    return drop_near_duplicates(docs, NearDuplicateParams(percent=80))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonymize(docs, key="corpus")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixed_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids."""
    encoded = encode_pieces(docs, load_piece_model(default_tokenizer_path("piece_bpe_32k.model")))
    return encoded.select("doc_id", "lang", "source", F.size("pieces").cast("long").alias("n_pieces"), "pieces")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", hide_personal_data),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents below ``sf_dir``, storing the result of each."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
