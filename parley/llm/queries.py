"""The corpus operators applied to whole tables under a folder.

Each function takes (spark, root) and reads ``<root>/<table>.parquet``: documents (doc_id, text,
lang, source, n_chars), labels (doc_id, quality, toxic), embeddings (vec_id, embedding).
Tokenizer files are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (clustering, exact_dedup, language_id, licenses, line_dedup, nearest, packing, quality, sentencepiece_sampling, shingle_join,
               simhash)

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, how many of them other documents already have, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled, reproducible SentencePiece segmentation of every document."""
    return sentencepiece_sampling.encode_sampled(table(spark, root, "documents"), tokenizer_file(PIECE_MODEL))


def held_out() -> Column:
    """A fifth of all documents, by their id, that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def rated_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text, text_hash and grade of the rated documents that are not held out."""
    grades = labels.select("doc_id", quality.grade(F.col("quality"), F.col("toxic")).alias("grade")).where("grade is not null")
    return docs.where(~held_out()).select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(grades, "doc_id")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.GradeModel:
    """Grades from the rated documents that are not held out."""
    return quality.fit(rated_texts(docs, labels))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and probability of the top grade of every document, and whether it is selected."""
    docs = table(spark, root, "documents")
    graded = quality.with_quality(docs, quality_model(docs, table(spark, root, "labels")))
    return graded.select("doc_id", "expected_grade", "top_probability", F.col("selected").alias("kept"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in every document."""
    return licenses.license_scan(table(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts, and the row that stays for it, of every document."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def language_model(docs: DataFrame) -> language_id.ByteNetwork:
    """Languages from the labelled documents that are not held out."""
    return language_id.fit(docs.where(~held_out()))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = table(spark, root, "documents")
    found = language_id.with_language(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return packing.pack(packing.token_pieces(table(spark, root, "documents"), tokenizer_file(PACKING_TOKENIZER)))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster, distance and inertia of every vector."""
    return clustering.cluster_vectors(table(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document's shingle set and its group of similar documents."""
    return shingle_join.near_duplicate_sets(table(spark, root, "documents"))
