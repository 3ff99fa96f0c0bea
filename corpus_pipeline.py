"""A training corpus from raw documents, in stages.

Each stage takes (spark, docs, folder) and gets as ``docs`` what the stage before it kept, written
as Parquet and read again. All but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import exact_dedup, language_id, packing, quality, queries, simhash
from parley.plans.storage import cut_lineage

#: A document stays if the network gives its language at least this mean probability.
MIN_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the learned languages."""
    found = language_id.with_language(docs, queries.language_model(docs))
    return found.where(f"lang_pred <> '{language_id.UNKNOWN}' and score >= {MIN_LANGUAGE_SCORE}").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that probably reach the top grade; toxic and poor ones go."""
    model = queries.quality_model(docs, queries.table(spark, folder, "labels"))
    return quality.with_quality(docs, model).where("selected").select(docs.columns)


def chosen_rows(spark: SparkSession, docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose keys ``choose`` returns as doc_id.

    ``choose`` gets (doc_id, text) with a key for each row in place of its doc_id. Keys sort like
    doc_id, nulls last; the place of a row in the table's files tells apart rows without a doc_id
    or with the same one. A table that is not read from files is written first.
    """
    try:
        docs.select("_metadata.row_index").schema
    except AnalysisException:
        docs, _ = cut_lineage(docs, spark, "rows")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_file", "_row")
    chosen = choose(placed.select(key.alias("doc_id"), "text")).select("doc_id._file", "doc_id._row")
    return placed.join(chosen, ["_file", "_row"], "left_semi").select(docs.columns)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the longest, then the one with the smallest doc_id.

    Rows without a doc_id take part and come last; of rows that repeat as a whole one stays.
    """
    return chosen_rows(spark, docs, lambda rows: exact_dedup.exact_duplicates(rows).where("kept"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group.

    Rows without a doc_id take part and come last; of rows that repeat as a whole one stays.
    """
    return chosen_rows(spark, docs, lambda rows: simhash.near_duplicates(rows).where("doc_id = component_id"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return packing.pack(packing.token_pieces(docs, queries.tokenizer_file(queries.PACKING_TOKENIZER)))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs, _ = cut_lineage(stage(spark, docs, folder), spark, name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
