"""Exact duplicates by naming blocks.

White space is deleted from each text and the rest is cut into blocks of fixed size. Distinct
blocks are sorted and numbered; then adjacent numbers are paired, distinct pairs numbered in
turn, and so on until one number is left for a document. Equal numbers at the same level mean
equal texts and different numbers different ones: blocks are compared by content when they are
numbered, so no hash collision can merge two documents.

Only distinct blocks are numbered, and they are made distinct before the shuffle: a text that a
third of all rows repeat costs one row per task. Numbers are read from written tables, so a lost
executor cannot change a number that other rows already use.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.operators.spread import join_spread
from parley.plans.storage import cut_lineage


BLOCK_BYTES = 16_384

#: The same groups from whole normalised texts, for texts over a view ``documents``.
EXACT_GROUPS_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS norm FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY norm ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY norm) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY norm ORDER BY n DESC, doc_id) AS kept, sha256(norm) AS text_sha256
FROM d
"""


def block_address(block: Column, attempt: int) -> tuple[Column, Column]:
    """Two hashes under which a block's number is looked up; each attempt gives others."""
    return F.xxhash64(F.lit(2 * attempt), block), F.xxhash64(F.lit(2 * attempt + 1), block)


def _number_sorted(distinct: DataFrame, *by: str) -> DataFrame:
    """``distinct`` with ``name``: integers in sorted order within each partition."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(blocks: DataFrame, address: Callable[[Column, int], tuple[Column, Column]]) -> DataFrame:
    """(doc_id, digest, n_chars, n_blocks, pos, name) for rows with a ``block`` in place of ``name``.

    The numbers are looked up by a hash address instead of moving every block a second time. If
    two different blocks ever share an address, all are numbered anew under other hashes.
    """
    spark = blocks.sparkSession
    for attempt in count():
        a, b = address(F.col("block"), attempt)
        names = _number_sorted(blocks.select(a.alias("a"), b.alias("b"), "block").distinct(), "block").drop("block")
        names, _ = cut_lineage(names, spark, "block-names")
        if names.groupBy("a", "b").count().where("count > 1").isEmpty():
            return blocks.withColumns({"a": a, "b": b}).drop("block").join(names, ["a", "b"]).drop("a", "b")
    raise AssertionError("unreachable")


def name_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
               address: Callable[[Column, int], tuple[Column, Column]] = block_address) -> DataFrame:
    """One row per row of ``docs``: doc_id, digest, n_chars, level, name.

    ``digest`` is the SHA-256 of the text without white space, ``n_chars`` the length of the text
    as it was. Two rows have the same (level, name) exactly if their texts without white space
    are equal. A null text counts as empty.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    norm = (docs.select("doc_id", F.char_length(text).alias("n_chars"),
                        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").cast("binary").alias("norm"))
            .select("doc_id", "n_chars", "norm", F.sha2("norm", 256).alias("digest"),
                    F.greatest(F.lit(1), F.ceil(F.octet_length("norm") / block_bytes)).cast("int").alias("n_blocks")))
    blocks = (norm.select("*", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("pos"))
              .select("doc_id", "digest", "n_chars", "n_blocks", "pos", F.lit(1).cast("long").alias("copies"),
                      F.substring("norm", F.col("pos") * block_bytes + 1, F.lit(block_bytes)).alias("block")))
    named, _ = cut_lineage(_name_blocks(blocks, address), spark, "named-blocks")
    levels = []
    for level in count():
        levels.append(named.where("n_blocks = 1")
                      .select("doc_id", "digest", "n_chars", F.lit(level).alias("level"), "name",
                              F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")).drop("copy"))
        rest = named.where("n_blocks > 1")
        if rest.isEmpty():
            break
        # Equal rows under one doc_id meet in these groups, so their number goes along as copies.
        even = F.col("pos") % 2 == 0
        pairs = (rest.groupBy("doc_id", "digest", "n_chars", F.ceil(F.col("n_blocks") / 2).cast("int").alias("n_blocks"),
                              F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(F.max(F.when(even, F.col("name"))).alias("left"), F.sum(F.when(even, F.col("copies"))).alias("copies"),
                      F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")))
        names, _ = cut_lineage(_number_sorted(pairs.select("left", "right").distinct(), "left", "right"), spark, "pair-names")
        named, _ = cut_lineage(pairs.join(names, ["left", "right"]).drop("left", "right"), spark, "named-pairs")
    return reduce(DataFrame.unionAll, levels)


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Rows form a group if their texts are equal once white space is deleted. The row whose
    original text has the most characters stays, and of those the one with the smallest
    ``doc_id`` (nulls last); rows that tie in both are all marked kept.
    """
    named = name_texts(docs, block_bytes)
    best = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    groups = (named.groupBy("level", "name").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1").select("level", "name", F.col("best.doc_id").alias("first_id"), "group_size"))
    # Most texts are alone; only the others meet their group.
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return (join_spread(named, groups, ["level", "name"], F.col("doc_id"), how="left").withColumn("keep_id", keep_id)
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")))
