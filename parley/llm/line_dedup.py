"""Removal of lines that several documents share.

Every line of every document is reduced to a key: white space stripped at both ends, A-Z in
lower case. A key of at least ``min_length`` characters found in two or more documents keeps its
lines only in the smallest ``doc_id`` that has it; boilerplate, quoted passages and footers thus
stay once in the whole corpus.

Keys travel as 128-bit hashes. Whether a key is shared follows from the smallest and largest
document holding it, two numbers that combine before the shuffle, so a line that a third of all
documents repeat costs no more than any other. Looking its result up for each of those lines is spread
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.operators.spread import join_spread

from .text import WHITE, ascii_lower

MIN_LENGTH = 10

#: What ``drop_shared_lines`` returns besides the kept text, for texts over a view ``documents``.
SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, i AS pos, part[i] AS line,
         translate(trim(part[i], e' \t\n\x0B\x0C\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, string_split(coalesce(text, ''), e'\n') AS part FROM documents), unnest(range(1, len(part) + 1)) AS t(i)
), shared AS (
  SELECT key, min(doc_id) AS first_doc FROM lines WHERE length(key) >= 10
  GROUP BY key HAVING count(DISTINCT doc_id) >= 2
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (first_doc <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, e'\n' ORDER BY pos) FILTER (first_doc IS NULL OR first_doc = doc_id), '')) AS kept_sha256
FROM lines LEFT JOIN shared USING (key) GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_shared_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per row of ``docs``: doc_id, text (the kept lines), n_lines, n_dropped.

    A null or empty text is one empty line. A row without a ``doc_id`` keeps all its lines and
    does not count as a holder; rows that share a ``doc_id`` count as one document. Other columns
    of ``docs`` are not carried over.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    keyed = (rows.where(F.col("doc_id").isNotNull())
             .select("doc_id", "text_hash", F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
             .select("doc_id", "text_hash", "pos", ascii_lower(F.btrim("line", F.lit(WHITE))).alias("key"))
             .where(F.char_length("key") >= min_length)
             .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(1), "key").alias("h2")))
    shared = (keyed.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
              .where("first_doc < last_doc").drop("last_doc"))
    dropped = (join_spread(keyed, shared, ["h1", "h2"], F.col("doc_id")).where("doc_id <> first_doc")
               .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped")))
    out = rows.join(dropped, ["doc_id", "text_hash"], "left")
    gaps = F.coalesce("dropped", F.array().cast("array<int>"))
    out = out.select("doc_id", _lines(F.col("text")).alias("lines"), gaps.alias("dropped"))
    # The kept lines are the runs between dropped positions, so a text of many lines is cut in one pass.
    before = F.concat(F.array(F.lit(-1)), F.col("dropped"))
    after = F.concat(F.col("dropped"), F.array(F.size("lines")))
    runs = F.zip_with(before, after, lambda a, b: F.slice(F.col("lines"), a + 2, b - a - 1))
    return out.select("doc_id", F.array_join(F.flatten(runs), "\n").alias("text"),
                      F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))
