"""Words of message texts: where they occur and how their use changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import utc_month_start
from parley.operators.selection import distinct_messages

WORD = r"\p{L}[\p{L}\p{M}]*"
TOP_WORDS = 20
#: The stored word index has so many folders; a word is in one of them.
INDEX_PARTS = 64


def distinct_words(text: Column) -> Column:
    """The different words of a text in lower case: a letter and all letters and combining marks that follow."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def rising_words(messages: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` words of each month whose use rose most against the month before: month, rank, word, n_messages, n_before, rise.

    A message counts once for each of its words; ``rise`` is (n_messages + 1) / (n_before + 1). Ties go to the
    word in more messages, then by code point. Months after one without any text have no rows.

    Each month's counts also go, as counts of the month before, to the next month, so one grouping
    compares them. Every task keeps its own best ``k`` of a month before they are brought together.
    """
    texts = distinct_messages(messages.where(F.col("message_text").isNotNull()).select(
        "chat_id", "id", utc_month_start(F.col("send_date")).alias("month"), distinct_words(F.col("message_text")).alias("words")))
    followed = texts.select(F.add_months("month", 1).alias("month")).distinct()
    counts = texts.select("month", F.explode("words").alias("word")).groupBy("month", "word").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    both = counts.select("month", "word", F.col("n").alias("now"), none.alias("before")).unionAll(
        counts.select(F.add_months("month", 1), "word", none, "n"))
    risen = (both.groupBy("month", "word").agg(F.sum("now").alias("n_messages"), F.sum("before").alias("n_before")).where("n_messages > 0")
             .join(followed, "month", "left_semi").withColumn("rise", (F.col("n_messages") + 1) / (F.col("n_before") + 1)))
    best = Window.partitionBy("month").orderBy(F.desc("rise"), F.desc("n_messages"), "word")
    return risen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "month", "rank", "word", "n_messages", "n_before", "rise")


RISING_WORDS_SQL = r"""
WITH m AS (SELECT DISTINCT chat_id, id, CAST(date_trunc('month', send_date AT TIME ZONE 'UTC') AS DATE) AS month, message_text
           FROM messages WHERE message_text IS NOT NULL),
w AS (SELECT month, unnest(list_distinct(regexp_extract_all(lower(message_text), '\p{{L}}[\p{{L}}\p{{M}}]*'))) AS word FROM m),
c AS (SELECT month, word, count(*) AS n FROM w GROUP BY ALL),
r AS (SELECT c.month, c.word, c.n AS n_messages, coalesce(b.n, 0) AS n_before, (c.n + 1) / (coalesce(b.n, 0) + 1) AS rise
      FROM c LEFT JOIN c b ON b.word = c.word AND b.month + INTERVAL 1 MONTH = c.month
      WHERE c.month IN (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) FROM m)),
k AS (SELECT month, row_number() OVER (PARTITION BY month ORDER BY rise DESC, n_messages DESC, word) AS rank, word, n_messages, n_before, rise FROM r)
SELECT * FROM k WHERE rank <= {top_words}
"""


def search_index(messages: DataFrame) -> DataFrame:
    """Per word, chat and UTC month the messages that have the word: part, word, chat_id, month, n_messages, ids (ascending).

    ``part`` is the folder that holds the word when the index is stored; ``look_up`` reads only that one.
    """
    found = messages.where(F.col("message_text").isNotNull()).select(
        F.explode(distinct_words(F.col("message_text"))).alias("word"), "chat_id", utc_month_start(F.col("send_date")).alias("month"), "id")
    return (found.groupBy("word", "chat_id", "month").agg(F.array_sort(F.collect_set("id")).alias("ids"))
            .select(_part_of(F.col("word")).alias("part"), "word", "chat_id", "month", F.size("ids").cast("long").alias("n_messages"), "ids"))


def _part_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_PARTS)).cast("int")


def look_up(index: DataFrame, word: str) -> DataFrame:
    """The rows of one word, in any case, in a stored index."""
    sought = F.lower(F.lit(word))
    return index.where((F.col("part") == _part_of(sought)) & (F.col("word") == sought))


SEARCH_INDEX_SQL = r"""
WITH w AS (SELECT DISTINCT chat_id, id, CAST(date_trunc('month', send_date AT TIME ZONE 'UTC') AS DATE) AS month,
                  unnest(regexp_extract_all(lower(message_text), '\p{{L}}[\p{{L}}\p{{M}}]*')) AS word FROM messages)
SELECT word, chat_id, month, count(*) AS n_messages, list(id ORDER BY id) AS ids FROM w GROUP BY ALL
"""
