"""Days on which a chat was unusually busy, and what was talked about on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import utc_date
from parley.operators.selection import distinct_messages
from parley.operators.words import distinct_words

#: A day is compared with so many days before it.
DAYS_BEFORE = 28
MIN_MESSAGES = 5
TIMES_USUAL = 3
WORDS_PER_EVENT = 5


def busy_days(messages: DataFrame) -> DataFrame:
    """(chat_id, date, n_messages, usual): days with at least three times the median of the 28 days before.

    Days without messages count as 0. A chat's first 28 days and days with fewer than five messages are left out.
    """
    number = F.unix_date("date")
    days = (distinct_messages(messages.select("chat_id", "id", utc_date(F.col("send_date")).alias("date")))
            .groupBy("chat_id", "date").agg(F.count(F.lit(1)).alias("n_messages")))
    # These windows hold one row for each day of a chat.
    chat = Window.partitionBy("chat_id").orderBy(number)
    counts = F.array_sort(F.collect_list("n_messages").over(chat.rangeBetween(-DAYS_BEFORE, -1)))
    padded = F.concat(F.array_repeat(F.lit(0).cast("long"), F.lit(DAYS_BEFORE) - F.size(counts)), counts)
    middle = DAYS_BEFORE // 2
    return (days.withColumn("first", F.first("date").over(chat.rowsBetween(Window.unboundedPreceding, 0))).withColumn("padded", padded)
            .withColumn("usual", (F.col("padded")[middle - 1] + F.col("padded")[middle]) / 2)
            .where((F.datediff("date", "first") >= DAYS_BEFORE) & (F.col("n_messages") >= MIN_MESSAGES)
                   & (F.col("n_messages") >= TIMES_USUAL * F.col("usual")))
            .select("chat_id", "date", "n_messages", "usual"))


def event_timeline(messages: DataFrame) -> DataFrame:
    """``busy_days`` with the up to five ``words`` whose use rose most against the 28 days before.

    A message counts once for each of its words. The rise is (messages that day + 1) / (messages before + 1);
    ties go to the word in more messages that day, then by code point. Only texts of busy days and of the
    days before them are taken apart.
    """
    events = busy_days(messages)
    compared = events.select("chat_id", F.explode(F.sequence(F.date_sub("date", DAYS_BEFORE), "date")).alias("date")).distinct()
    texts = (messages.where(F.col("message_text").isNotNull()).select("chat_id", "id", utc_date(F.col("send_date")).alias("date"), "message_text")
             .join(compared, ["chat_id", "date"], "left_semi"))
    words = distinct_messages(texts.select("chat_id", "id", "date", distinct_words(F.col("message_text")).alias("words")))
    counts = words.select("chat_id", "date", F.explode("words").alias("word")).groupBy("chat_id", "word", "date").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("chat_id", "word").orderBy(F.unix_date("date")).rangeBetween(-DAYS_BEFORE, -1)
    rise = (F.col("n") + 1) / (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1)
    best = Window.partitionBy("chat_id", "date").orderBy(F.desc("rise"), F.desc("n"), "word")
    top = (counts.withColumn("rise", rise).join(events.select("chat_id", "date"), ["chat_id", "date"], "left_semi")
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= WORDS_PER_EVENT)
           .groupBy("chat_id", "date").agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("top")))
    return events.join(top, ["chat_id", "date"], "left").select(
        "chat_id", "date", "n_messages", "usual", F.coalesce(F.col("top.word"), F.array().cast("array<string>")).alias("words"))


EVENT_TIMELINE_SQL = r"""
WITH m AS (SELECT DISTINCT chat_id, id, CAST(send_date AT TIME ZONE 'UTC' AS DATE) AS date, message_text FROM messages),
n AS (SELECT chat_id, date, count(*) AS n FROM m GROUP BY ALL),
f AS (SELECT chat_id, min(date) AS first FROM n GROUP BY chat_id),
d AS (SELECT n.*, unnest(range(1, 29)) AS back FROM n JOIN f USING (chat_id) WHERE n.n >= 5 AND date - first >= 28),
e AS (SELECT d.chat_id, d.date, d.n AS n_messages, median(coalesce(b.n, 0)) AS usual
      FROM d LEFT JOIN n b ON b.chat_id = d.chat_id AND b.date = d.date - CAST(d.back AS INTEGER) GROUP BY ALL
      HAVING d.n >= 3 * median(coalesce(b.n, 0))),
w AS (SELECT DISTINCT chat_id, id, date, unnest(regexp_extract_all(lower(message_text), '\p{{L}}[\p{{L}}\p{{M}}]*')) AS word FROM m),
c AS (SELECT chat_id, date, word, count(*) AS n FROM w GROUP BY ALL),
s AS (SELECT e.chat_id, e.date, word, coalesce(sum(n) FILTER (c.date = e.date), 0) AS d, coalesce(sum(n) FILTER (c.date < e.date), 0) AS b
      FROM e JOIN c ON c.chat_id = e.chat_id AND c.date BETWEEN e.date - 28 AND e.date GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY chat_id, date ORDER BY (d + 1) / (b + 1) DESC, d DESC, word) AS rank FROM s WHERE d > 0),
t AS (SELECT chat_id, date, list(word ORDER BY rank) AS words FROM r WHERE rank <= 5 GROUP BY ALL)
SELECT e.chat_id, e.date, n_messages, usual, coalesce(words, []) AS words FROM e LEFT JOIN t ON t.chat_id = e.chat_id AND t.date = e.date
"""
