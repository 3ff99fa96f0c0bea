"""Aggregates for groups too large to hold in memory.

* ``approx_distinct_senders`` gives distinct senders per chat and month. Messages are counted per sender
  first, which combines before the shuffle, so the number is exact and needs no sketch.
* ``approx_text_length_quantiles`` uses Spark's Greenwald-Khanna ``percentile_approx``, whose
  memory is bounded by its accuracy, not by the group size, so the busiest sender of the
  busiest chat costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import code_points, utc_month_start
from parley.operators.selection import distinct_messages

QUANTILE_ACCURACY = 10_000
TEXT_TYPES = ("messageText", "text")


def approx_distinct_senders(messages: DataFrame) -> DataFrame:
    """Per (chat, UTC month): distinct messages and distinct senders.

    Messages are counted per sender first, which combines before the shuffle, so the number of
    senders comes exact and without a sketch.
    """
    per_sender = (distinct_messages(messages.select("chat_id", "id", "sender_user_id", "send_date"))
                  .groupBy("chat_id", utc_month_start(F.col("send_date")).alias("month"), "sender_user_id")
                  .agg(F.count("*").alias("n")))
    return per_sender.groupBy("chat_id", "month").agg(F.sum("n").alias("n_messages"), F.count("sender_user_id").alias("senders"))


APPROX_DISTINCT_SENDERS_SQL = """
SELECT chat_id, CAST(date_trunc('month', send_date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(DISTINCT id) AS n_messages, count(DISTINCT sender_user_id) AS senders
FROM messages GROUP BY ALL
"""


def approx_text_length_quantiles(messages: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (chat, sender) with text messages: count and approximate median and 90th percentile
    of code-point length (values that occur, ranks within ``n / accuracy``)."""
    texts = distinct_messages(messages.where(F.col("content_type").isin(*TEXT_TYPES) & F.col("message_text").isNotNull())
                              .select("chat_id", "id", "sender_user_id", code_points(F.col("message_text")).alias("len")))
    q = texts.groupBy("chat_id", "sender_user_id").agg(
        F.count("*").alias("n"), F.percentile_approx("len", [0.5, 0.9], accuracy).alias("q"))
    return q.select("chat_id", "sender_user_id", "n",
                    F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"))
