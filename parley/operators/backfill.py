"""Holes that interrupted downloads leave in channel histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ids are put in order in blocks of 2 to this power, so that a long history is spread over tasks.
BLOCK_BITS = 16


def backfill_plan(messages: DataFrame, posts: DataFrame) -> DataFrame:
    """Runs of ids that a channel lacks between two posts it has: chat_id, first_id, last_id, n_missing, after_date, before_date.

    A load fetches the newest posts first and the next one starts at the latest stored post, so a load
    that stops midway leaves a hole that no later load closes. A channel's posts are its archived
    messages (it is their sender) and the landed ``posts``; ids of a channel count up by one. The dates are
    those of the posts around the hole, the earliest known for each. What lies before the first or after the last
    post is no hole.
    """
    known = (messages.where(F.col("sender_user_id") == F.col("chat_id")).select("chat_id", "id", "send_date")
             .unionAll(posts.select("channel_id", "id", "date")).where("chat_id is not null and id is not null")
             .groupBy("chat_id", "id").agg(F.min("send_date").alias("date")).withColumn("block", F.shiftright("id", BLOCK_BITS)))
    post = F.struct("id", "date")
    # Only the first post of a block has its predecessor in another one.
    blocks = known.groupBy("chat_id", "block").agg(F.max(post).alias("last")).select(
        "chat_id", "block", F.lag("last").over(Window.partitionBy("chat_id").orderBy("block")).alias("block_before"))
    after_gap = (known.withColumn("before", F.lag(post).over(Window.partitionBy("chat_id", "block").orderBy("id")))
                 .where(F.col("before").isNull() | (F.col("before.id") < F.col("id") - 1)))
    holes = after_gap.join(blocks, ["chat_id", "block"]).withColumn("before", F.coalesce("before", "block_before"))
    return holes.where(F.col("before.id") < F.col("id") - 1).select(
        "chat_id", (F.col("before.id") + 1).alias("first_id"), (F.col("id") - 1).alias("last_id"),
        (F.col("id") - F.col("before.id") - 1).alias("n_missing"), F.col("before.date").alias("after_date"), F.col("date").alias("before_date"))


BACKFILL_PLAN_SQL = """
WITH a AS (SELECT chat_id, id, send_date FROM messages WHERE sender_user_id = chat_id UNION ALL SELECT channel_id, id, date FROM channel_posts),
p AS (SELECT chat_id, id, min(send_date) AS date FROM a GROUP BY ALL),
g AS (SELECT *, lag(id) OVER w AS id_before, lag(date) OVER w AS date_before FROM p WINDOW w AS (PARTITION BY chat_id ORDER BY id))
SELECT chat_id, id_before + 1 AS first_id, id - 1 AS last_id, id - id_before - 1 AS n_missing, date_before AS after_date, date AS before_date
FROM g WHERE id > id_before + 1
"""
