"""Alerts on keywords that several channels mention within the same hour, from landed posts as a stream.

Each micro-batch writes the mentions it holds to ``batch=<id>`` (overwritten on replay). A mention is a
keyword, its hour and a post, with the time the post was first fetched, so batches can overlap and come
in any order, however late, and the stream itself keeps no state. Progress is in the checkpoint
location: a restart goes on with the next files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.operators.activity import DEFAULT_KEYWORDS
from parley.plans.storage import path_exists
from parley.sources.schemas import CHANNEL_POSTS

MENTION = ["keyword", "hour", "channel_id", "id"]


def start_mentions(spark: SparkSession, landing: str, out: str, checkpoint: str, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                   files_per_trigger: int = 100, glob: str | None = None):
    """Start collecting mentions from the files under ``landing``; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(CHANNEL_POSTS).option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    mentioned = F.filter(F.array(*map(F.lit, keywords)), lambda word: F.contains("message", word))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("date") / 3600) * 3600)
    posts = reader.parquet(landing).select(F.explode(mentioned).alias("keyword"), hour.alias("hour"), "channel_id", "id", "fetched_at")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*MENTION).agg(F.min("fetched_at").alias("known_at")).write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")

    return (posts.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Keywords and hours that at least two channels mention so far: keyword, hour, n_channels, n_posts, raised_at.

    ``raised_at`` is when the second of these channels was known to.
    """
    if not path_exists(spark, out):
        return spark.createDataFrame([], "keyword string, hour timestamp, n_channels bigint, n_posts bigint, raised_at timestamp")
    posts = spark.read.parquet(out).groupBy(*MENTION).agg(F.min("known_at").alias("known_at"))
    channels = posts.groupBy("keyword", "hour", "channel_id").agg(F.count("*").alias("posts"), F.min("known_at").alias("known_at"))
    counts = channels.groupBy("keyword", "hour").agg(F.count("*").alias("n_channels"), F.sum("posts").alias("n_posts"))
    # Every task keeps its first two channels of an hour only.
    in_turn = Window.partitionBy("keyword", "hour").orderBy(F.asc_nulls_last("known_at"), "channel_id")
    second = channels.withColumn("turn", F.row_number().over(in_turn)).where("turn <= 2").where("turn = 2")
    return second.join(counts, ["keyword", "hour"]).select("keyword", "hour", "n_channels", "n_posts", F.col("known_at").alias("raised_at"))


def keyword_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                   files_per_trigger: int = 100, glob: str | None = None) -> DataFrame:
    """Run the stream until caught up and return the alerts."""
    start_mentions(spark, landing, out, checkpoint, keywords, files_per_trigger, glob).awaitTermination()
    return current_alerts(spark, out)


KEYWORD_ALERTS_SQL = """
WITH k AS (SELECT unnest({keywords}) AS keyword),
m AS (SELECT keyword, date_trunc('hour', date) AS hour, channel_id, id, fetched_at FROM channel_posts JOIN k ON contains(message, keyword)),
c AS (SELECT keyword, hour, channel_id, count(DISTINCT id) AS posts, min(fetched_at) AS known_at FROM m GROUP BY ALL)
SELECT keyword, hour, count(*) AS n_channels, CAST(sum(posts) AS BIGINT) AS n_posts, list_sort(list(known_at))[2] AS raised_at
FROM c GROUP BY ALL HAVING count(*) > 1
"""
