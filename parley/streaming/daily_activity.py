"""Running message counts per chat and conversation day, read from the archive as a stream.

Rows may arrive in any order and any batch, however old; none is dropped as late. Exact repeats
of a message are removed by streaming deduplication on ``(chat_id, id)`` (its keys are state),
and the per-day counts are a streaming aggregation in update mode. Each micro-batch writes the
days it changed to ``batch=<id>`` (overwritten on replay), and the current counts are the newest
row per day across batches. Progress and state are in the checkpoint location, so a restart
resumes without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import utc_day_start
from parley.plans.storage import path_exists
from parley.sources.schemas import MESSAGES

DAY_SHIFT_HOURS = 6


def start_daily_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                       files_per_trigger: int = 100, glob: str | None = None,
                       shift_hours: int = DAY_SHIFT_HOURS):
    """Start the stream over archive files under ``source``; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    rows = reader.parquet(source).select("chat_id", "id", "send_date")
    counts = (rows.dropDuplicates(["chat_id", "id"])
              .groupBy("chat_id", utc_day_start(F.col("send_date"), shift_hours).alias("day_start"))
              .agg(F.count("*").alias("n_messages")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest count of every (chat, day) over all written micro-batches, none before the first."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], "chat_id long, day_start timestamp, n_messages long")
    parts = spark.read.parquet(out)
    newest = parts.groupBy("chat_id", "day_start").agg(F.max(F.struct("batch", "n_messages")).alias("v"))
    return newest.select("chat_id", "day_start", F.col("v.n_messages").alias("n_messages"))


def daily_activity_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_trigger: int = 100, glob: str | None = None) -> DataFrame:
    """Run the stream until caught up and return the running counts."""
    query = start_daily_counts(spark, source, out, checkpoint, files_per_trigger, glob)
    query.awaitTermination()
    return current_counts(spark, out)


DAILY_ACTIVITY_STREAM_SQL = """
SELECT chat_id, CAST(CAST((send_date AT TIME ZONE 'UTC') - INTERVAL 6 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR
         AS day_start, count(DISTINCT id) AS n_messages
FROM messages GROUP BY ALL
"""
