"""Catch-up load of landed channel posts as a file stream.

Landed post files are read with ``readStream`` (explicit schema, ``maxFilesPerTrigger`` bounds a
micro-batch) and run with ``trigger(availableNow=True)``, so the query processes everything
landed so far and stops. Its progress (which files are done) and its state live under the
checkpoint location, so a stopped or failed run resumes where it left off.

Each micro-batch reduces its own versions to one row per ``(chat_id, id)`` (``min``/``max`` over
structs, see ``parley.operators.ingest.reduce_versions``) and writes them to its own folder
``batch=<id>`` of the output, overwritten if the batch is replayed. The archive is the merge of the
stored rows with all batches' reductions combined. The stream itself keeps no state, so no text
stays in memory or in a state store. Because the reduction is commutative, the result equals the
batch load whatever the batch boundaries or the order of the files, and no landed row is ever
dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import utc_instant
from parley.operators.ingest import DEFAULT_FLOOR, combine_reduced, finish_versions, merge_messages, reduce_versions
from parley.sources.landed import parse_channel_messages
from parley.operators.selection import distinct_messages
from parley.plans.storage import path_exists
from parley.sources.schemas import CHANNEL_POSTS, MESSAGE_COLUMNS


def start_reduction(spark: SparkSession, landing: str, reduced_out: str, checkpoint: str,
                    files_per_trigger: int = 100, glob: str | None = None, fmt: str = "parquet",
                    floor: str | None = DEFAULT_FLOOR):
    """Start the streaming reduction of landed posts; returns the running ``StreamingQuery``.

    Posts dated before ``floor`` are skipped (the redownload checkpoint of every channel).
    """
    reader = spark.readStream.schema(CHANNEL_POSTS).option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    posts = reader.format(fmt).load(landing)
    rows = parse_channel_messages(posts)
    if floor is not None:
        rows = rows.where(F.col("send_date") >= utc_instant(floor))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reduce_versions(batch).write.mode("overwrite").parquet(f"{reduced_out.rstrip('/')}/batch={batch_id}")

    return (rows.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_ingest(spark: SparkSession, landing: str, messages: DataFrame, reduced_out: str, checkpoint: str,
                  files_per_trigger: int = 100, glob: str | None = None) -> DataFrame:
    """Run the catch-up stream to completion and return the merged archive."""
    query = start_reduction(spark, landing, reduced_out, checkpoint, files_per_trigger, glob)
    query.awaitTermination()
    return archive_from_reduction(spark, messages, reduced_out)


def archive_from_reduction(spark: SparkSession, messages: DataFrame, reduced_out: str) -> DataFrame:
    """Merge the stored archive with everything the stream has reduced so far.

    Before anything has landed that is the stored archive, one row per message.
    """
    if not path_exists(spark, reduced_out):
        return distinct_messages(messages.select(*MESSAGE_COLUMNS))
    return merge_messages(messages, finish_versions(combine_reduced(spark.read.parquet(reduced_out))))
