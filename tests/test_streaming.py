"""Streams over landed files: split input, a stop part way, and equality with the batch load."""

from __future__ import annotations

import os

import pytest
from oracle import data_dir, rows_of_spark
from pyspark.sql import functions as F

from parley.operators import conversations, ingest
from parley.plans import jobs
from parley.sources.archive import Archive
from parley.streaming import channel_ingest, daily_activity


def land_in_parts(df, folder: str, parts: int, seed_col: str) -> list[str]:
    """Write ``df`` as ``parts`` files, each under its own name, in an order unrelated to time."""
    names = []
    bucketed = df.withColumn("__part", F.pmod(F.xxhash64(seed_col, "fetched_at" if "fetched_at" in df.columns
                                                         else "send_date"), F.lit(parts)))
    for p in range(parts):
        path = os.path.join(folder, f"part-{p:03d}")
        bucketed.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        names.append(path)
    return names


def move_files(src_dirs: list[str], landing: str) -> None:
    """Make landed part files visible to the stream (one rename per file, as a landing job does)."""
    os.makedirs(landing, exist_ok=True)
    for d in src_dirs:
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.rename(os.path.join(d, name), os.path.join(landing, f"{os.path.basename(d)}-{name}"))


def test_stream_ingest_resumes_and_equals_batch(spark, scratch):
    root = data_dir("odd")
    a = Archive(spark, root)
    staged = land_in_parts(a.channel_posts, os.path.join(scratch, "staged"), 6, "id")
    landing = os.path.join(scratch, "landing")
    reduced, checkpoint = os.path.join(scratch, "reduced"), os.path.join(scratch, "checkpoint")

    move_files(staged[:2], landing)
    channel_ingest.start_reduction(spark, landing, reduced, checkpoint, files_per_trigger=1).awaitTermination()
    move_files(staged[2:], landing)
    channel_ingest.start_reduction(spark, landing, reduced, checkpoint, files_per_trigger=2).awaitTermination()
    streamed = channel_ingest.archive_from_reduction(spark, a.messages, reduced)

    batch = ingest.channel_history_ingest(a.messages, a.channel_posts, redownload=True)
    assert rows_of_spark(streamed) == rows_of_spark(batch)

    # A third run finds nothing new and changes nothing.
    channel_ingest.start_reduction(spark, landing, reduced, checkpoint).awaitTermination()
    assert rows_of_spark(channel_ingest.archive_from_reduction(spark, a.messages, reduced)) == rows_of_spark(batch)


def test_daily_counts_resume_without_double_counting(spark, scratch):
    root = data_dir("odd")
    a = Archive(spark, root)
    staged = land_in_parts(a.messages, os.path.join(scratch, "staged"), 5, "id")
    landing = os.path.join(scratch, "landing")
    out, checkpoint = os.path.join(scratch, "counts"), os.path.join(scratch, "checkpoint")
    move_files(staged[:3], landing)
    daily_activity.start_daily_counts(spark, landing, out, checkpoint, files_per_trigger=1).awaitTermination()
    move_files(staged[3:], landing)
    daily_activity.start_daily_counts(spark, landing, out, checkpoint, files_per_trigger=1).awaitTermination()
    got = daily_activity.current_counts(spark, out)
    expected = (conversations.conversation_sizes_all_chats(a.messages)
                .select("chat_id", (F.to_utc_timestamp(F.col("date").cast("timestamp"), F.current_timezone())
                                    + F.expr("INTERVAL 6 HOURS")).alias("day_start"), "n_messages"))
    assert rows_of_spark(got) == rows_of_spark(expected)


@pytest.mark.parametrize("layout", ["file", "folder", "by chat"])
def test_streams_read_every_layout(spark, scratch, layout):
    root = data_dir("odd")
    expected = rows_of_spark(jobs.daily_activity_stream(spark, root)), rows_of_spark(jobs.stream_ingest(spark, root))
    if layout != "file":
        a = Archive(spark, root)
        a.channel_posts.repartition(4).write.parquet(f"{scratch}/channel_posts.parquet")
        by = ["chat_id"] if layout == "by chat" else []
        a.messages.repartition(3).write.partitionBy(*by).parquet(f"{scratch}/messages.parquet")
        root = scratch
    counts = jobs.daily_activity_stream(spark, root, f"{scratch}/out-counts")
    again = jobs.daily_activity_stream(spark, root, f"{scratch}/out-counts")
    assert rows_of_spark(counts) == rows_of_spark(again) == expected[0] != []
    assert rows_of_spark(jobs.stream_ingest(spark, root)) == expected[1]


def test_streams_before_anything_has_landed(spark, scratch):
    messages = Archive(spark, data_dir("odd")).messages
    assert daily_activity.current_counts(spark, f"{scratch}/none").count() == 0
    stored = channel_ingest.archive_from_reduction(spark, messages, f"{scratch}/none")
    assert stored.count() == messages.select("chat_id", "id").distinct().count()
