"""Landed payloads read as JSON lines give the same rows as the Parquet copies."""

from __future__ import annotations

import os

from oracle import data_dir, rows_of_spark

from parley.operators import ingest
from parley.sources import landed
from parley.sources.archive import Archive
from parley.streaming import channel_ingest


def test_json_pages_and_profiles_parse_like_parquet(spark, scratch):
    a = Archive(spark, data_dir("odd"))
    for name, reader, parse in (("group_pages", landed.read_group_pages, landed.parse_group_messages),
                                ("user_profiles", landed.read_user_profiles, landed.parse_users),
                                ("chat_profiles", landed.read_chat_profiles, landed.parse_chats)):
        path = os.path.join(scratch, name)
        getattr(a, name).write.json(path)
        assert rows_of_spark(parse(reader(spark, path, fmt="json"))) == rows_of_spark(parse(getattr(a, name)))


def test_channel_posts_stream_from_json_files(spark, scratch):
    a = Archive(spark, data_dir("odd"))
    landing = os.path.join(scratch, "landing")
    a.channel_posts.repartition(4).write.json(landing)
    reduced, checkpoint = os.path.join(scratch, "reduced"), os.path.join(scratch, "checkpoint")
    channel_ingest.start_reduction(spark, landing, reduced, checkpoint, files_per_trigger=1,
                                   fmt="json").awaitTermination()
    streamed = channel_ingest.archive_from_reduction(spark, a.messages, reduced)
    batch = ingest.channel_history_ingest(a.messages, a.channel_posts, redownload=True)
    assert rows_of_spark(streamed) == rows_of_spark(batch)
