"""Landed payloads -> typed archive rows.

History is landed as files (Parquet or JSON lines) before it is loaded: group history as pages
of nested messages, channel posts as one row per fetched version, chat and user payloads as
one row per fetch. These readers flatten them with explicit schemas; the "current" version of a
chat or user is picked with one ordered ``max`` over a struct, a plain aggregate with map-side
combining, so a user fetched many times never becomes a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators.media import CLASSIFIED_POSTS_SQL, media_columns
from parley.sources.schemas import CHANNEL_POSTS, CHAT_PROFILES, GROUP_PAGES, USER_PROFILES


def read_landed(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read landed payload files of one kind with their explicit schema."""
    reader = spark.read.schema(schema)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def read_group_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_landed(spark, path, GROUP_PAGES, fmt)


def read_channel_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_landed(spark, path, CHANNEL_POSTS, fmt)


def read_chat_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_landed(spark, path, CHAT_PROFILES, fmt)


def read_user_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_landed(spark, path, USER_PROFILES, fmt)


def parse_group_messages(pages: DataFrame) -> DataFrame:
    """One message row per element of every page; nothing is deduplicated."""
    item = F.explode("messages").alias("m")
    flat = pages.select("fetched_at", item)
    content = F.col("m.content")
    return flat.select(
        "fetched_at",
        F.col("m.id").alias("id"),
        F.timestamp_seconds(F.col("m.date")).alias("send_date"),
        F.col("m.chat_id").alias("chat_id"),
        F.col("m.sender_user_id").alias("sender_user_id"),
        content.getField("@type").alias("content_type"),
        content.getField("text").getField("text").alias("message_text"),
        F.lit(None).cast("string").alias("metadata"),
        F.lit(None).cast("string").alias("uploaded"),
    )


PARSE_GROUP_MESSAGES_SQL = """
WITH e AS (SELECT fetched_at, unnest(messages) AS m FROM group_pages)
SELECT fetched_at, m.id, to_timestamp(m.date) AS send_date, m.chat_id, m.sender_user_id,
       m.content."@type" AS content_type, m.content.text.text AS message_text,
       CAST(NULL AS VARCHAR) AS metadata, CAST(NULL AS VARCHAR) AS uploaded
FROM e
"""


def parse_channel_messages(posts: DataFrame) -> DataFrame:
    """One message row per landed channel post version, media classified.

    The channel is the sender; ``metadata`` is the derived file name, else the page URL.
    """
    classified = posts.select("*", *media_columns())
    return classified.select(
        "fetched_at", "id",
        F.col("date").alias("send_date"),
        F.col("channel_id").alias("chat_id"),
        F.col("channel_id").alias("sender_user_id"),
        "content_type",
        F.col("message").alias("message_text"),
        F.coalesce(F.col("file_name"), F.col("url")).alias("metadata"),
        F.lit(None).cast("string").alias("uploaded"),
    )


PARSE_CHANNEL_MESSAGES_SQL = CLASSIFIED_POSTS_SQL + """
SELECT fetched_at, id, send_date, chat_id, sender_user_id, content_type, message_text, metadata,
       CAST(NULL AS VARCHAR) AS uploaded FROM cls
"""


def parse_chats(profiles: DataFrame) -> DataFrame:
    """One current row per chat id: the latest fetch (ties: greatest title, then username)."""
    latest = profiles.groupBy("id").agg(F.max(F.struct("fetched_at", "title", "username")).alias("v"))
    return latest.select("id", F.col("v.title").alias("title"), F.col("v.username").alias("username"))


PARSE_CHATS_SQL = """
WITH r AS (SELECT id, title, username, row_number() OVER (PARTITION BY id
             ORDER BY fetched_at DESC, title DESC NULLS LAST, username DESC NULLS LAST) AS rn FROM chat_profiles)
SELECT id, title, username FROM r WHERE rn = 1
"""


def parse_users(profiles: DataFrame) -> DataFrame:
    """One current row per user id (latest fetch; ties: greatest names), type flattened."""
    typed = profiles.select("id", "fetched_at", "first_name", "last_name", "username",
                            F.col("type").getField("@type").alias("type"))
    latest = typed.groupBy("id").agg(
        F.max(F.struct("fetched_at", "first_name", "last_name", "username", "type")).alias("v"))
    return latest.select("id", *[F.col(f"v.{c}").alias(c) for c in ("first_name", "last_name", "username", "type")])


PARSE_USERS_SQL = """
WITH r AS (SELECT id, first_name, last_name, username, type."@type" AS type, row_number() OVER (PARTITION BY id
        ORDER BY fetched_at DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 username DESC NULLS LAST, type."@type" DESC NULLS LAST) AS rn FROM user_profiles)
SELECT id, first_name, last_name, username, type FROM r WHERE rn = 1
"""
