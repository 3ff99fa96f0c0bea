"""Incremental ingest: checkpoints, slicing landed history, and merging it into the archive.

The archive is keyed by ``(chat_id, id)``. A load never edits text, date or sender of a stored
message. Group history only inserts; channel history may also refresh ``content_type`` and
``metadata`` of *unsettled* stored rows (not uploaded and typed neither ``text`` nor ``web``).

Several versions of one post can arrive in one batch. They reduce to one row per key with an
order-independent rule, so that the result does not depend on how the input is batched:
text, date and sender come from the earliest fetch; type and metadata from the earliest version
typed ``text`` or ``web`` (it settles the row), else from the latest one. Every part of that rule
is a ``min``/``max`` over a struct, i.e. a commutative aggregate with map-side combining, so the
streaming ingest can reduce each batch on its own and combine the results.

Merges are one full outer join on ``(chat_id, id)``; the stored side is deduplicated on the
same key first, so its shuffle is reused by the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import SETTLED_TYPES, is_settled, utc_instant
from parley.operators.media import CLASSIFIED_POSTS_SQL, media_columns
from parley.operators.selection import distinct_messages
from parley.sources.landed import parse_channel_messages, parse_chats, parse_group_messages, parse_users
from parley.sources.schemas import MESSAGE_COLUMNS

DEFAULT_FLOOR = "2022-02-24"
KEY = ["chat_id", "id"]


# --- chats and users -----------------------------------------------------------------------

def select_chats(chats: DataFrame, titles: Sequence[str] = (), usernames: Sequence[str] = ()) -> DataFrame:
    """Chats on an allow-list: exact title (groups) or exact username (channels)."""
    keep = F.col("title").isin(list(titles)) | F.col("username").isin(list(usernames))
    return chats.where(F.coalesce(keep, F.lit(False)))


SELECT_CHATS_SQL = """
SELECT * FROM chats WHERE title IN (SELECT unnest({titles})) OR username IN (SELECT unnest({usernames}))
"""


def upsert_by_id(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows of ``incoming`` replace stored rows with the same ``id``; other stored rows stay."""
    return stored.join(incoming.select("id"), "id", "left_anti").unionByName(incoming)


def upsert_chats(chats: DataFrame, profiles: DataFrame) -> DataFrame:
    """The chats table after loading landed chat payloads (title and username overwritten,
    nulls included)."""
    return upsert_by_id(chats.select("id", "title", "username"), parse_chats(profiles))


UPSERT_CHATS_SQL = """
WITH r AS (SELECT id, title, username, row_number() OVER (PARTITION BY id
             ORDER BY fetched_at DESC, title DESC NULLS LAST, username DESC NULLS LAST) AS rn FROM chat_profiles),
inc AS (SELECT id, title, username FROM r WHERE rn = 1)
SELECT * FROM inc UNION ALL SELECT id, title, username FROM chats WHERE id NOT IN (SELECT id FROM inc)
"""


def batch_senders(pages: DataFrame) -> DataFrame:
    """Distinct sender ids of a landed group batch."""
    return pages.select(F.explode("messages.sender_user_id").alias("id")).where(F.col("id").isNotNull()).distinct()


def sync_senders(users: DataFrame, pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """The users table after storing the profiles of a batch's senders (profiles of other ids
    are ignored; senders without a profile are not added)."""
    fresh = parse_users(profiles).join(batch_senders(pages), "id", "left_semi")
    return upsert_by_id(users.select("id", "first_name", "last_name", "username", "type"), fresh)


SYNC_SENDERS_SQL = """
WITH s AS (SELECT DISTINCT unnest(messages).sender_user_id AS id FROM group_pages),
r AS (SELECT id, first_name, last_name, username, type."@type" AS type, row_number() OVER (PARTITION BY id
        ORDER BY fetched_at DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 username DESC NULLS LAST, type."@type" DESC NULLS LAST) AS rn FROM user_profiles),
inc AS (SELECT id, first_name, last_name, username, type FROM r WHERE rn = 1 AND id IN (SELECT id FROM s))
SELECT * FROM inc UNION ALL SELECT * FROM users WHERE id NOT IN (SELECT id FROM inc)
"""


# --- checkpoints ---------------------------------------------------------------------------

def chat_checkpoints(messages: DataFrame, chats: DataFrame, redownload: bool = False,
                     floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Resume point of every chat: last stored id (0 if none) and latest send date (``floor``
    if none or on ``redownload``)."""
    per_chat = messages.groupBy("chat_id").agg(F.max("id").alias("last_id"), F.max("send_date").alias("latest"))
    lower = utc_instant(floor) if redownload else F.coalesce(F.col("latest"), utc_instant(floor))
    return (chats.select(F.col("id").alias("chat_id"))
            .join(per_chat, "chat_id", "left")
            .select("chat_id", F.coalesce(F.col("last_id"), F.lit(0)).cast("long").alias("last_id"),
                    lower.alias("lower_bound")))


CHAT_CHECKPOINTS_SQL = """
SELECT c.id AS chat_id, coalesce(max(m.id), 0) AS last_id,
       coalesce(max(m.send_date), TIMESTAMPTZ '2022-02-24 00:00:00+00') AS lower_bound
FROM chats c LEFT JOIN messages m ON m.chat_id = c.id GROUP BY c.id
"""


def keep_from_checkpoint(rows: DataFrame, messages: DataFrame, redownload: bool = False,
                         floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Landed rows dated at or after their chat's latest stored send date (``floor`` when the
    chat has none, or for every chat on ``redownload``).

    The per-chat bounds are one row per chat, a small side that AQE broadcasts.
    """
    if redownload:
        return rows.where(F.col("send_date") >= utc_instant(floor))
    bounds = messages.groupBy("chat_id").agg(F.max("send_date").alias("lower_bound"))
    return (rows.join(bounds, "chat_id", "left")
            .where(F.col("send_date") >= F.coalesce(F.col("lower_bound"), utc_instant(floor)))
            .drop("lower_bound"))


# --- reducing versions ---------------------------------------------------------------------

def reduce_versions(rows: DataFrame) -> DataFrame:
    """Partial aggregates of landed versions per ``(chat_id, id)``; combine with ``finish_versions``.

    Ties on ``fetched_at`` go to the smallest ``(content_type, metadata, message_text)``, nulls
    first. Every buffer is a ``min``/``max``, so partial results can be merged in any order.
    """
    order = [F.col("content_type"), F.col("metadata"), F.col("message_text")]
    earliest = F.struct(F.col("fetched_at"), *order, F.col("send_date"), F.col("sender_user_id"))
    settling = F.when(F.col("content_type").isin(*SETTLED_TYPES),
                      F.struct(F.col("fetched_at"), F.col("content_type").alias("ct"), F.col("metadata").alias("md"),
                               F.col("message_text").alias("tx")))
    latest = F.struct((-F.unix_micros("fetched_at")).alias("neg"), F.col("content_type").alias("ct"),
                      F.col("metadata").alias("md"), F.col("message_text").alias("tx"))
    return rows.groupBy(*KEY).agg(
        F.min(earliest).alias("earliest"), F.min(settling).alias("settling"), F.min(latest).alias("latest"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))


def combine_reduced(parts: DataFrame) -> DataFrame:
    """Merge several partial reductions of the same keys (e.g. from different batches)."""
    return parts.groupBy(*KEY).agg(
        F.min("earliest").alias("earliest"), F.min("settling").alias("settling"), F.min("latest").alias("latest"),
        F.min("first_fetched").alias("first_fetched"), F.max("last_fetched").alias("last_fetched"))


def finish_versions(reduced: DataFrame) -> DataFrame:
    """One message row per key from the reduced buffers."""
    has_settling = F.col("settling").isNotNull()
    return reduced.select(
        *KEY,
        F.col("earliest.send_date").alias("send_date"),
        F.col("earliest.message_text").alias("message_text"),
        F.when(has_settling, F.col("settling.ct")).otherwise(F.col("latest.ct")).alias("content_type"),
        F.when(has_settling, F.col("settling.md")).otherwise(F.col("latest.md")).alias("metadata"),
        F.col("earliest.sender_user_id").alias("sender_user_id"),
        "first_fetched", "last_fetched")


def incremental_slice(posts: DataFrame, messages: DataFrame, redownload: bool = False,
                      floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Landed channel posts at or after their channel's checkpoint, one row per message."""
    kept = keep_from_checkpoint(parse_channel_messages(posts), messages.select("chat_id", "send_date"),
                                redownload, floor)
    return finish_versions(reduce_versions(kept)).select(
        "chat_id", "id", "send_date", "message_text", "content_type", "metadata", "first_fetched", "last_fetched")


_CLASSIFIED = CLASSIFIED_POSTS_SQL

_REDUCED = """,
e AS (SELECT *, row_number() OVER (PARTITION BY chat_id, id ORDER BY fetched_at, content_type NULLS FIRST,
                metadata NULLS FIRST, message_text NULLS FIRST) AS rn_e,
             row_number() OVER (PARTITION BY chat_id, id ORDER BY fetched_at DESC, content_type NULLS FIRST,
                metadata NULLS FIRST, message_text NULLS FIRST) AS rn_l,
             CASE WHEN content_type IN ('text', 'web') THEN row_number() OVER (PARTITION BY chat_id, id,
                content_type IN ('text', 'web') ORDER BY fetched_at, content_type NULLS FIRST, metadata NULLS FIRST,
                message_text NULLS FIRST) END AS rn_s
      FROM kept),
red AS (SELECT chat_id, id,
          any_value(send_date) FILTER (WHERE rn_e = 1) AS send_date,
          any_value(message_text) FILTER (WHERE rn_e = 1) AS message_text,
          coalesce(any_value(content_type) FILTER (WHERE rn_s = 1), any_value(content_type) FILTER (WHERE rn_l = 1))
            AS content_type,
          CASE WHEN count(*) FILTER (WHERE rn_s = 1) > 0 THEN any_value(metadata) FILTER (WHERE rn_s = 1)
               ELSE any_value(metadata) FILTER (WHERE rn_l = 1) END AS metadata,
          min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
        FROM e GROUP BY chat_id, id)"""

INCREMENTAL_SLICE_SQL = _CLASSIFIED + """,
b AS (SELECT chat_id, max(send_date) AS lower_bound FROM messages GROUP BY chat_id),
kept AS (SELECT cls.* FROM cls LEFT JOIN b USING (chat_id)
         WHERE cls.send_date >= coalesce(b.lower_bound, TIMESTAMPTZ '2022-02-24 00:00:00+00'))""" + _REDUCED + """
SELECT chat_id, id, send_date, message_text, content_type, metadata, first_fetched, last_fetched FROM red
"""


# --- settled rows and merging --------------------------------------------------------------

def settled_keys(messages: DataFrame) -> DataFrame:
    """Keys of stored rows that a channel load leaves alone."""
    return (messages.select(*KEY, "content_type", "uploaded")
            .where(is_settled(F.col("content_type"), F.col("uploaded"))).select(*KEY).distinct())


def unsettled_messages(posts: DataFrame, messages: DataFrame) -> DataFrame:
    """Parsed landed posts whose stored message is absent or not settled (repeats kept)."""
    rows = parse_channel_messages(posts)
    return rows.join(settled_keys(messages), KEY, "left_anti").select(*rows.columns)


UNSETTLED_MESSAGES_SQL = _CLASSIFIED + """
SELECT fetched_at, id, send_date, chat_id, sender_user_id, content_type, message_text, metadata,
       CAST(NULL AS VARCHAR) AS uploaded
FROM cls WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.chat_id = cls.chat_id AND m.id = cls.id
                           AND (m.uploaded IS NOT NULL OR m.content_type IN ('text', 'web')))
"""


def merge_messages(stored: DataFrame, incoming: DataFrame, update: bool = True) -> DataFrame:
    """The whole archive after merging one reduced row per key of ``incoming``.

    New keys are inserted (``uploaded`` null); settled stored rows stay; unsettled ones take the
    incoming ``content_type`` and ``metadata`` (even null) when ``update`` is true.
    """
    s = distinct_messages(stored.select(*MESSAGE_COLUMNS))
    i = incoming.select(*KEY, *[F.col(c).alias(f"in_{c}") for c in
                                ("send_date", "sender_user_id", "content_type", "message_text", "metadata")])
    j = s.withColumn("__stored", F.lit(True)).join(i.withColumn("__incoming", F.lit(True)), KEY, "full_outer")
    stored_row = F.col("__stored").isNotNull()
    only_incoming = ~stored_row
    refresh = (stored_row & F.col("__incoming").isNotNull()
               & ~is_settled(F.col("content_type"), F.col("uploaded")))
    if not update:
        refresh = F.lit(False)

    def pick(c: str) -> Column:
        if c in ("content_type", "metadata"):
            return (F.when(only_incoming, F.col(f"in_{c}")).when(refresh, F.col(f"in_{c}"))
                    .otherwise(F.col(c))).alias(c)
        if c == "uploaded":
            return F.when(only_incoming, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c in KEY:
            return F.col(c)
        return F.when(only_incoming, F.col(f"in_{c}")).otherwise(F.col(c)).alias(c)

    return j.select(*[pick(c) for c in MESSAGE_COLUMNS])


def channel_merge_input(posts: DataFrame) -> DataFrame:
    """Landed posts classified and reduced to one row per key, no date filter."""
    return finish_versions(reduce_versions(parse_channel_messages(posts)))


_MERGE_TAIL = """,
s AS (SELECT DISTINCT * FROM messages)
SELECT coalesce(s.id, red.id) AS id, coalesce(s.send_date, red.send_date) AS send_date,
       coalesce(s.chat_id, red.chat_id) AS chat_id,
       CASE WHEN s.id IS NULL THEN red.chat_id ELSE s.sender_user_id END AS sender_user_id,
       CASE WHEN s.id IS NULL THEN red.content_type
            WHEN red.id IS NOT NULL AND NOT (s.uploaded IS NOT NULL OR coalesce(s.content_type IN ('text', 'web'), false))
              THEN red.content_type ELSE s.content_type END AS content_type,
       CASE WHEN s.id IS NULL THEN red.message_text ELSE s.message_text END AS message_text,
       CASE WHEN s.id IS NULL THEN red.metadata
            WHEN red.id IS NOT NULL AND NOT (s.uploaded IS NOT NULL OR coalesce(s.content_type IN ('text', 'web'), false))
              THEN red.metadata ELSE s.metadata END AS metadata,
       s.uploaded AS uploaded
FROM s FULL OUTER JOIN red ON s.chat_id = red.chat_id AND s.id = red.id
"""

MERGE_MESSAGES_SQL = _CLASSIFIED + """,
kept AS (SELECT * FROM cls)""" + _REDUCED + _MERGE_TAIL


def merge_channel_posts(messages: DataFrame, posts: DataFrame, update: bool = True) -> DataFrame:
    """Merge every landed post version into the archive (no date filter)."""
    return merge_messages(messages, channel_merge_input(posts), update)


def channel_history_ingest(messages: DataFrame, posts: DataFrame, redownload: bool = False,
                           floor: str = DEFAULT_FLOOR) -> DataFrame:
    """The archive after an incremental channel load: checkpoint per channel, reduce, merge."""
    sliced = incremental_slice(posts, messages, redownload, floor)
    return merge_messages(messages, sliced.withColumn("sender_user_id", F.col("chat_id")))


CHANNEL_HISTORY_INGEST_SQL = _CLASSIFIED + """,
b AS (SELECT chat_id, max(send_date) AS lower_bound FROM messages GROUP BY chat_id),
kept AS (SELECT cls.* FROM cls LEFT JOIN b USING (chat_id)
         WHERE cls.send_date >= coalesce(b.lower_bound, TIMESTAMPTZ '2022-02-24 00:00:00+00'))""" + _REDUCED + _MERGE_TAIL

STREAM_INGEST_SQL = _CLASSIFIED + """,
kept AS (SELECT * FROM cls WHERE send_date >= TIMESTAMPTZ '2022-02-24 00:00:00+00')""" + _REDUCED + _MERGE_TAIL


def download_plan(posts: DataFrame, messages: DataFrame, files: DataFrame, root: str = "download") -> DataFrame:
    """Media files of unsettled incoming posts not yet present (non-empty) in the local folder."""
    incoming = posts.select("*", *media_columns())
    rows = (incoming.where(F.col("file_name").isNotNull())
            .select(F.col("channel_id").alias("chat_id"), "id", "file_name")
            .join(settled_keys(messages), KEY, "left_anti"))
    paths = rows.select(*KEY, F.concat_ws("/", F.lit(root), F.col("chat_id").cast("string"),
                                          F.col("file_name")).alias("path"))
    present = files.where(F.col("size") > 0).select("path")
    return paths.join(present, "path", "left_anti").select(*KEY, "path").distinct()


DOWNLOAD_PLAN_SQL = _CLASSIFIED + """
SELECT DISTINCT chat_id, id, 'download/' || CAST(chat_id AS VARCHAR) || '/' || file_name AS path
FROM cls WHERE file_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.chat_id = cls.chat_id AND m.id = cls.id
                  AND (m.uploaded IS NOT NULL OR m.content_type IN ('text', 'web')))
  AND 'download/' || CAST(chat_id AS VARCHAR) || '/' || file_name NOT IN (SELECT path FROM media_files WHERE size > 0)
"""


# --- group history -------------------------------------------------------------------------

def group_history_ingest(messages: DataFrame, pages: DataFrame) -> DataFrame:
    """The archive after loading landed group pages: new messages at or past each chat's last
    stored id are inserted (earliest fetch wins); stored rows never change."""
    stored = distinct_messages(messages.select(*MESSAGE_COLUMNS))
    last_ids = messages.groupBy("chat_id").agg(F.max("id").alias("last_id"))
    rows = parse_group_messages(pages)
    kept = (rows.join(last_ids, "chat_id", "left")
            .where(F.col("id") >= F.coalesce(F.col("last_id"), F.lit(0))))
    version = F.struct("fetched_at", F.col("content_type"), F.col("message_text"), "send_date", "sender_user_id")
    first = kept.groupBy(*KEY).agg(F.min(version).alias("v"))
    new = (first.join(stored.select(*KEY), KEY, "left_anti")
           .select(F.col("id"), F.col("v.send_date").alias("send_date"), "chat_id",
                   F.col("v.sender_user_id").alias("sender_user_id"), F.col("v.content_type").alias("content_type"),
                   F.col("v.message_text").alias("message_text"),
                   F.lit(None).cast("string").alias("metadata"), F.lit(None).cast("string").alias("uploaded")))
    return stored.unionByName(new)


GROUP_HISTORY_INGEST_SQL = """
WITH s AS (SELECT DISTINCT * FROM messages),
last AS (SELECT chat_id, max(id) AS last_id FROM s GROUP BY chat_id),
e AS (SELECT fetched_at, unnest(messages) AS m FROM group_pages),
r AS (SELECT fetched_at, m.id AS id, to_timestamp(m.date) AS send_date, m.chat_id AS chat_id,
             m.sender_user_id AS sender_user_id, m.content."@type" AS content_type,
             m.content.text.text AS message_text FROM e),
k AS (SELECT r.*, row_number() OVER (PARTITION BY r.chat_id, r.id ORDER BY fetched_at, content_type NULLS FIRST,
             message_text NULLS FIRST, send_date, sender_user_id) AS rn
      FROM r LEFT JOIN last USING (chat_id) WHERE r.id >= coalesce(last.last_id, 0))
SELECT * FROM s
UNION ALL
SELECT id, send_date, chat_id, sender_user_id, content_type, message_text, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM k WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM s WHERE s.chat_id = k.chat_id AND s.id = k.id)
"""


# --- whole loads ---------------------------------------------------------------------------

def split_landed(pages: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pages and posts without messages that lack an id, chat, sender or date, and those messages as rows."""
    needed = ("id", "chat_id", "sender_user_id", "send_date")
    lacking = F.greatest(*(F.col(c).isNull() for c in needed))
    landed = parse_group_messages(pages).unionByName(parse_channel_messages(posts))
    whole = lambda m: m.isNotNull() & m["id"].isNotNull() & m["chat_id"].isNotNull() & m["sender_user_id"].isNotNull() & m["date"].isNotNull()
    return (pages.withColumn("messages", F.filter("messages", whole)), posts.dropna(subset=["id", "channel_id", "date"]), landed.where(lacking))


def archive_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per chat in ``after``: stored_before, inserted, updated (type or metadata differ) and stored_after messages."""
    state = F.struct("content_type", "metadata")
    none = F.lit(None).cast("struct<content_type: string, metadata: string>")
    rows = (before.select(*KEY, state.alias("old"), none.alias("new")).unionAll(after.select(*KEY, none, state))
            .groupBy(*KEY).agg(F.max("old").alias("old"), F.max("new").alias("new")))
    was, is_now = F.col("old").isNotNull(), F.col("new").isNotNull()
    return rows.groupBy("chat_id").agg(
        F.count_if(was).alias("stored_before"), F.count_if(~was).alias("inserted"),
        F.count_if(was & is_now & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated"), F.count_if(is_now).alias("stored_after"))
