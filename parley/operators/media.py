"""Media bookkeeping: classify channel media, plan uploads and migrations, record transfers,
compare folders, and audit archive coverage.

Everything is a join or an aggregate over the archive and the folder listings; no file is
touched here (copying lives in ``parley.sources.object_store``). Per-file existence checks and
per-row lookups of the original tool become one semi/anti join on the file path or message key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import SETTLED_TYPES, file_extension, storage_key, utc_instant
from parley.operators.selection import distinct_messages, messages_of_known_chats

UPLOAD, MIGRATE, OK = "upload", "migrate", "ok"
DEFAULT_LEGACY_HOST = "olddrive.example"
DEFAULT_COVERAGE_CUTOFF = "2022-02-24"
LOCAL_MEDIA_ROOT = "download"


# --- classification ------------------------------------------------------------------------

def media_columns() -> list[Column]:
    """``content_type``, ``file_name`` and ``url`` of a landed channel post (columns ``id`` and
    ``media``).

    A document is a ``video`` only if its first video attribute comes before any file-name
    attribute; its file is ``<id><ext>`` from the first file-name attribute, else ``<id>.mp4``
    when it has a video attribute. Photos are ``<id>.jpeg``; resolved web pages carry a URL.
    """
    media = F.col("media")
    kinds = F.transform(media["attributes"], lambda a: a["kind"])
    f = F.array_position(kinds, "filename")
    v = F.array_position(kinds, "video")
    f_pos = F.nullif(f, F.lit(0))
    named = F.element_at(media["attributes"], f_pos.cast("int"))["file_name"]
    ident = F.col("id").cast("string")
    is_doc = media["kind"] == "document"
    content_type = (F.when(media.isNull(), F.lit("text"))
                    .when(media["kind"] == "photo", F.lit("photo"))
                    .when(media["kind"] == "webpage", F.lit("web"))
                    .when(is_doc & (F.coalesce(v, F.lit(0)) > 0) & ((F.coalesce(f, F.lit(0)) == 0) | (v < f)),
                          F.lit("video"))
                    .otherwise(F.lit("text")))
    file_name = (F.when(media["kind"] == "photo", F.concat(ident, F.lit(".jpeg")))
                 .when(is_doc & (F.coalesce(f, F.lit(0)) > 0), F.concat(ident, file_extension(named)))
                 .when(is_doc & (F.coalesce(v, F.lit(0)) > 0), F.concat(ident, F.lit(".mp4"))))
    url = F.when(media["kind"] == "webpage", media["url"])
    return [content_type.alias("content_type"), file_name.alias("file_name"), url.alias("url")]


def classify_media(posts: DataFrame) -> DataFrame:
    """Content type, media file name and link URL of each landed channel post, repeats kept."""
    return posts.select("channel_id", "id", "fetched_at", *media_columns())


CLASSIFY_MEDIA_SQL = """
WITH p AS (SELECT channel_id, id, fetched_at, media,
                  list_position(list_transform(media.attributes, lambda a: a.kind), 'filename') AS f,
                  list_position(list_transform(media.attributes, lambda a: a.kind), 'video') AS v
           FROM channel_posts),
q AS (SELECT *, media.attributes[f].file_name AS fname FROM p)
SELECT channel_id, id, fetched_at,
       CASE WHEN media IS NULL THEN 'text' WHEN media.kind = 'photo' THEN 'photo'
            WHEN media.kind = 'webpage' THEN 'web'
            WHEN media.kind = 'document' AND coalesce(v, 0) > 0 AND (coalesce(f, 0) = 0 OR v < f) THEN 'video'
            ELSE 'text' END AS content_type,
       CASE WHEN media.kind = 'photo' THEN CAST(id AS VARCHAR) || '.jpeg'
            WHEN media.kind = 'document' AND coalesce(f, 0) > 0
                 THEN CAST(id AS VARCHAR) || coalesce(regexp_extract(fname, '(?:^|/)\\.*[^./][^/]*(\\.[^./]*)$', 1), '')
            WHEN media.kind = 'document' AND coalesce(v, 0) > 0 THEN CAST(id AS VARCHAR) || '.mp4' END AS file_name,
       CASE WHEN media.kind = 'webpage' THEN media.url END AS url
FROM q
"""


# Landed channel posts as message rows with their media classified, as a DuckDB CTE named cls.
CLASSIFIED_POSTS_SQL = """
WITH p AS (SELECT *, list_position(list_transform(media.attributes, lambda a: a.kind), 'filename') AS f,
                  list_position(list_transform(media.attributes, lambda a: a.kind), 'video') AS v
           FROM channel_posts),
q AS (SELECT *, media.attributes[f].file_name AS fname FROM p),
cls AS (SELECT fetched_at, id, date AS send_date, channel_id AS chat_id, channel_id AS sender_user_id,
       CASE WHEN media IS NULL THEN 'text' WHEN media.kind = 'photo' THEN 'photo'
            WHEN media.kind = 'webpage' THEN 'web'
            WHEN media.kind = 'document' AND coalesce(v, 0) > 0 AND (coalesce(f, 0) = 0 OR v < f) THEN 'video'
            ELSE 'text' END AS content_type,
       message AS message_text,
       coalesce(CASE WHEN media.kind = 'photo' THEN CAST(id AS VARCHAR) || '.jpeg'
            WHEN media.kind = 'document' AND coalesce(f, 0) > 0
                 THEN CAST(id AS VARCHAR) || coalesce(regexp_extract(fname, '(?:^|/)\\.*[^./][^/]*(\\.[^./]*)$', 1), '')
            WHEN media.kind = 'document' AND coalesce(v, 0) > 0 THEN CAST(id AS VARCHAR) || '.mp4' END,
            CASE WHEN media.kind = 'webpage' THEN media.url END) AS metadata,
       CASE WHEN media.kind = 'document' AND coalesce(f, 0) > 0
                 THEN CAST(id AS VARCHAR) || coalesce(regexp_extract(fname, '(?:^|/)\\.*[^./][^/]*(\\.[^./]*)$', 1), '')
            WHEN media.kind = 'photo' THEN CAST(id AS VARCHAR) || '.jpeg'
            WHEN media.kind = 'document' AND coalesce(v, 0) > 0 THEN CAST(id AS VARCHAR) || '.mp4' END AS file_name
       FROM q)"""


# --- uploads -------------------------------------------------------------------------------

def pending_uploads(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Media messages of known chats not yet uploaded and with a non-empty file reference."""
    pending = (messages.select("chat_id", "id", "content_type", "uploaded", "metadata")
               .where(F.col("content_type").isNotNull() & ~F.col("content_type").isin(*SETTLED_TYPES)
                      & F.col("uploaded").isNull() & F.col("metadata").isNotNull() & (F.col("metadata") != "")))
    return distinct_messages(messages_of_known_chats(pending, chats)).select("chat_id", "id", "metadata")


PENDING_UPLOADS_SQL = """
SELECT DISTINCT chat_id, id, metadata FROM messages
WHERE chat_id IN (SELECT id FROM chats) AND content_type IS NOT NULL AND content_type NOT IN ('text', 'web')
  AND uploaded IS NULL AND metadata IS NOT NULL AND metadata <> ''
"""


def present_files(files: DataFrame) -> DataFrame:
    """Paths of listed files that exist with content (an empty file counts as absent)."""
    return files.where(F.col("size") > 0).select("path")


def upload_plan(pending: DataFrame, files: DataFrame, root: str = LOCAL_MEDIA_ROOT) -> DataFrame:
    """Pending uploads whose local file exists: source path and destination key."""
    planned = pending.select(
        "chat_id", "id",
        F.concat_ws("/", F.lit(root), F.col("chat_id").cast("string"), F.col("metadata")).alias("src"),
        storage_key(F.col("chat_id"), F.col("id"), F.col("metadata")).alias("dest_key"))
    return planned.join(present_files(files).withColumnRenamed("path", "src"), "src", "left_semi").select(
        "chat_id", "id", "src", "dest_key")


UPLOAD_PLAN_SQL = """
WITH p AS (""" + PENDING_UPLOADS_SQL + """)
SELECT chat_id, id, 'download/' || CAST(chat_id AS VARCHAR) || '/' || metadata AS src,
       CAST(chat_id AS VARCHAR) || '/' || CAST(id AS VARCHAR)
         || coalesce(regexp_extract(metadata, '(?:^|/)\\.*[^./][^/]*(\\.[^./]*)$', 1), '') AS dest_key
FROM p WHERE 'download/' || CAST(chat_id AS VARCHAR) || '/' || metadata IN (SELECT path FROM media_files WHERE size > 0)
"""


def successful_transfers(log: DataFrame, kind: str, keys: tuple[str, ...]) -> DataFrame:
    """Per ``keys``, the URL of the latest successful transfer of ``kind`` (ties: greatest URL)."""
    ok = log.where((F.col("kind") == kind) & (F.col("status") == OK))
    return ok.groupBy(*keys).agg(F.max(F.struct("attempted_at", "url"))["url"].alias("new_url"))


def _set_uploaded(messages: DataFrame, updates: DataFrame, on: list[str]) -> DataFrame:
    """Whole archive, one row per key, with ``uploaded`` replaced where ``updates`` has a URL."""
    archive = distinct_messages(messages)
    out = archive.join(updates, on, "left")
    cols = [F.coalesce(F.col("new_url"), F.col("uploaded")).alias("uploaded") if c == "uploaded" else F.col(c)
            for c in archive.columns]
    return out.select(*cols)


def record_uploads(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Set ``uploaded`` of not-yet-uploaded media messages whose upload succeeded."""
    urls = successful_transfers(log, UPLOAD, ("dest_key",))
    archive = distinct_messages(messages)
    eligible = (F.col("uploaded").isNull() & F.col("content_type").isNotNull()
                & ~F.col("content_type").isin(*SETTLED_TYPES))
    # Messages that cannot have an upload get a key of their own, which no transfer has, instead of sharing a null.
    keyed = archive.withColumn("dest_key", F.when(eligible, storage_key(F.col("chat_id"), F.col("id"), F.col("metadata")))
                               .otherwise(F.concat_ws("/", F.lit("-"), "chat_id", "id")))
    out = keyed.join(urls, "dest_key", "left")
    return out.select(*[F.coalesce(F.col("new_url"), F.col("uploaded")).alias("uploaded") if c == "uploaded"
                        else F.col(c) for c in archive.columns])


_OK_UPLOADS = """
ok AS (SELECT dest_key, arg_max(url, (attempted_at, url)) AS new_url FROM transfer_log
       WHERE kind = 'upload' AND status = 'ok' GROUP BY dest_key),
m AS (SELECT DISTINCT * FROM messages)"""

RECORD_UPLOADS_SQL = "WITH " + _OK_UPLOADS + """
SELECT id, send_date, chat_id, sender_user_id, content_type, message_text, metadata,
       coalesce(CASE WHEN uploaded IS NULL AND content_type NOT IN ('text', 'web') THEN ok.new_url END, uploaded)
         AS uploaded
FROM m LEFT JOIN ok ON ok.dest_key = CAST(m.chat_id AS VARCHAR) || '/' || CAST(m.id AS VARCHAR)
         || coalesce(regexp_extract(m.metadata, '(?:^|/)\\.*[^./][^/]*(\\.[^./]*)$', 1), '')
"""


def deletable_files(files: DataFrame, log: DataFrame) -> DataFrame:
    """Local files uploaded successfully at least once, with the first success time."""
    ok = (log.where((F.col("kind") == UPLOAD) & (F.col("status") == OK))
          .groupBy(F.col("source").alias("path")).agg(F.min("attempted_at").alias("uploaded_at")))
    return files.select("path").join(ok, "path")


DELETABLE_FILES_SQL = """
SELECT f.path, min(t.attempted_at) AS uploaded_at FROM media_files f
JOIN transfer_log t ON t.source = f.path AND t.kind = 'upload' AND t.status = 'ok' GROUP BY f.path
"""


def upload_lag(messages: DataFrame, log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per chat: media messages uploaded so far and the approximate median and 90th percentile
    of the hours from sending to the first successful upload.

    A message's upload is the earliest successful ``upload`` transfer to its storage key.
    Quantiles are ``percentile_approx`` (values that occur, ranks within ``n / accuracy``), whose
    memory does not grow with the chat.
    """
    first_ok = (log.where((F.col("kind") == UPLOAD) & (F.col("status") == OK))
                .groupBy("dest_key").agg(F.min("attempted_at").alias("uploaded_at")))
    media_rows = (messages.where(F.col("content_type").isNotNull() & ~F.col("content_type").isin(*SETTLED_TYPES))
                  .select("chat_id", "send_date", storage_key(F.col("chat_id"), F.col("id"), F.col("metadata")).alias("dest_key"))
                  .distinct())
    lags = media_rows.join(first_ok, "dest_key").select(
        "chat_id", ((F.unix_micros("uploaded_at") - F.unix_micros("send_date")) / 3.6e9).alias("lag_hours"))
    q = lags.groupBy("chat_id").agg(F.count("*").alias("n_uploaded"),
                                    F.percentile_approx("lag_hours", [0.5, 0.9], accuracy).alias("q"))
    return q.select("chat_id", "n_uploaded", F.col("q")[0].alias("p50_lag_hours"), F.col("q")[1].alias("p90_lag_hours"))


# --- migration -----------------------------------------------------------------------------

def migration_plan(messages: DataFrame, host: str = DEFAULT_LEGACY_HOST) -> DataFrame:
    """Messages whose media URL is on the legacy host: file id to fetch and new storage key."""
    legacy = messages.select("chat_id", "id", "uploaded", "metadata").where(F.col("uploaded").contains(host))
    return distinct_messages(legacy).select(
        "chat_id", "id",
        F.try_element_at(F.split(F.col("uploaded"), "/"), F.lit(-2)).alias("file_id"),
        storage_key(F.col("chat_id"), F.col("id"), F.col("metadata")).alias("dest_key"))


MIGRATION_PLAN_SQL = """
SELECT DISTINCT chat_id, id,
       CASE WHEN len(string_split(uploaded, '/')) >= 2 THEN string_split(uploaded, '/')[-2] END AS file_id,
       CAST(chat_id AS VARCHAR) || '/' || CAST(id AS VARCHAR)
         || coalesce(regexp_extract(metadata, '(?:^|/)\\.*[^./][^/]*(\\.[^./]*)$', 1), '') AS dest_key
FROM messages WHERE contains(uploaded, {host})
"""


def apply_migration(messages: DataFrame, log: DataFrame, host: str = DEFAULT_LEGACY_HOST) -> DataFrame:
    """Rewrite ``uploaded`` of migrated messages to their new public URL."""
    urls = successful_transfers(log, MIGRATE, ("source", "dest_key")).withColumnRenamed("source", "file_id")
    moved = migration_plan(messages, host).join(urls, ["file_id", "dest_key"]).select("chat_id", "id", "new_url")
    return _set_uploaded(messages, moved, ["chat_id", "id"])


APPLY_MIGRATION_SQL = """
WITH ok AS (SELECT source, dest_key, arg_max(url, (attempted_at, url)) AS new_url FROM transfer_log
            WHERE kind = 'migrate' AND status = 'ok' GROUP BY ALL),
plan AS (""" + MIGRATION_PLAN_SQL + """),
moved AS (SELECT plan.chat_id, plan.id, ok.new_url FROM plan JOIN ok ON ok.source = plan.file_id
          AND ok.dest_key = plan.dest_key),
m AS (SELECT DISTINCT * FROM messages)
SELECT m.id, send_date, m.chat_id, sender_user_id, content_type, message_text, metadata,
       coalesce(moved.new_url, uploaded) AS uploaded
FROM m LEFT JOIN moved ON moved.chat_id = m.chat_id AND moved.id = m.id
"""


def migration_outcomes(messages: DataFrame, log: DataFrame, host: str = DEFAULT_LEGACY_HOST) -> DataFrame:
    """Per message on the legacy host: old_url, attempts, outcome (``migrated``, ``failed`` or ``waiting``) and new_url."""
    done = (F.col("status") == OK) & F.col("url").isNotNull()
    tried = log.where(F.col("kind") == MIGRATE).groupBy(F.col("source").alias("file_id"), "dest_key").agg(
        F.count("*").alias("tries"), F.max(F.when(done, F.struct("attempted_at", "url")))["url"].alias("new_url"))
    old = distinct_messages(messages.where(F.col("uploaded").contains(host)).select("chat_id", "id", F.col("uploaded").alias("old_url")))
    return (migration_plan(messages, host).join(old, ["chat_id", "id"]).join(tried, ["file_id", "dest_key"], "left")
            .select("chat_id", "id", "old_url", F.coalesce("tries", F.lit(0)).cast("long").alias("attempts"),
                    F.when(F.col("new_url").isNotNull(), "migrated").when(F.col("tries") > 0, "failed").otherwise("waiting").alias("outcome"), "new_url"))


MIGRATION_OUTCOMES_SQL = """
WITH plan AS (""" + MIGRATION_PLAN_SQL + """),
old AS (SELECT DISTINCT chat_id, id, uploaded AS old_url FROM messages WHERE contains(uploaded, {host})),
t AS (SELECT source, dest_key, count(*) AS tries, arg_max(url, (attempted_at, url)) FILTER (WHERE status = 'ok' AND url IS NOT NULL) AS new_url
      FROM transfer_log WHERE kind = 'migrate' GROUP BY ALL)
SELECT plan.chat_id, plan.id, old_url, coalesce(tries, 0) AS attempts,
       CASE WHEN new_url IS NOT NULL THEN 'migrated' WHEN tries > 0 THEN 'failed' ELSE 'waiting' END AS outcome, new_url
FROM plan JOIN old ON old.chat_id = plan.chat_id AND old.id = plan.id LEFT JOIN t ON t.source = plan.file_id AND t.dest_key = plan.dest_key
"""


# --- folders -------------------------------------------------------------------------------

def sync_plan(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Per source file: ``copy`` if absent at the destination, ``skip`` if the same size there,
    ``replace`` otherwise. Files only at the destination are left alone."""
    dst = destination.select("folder", "name", F.col("size").alias("dst_size"))
    return (source.select("folder", "name", "size").join(dst, ["folder", "name"], "left")
            .select("folder", "name",
                    F.when(F.col("dst_size").isNull(), F.lit("copy"))
                    .when(F.col("dst_size") == F.col("size"), F.lit("skip"))
                    .otherwise(F.lit("replace")).alias("action")))


SYNC_PLAN_SQL = """
SELECT s.folder, s.name,
       CASE WHEN d.size IS NULL THEN 'copy' WHEN d.size = s.size THEN 'skip' ELSE 'replace' END AS action
FROM media_files s LEFT JOIN remote_files d ON d.folder = s.folder AND d.name = s.name
"""


def sync_copies(plan: DataFrame) -> DataFrame:
    """The files a sync plan wants moved, as copies between two folders laid out alike."""
    path = F.concat_ws("/", "folder", "name")
    return plan.where(F.col("action") != "skip").select(path.alias("src"), path.alias("dest_key"))


def media_reconciliation(messages: DataFrame, local: DataFrame, remote: DataFrame) -> DataFrame:
    """One row per media file that a message names or a folder lists: how many messages name it, how many of
    those have a public link, and its size in each folder (null where it isn't listed).

    A message names ``<chat_id>/<metadata>`` if its metadata is neither empty nor a link. The three sources
    meet in one grouping.
    """
    size, count = F.lit(None).cast("long"), F.lit(0).cast("long")
    named = distinct_messages(messages.where((F.col("metadata") != "") & ~F.col("metadata").contains("/"))
                              .select("chat_id", "id", "metadata", F.col("uploaded").isNotNull().cast("long").alias("linked")))
    rows = named.select(F.col("chat_id").cast("string").alias("folder"), F.col("metadata").alias("name"), F.lit(1).cast("long").alias("named"),
                        "linked", size.alias("local"), size.alias("remote"))
    rows = rows.unionAll(local.select("folder", "name", count, count, "size", size)).unionAll(remote.select("folder", "name", count, count, size, "size"))
    return rows.groupBy("folder", "name").agg(F.sum("named").alias("n_messages"), F.sum("linked").alias("n_linked"),
                                              F.max("local").alias("local_size"), F.max("remote").alias("remote_size"))


MEDIA_RECONCILIATION_SQL = """
WITH n AS (SELECT CAST(chat_id AS VARCHAR) AS folder, metadata AS name, count(DISTINCT id) AS n_messages,
                  count(DISTINCT id) FILTER (WHERE uploaded IS NOT NULL) AS n_linked
           FROM messages WHERE metadata <> '' AND NOT contains(metadata, '/') GROUP BY ALL)
SELECT folder, name, coalesce(n_messages, 0) AS n_messages, coalesce(n_linked, 0) AS n_linked, l.size AS local_size, r.size AS remote_size
FROM n FULL JOIN (SELECT folder, name, size FROM media_files) l USING (folder, name)
       FULL JOIN (SELECT folder, name, size FROM remote_files) r USING (folder, name)
"""


# --- coverage audits -----------------------------------------------------------------------

def chat_coverage(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Per chat with messages: first and last send date and counts of messages, media
    references (any non-null metadata) and uploads."""
    per_chat = (distinct_messages(messages.select("chat_id", "id", "send_date", F.col("metadata").isNotNull().alias("has_media"),
                                                 F.col("uploaded").isNotNull().alias("is_uploaded")))
                .groupBy("chat_id").agg(
                    F.min("send_date").alias("min_date"), F.max("send_date").alias("max_date"),
                    F.count("*").alias("message_count"), F.count_if("has_media").alias("media_count"),
                    F.count_if("is_uploaded").alias("uploaded_count")))
    return (chats.select(F.col("id"), "username")
            .join(per_chat.withColumnRenamed("chat_id", "id"), "id")
            .select("id", "username", "min_date", "max_date", "message_count", "media_count", "uploaded_count")
            .orderBy(F.asc_nulls_last("username"), "id"))


CHAT_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT chat_id, id, send_date, metadata, uploaded FROM messages)
SELECT c.id, c.username, min(m.send_date) AS min_date, max(m.send_date) AS max_date,
       count(*) AS message_count, count(m.metadata) AS media_count, count(m.uploaded) AS uploaded_count
FROM chats c JOIN m ON m.chat_id = c.id GROUP BY c.id, c.username
"""


def coverage_gaps(coverage: DataFrame, cutoff: str = DEFAULT_COVERAGE_CUTOFF) -> DataFrame:
    """Chats whose archive starts strictly after ``cutoff`` (UTC), so earlier history is missing."""
    return coverage.where(F.col("min_date") > utc_instant(cutoff))


COVERAGE_GAPS_SQL = "SELECT * FROM (" + CHAT_COVERAGE_SQL + ") WHERE min_date > TIMESTAMPTZ '2022-02-24 00:00:00+00'"


def upload_backlog(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Number of photos and videos of known chats not yet uploaded; one row, 0 if none."""
    backlog = (messages.select("chat_id", "id", "content_type", "uploaded")
               .where(F.col("content_type").isin("photo", "video") & F.col("uploaded").isNull()))
    return distinct_messages(messages_of_known_chats(backlog, chats)).agg(F.count("*").alias("backlog"))


UPLOAD_BACKLOG_SQL = """
SELECT count(*) AS backlog FROM (SELECT DISTINCT chat_id, id FROM messages
  WHERE chat_id IN (SELECT id FROM chats) AND content_type IN ('photo', 'video') AND uploaded IS NULL)
"""
