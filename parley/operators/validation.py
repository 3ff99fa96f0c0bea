"""Archive validation: every stored row is good or quarantined with the first reason that applies.

Reasons, in order: ``null_key`` (id, chat_id, send_date or sender missing), ``duplicate`` (a
later exact copy of a row; one copy stays), ``conflict`` (rows share ``(chat_id, id)`` but differ
in some column; all of them are bad) and ``unknown_chat`` (no chats row).

Exact copies are counted per distinct row (map-side combined, so even one row copied a billion
times is cheap), versions per key are counted over those distinct rows, and each is then repeated
as often as it was found. The input is read once and no row is matched back to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.sources.schemas import MESSAGE_COLUMNS

NULL_KEY, DUPLICATE, CONFLICT, UNKNOWN_CHAT = "null_key", "duplicate", "conflict", "unknown_chat"
KEY_COLUMNS = ("id", "chat_id", "send_date", "sender_user_id")
COPY_BLOCK = 65_536


def archive_validation(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """All input rows, unchanged, with ``reason`` (null for good rows)."""
    rows = messages.select(*MESSAGE_COLUMNS)
    null_key = F.lit(False)
    for c in KEY_COLUMNS:
        null_key = null_key | F.col(c).isNull()
    versions = (rows.where(~null_key).groupBy(*MESSAGE_COLUMNS).agg(F.count("*").alias("__copies"))
                .withColumn("__versions", F.count("*").over(Window.partitionBy("chat_id", "id"))))
    known = chats.select(F.col("id").alias("__known_id")).distinct()
    first_reason = (F.when(F.col("__versions") > 1, F.lit(CONFLICT))
                    .when(F.col("__known_id").isNull(), F.lit(UNKNOWN_CHAT)))
    # Copies are numbered in blocks, so that no array grows with their number.
    block = F.explode(F.sequence(F.lit(0), F.floor((F.col("__copies") - 1) / COPY_BLOCK)))
    within = F.least(F.lit(COPY_BLOCK), F.col("__copies") - F.col("__block") * COPY_BLOCK)
    repeated = (versions.join(known, F.col("chat_id") == F.col("__known_id"), "left")
                .withColumn("__block", block)
                .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), within))))
    is_first = (F.col("__block") == 0) & (F.col("__copy") == 1)
    checked = repeated.select(*MESSAGE_COLUMNS, F.when(is_first, first_reason).otherwise(F.lit(DUPLICATE)).alias("reason"))
    bad_keys = rows.where(null_key).select(*MESSAGE_COLUMNS, F.lit(NULL_KEY).alias("reason"))
    return checked.unionByName(bad_keys)


ARCHIVE_VALIDATION_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS tag FROM messages),
k AS (SELECT * FROM r WHERE id IS NOT NULL AND chat_id IS NOT NULL AND send_date IS NOT NULL
      AND sender_user_id IS NOT NULL),
c AS (SELECT *, row_number() OVER (PARTITION BY id, send_date, chat_id, sender_user_id, content_type, message_text,
                                   metadata, uploaded ORDER BY tag) AS copy,
             count(*) OVER (PARTITION BY chat_id, id) AS n_rows FROM k),
v AS (SELECT chat_id, id, count(*) AS n_versions FROM (SELECT DISTINCT * EXCLUDE (tag, copy, n_rows) FROM c)
      GROUP BY ALL)
SELECT c.id, send_date, c.chat_id, sender_user_id, content_type, message_text, metadata, uploaded,
       CASE WHEN copy > 1 THEN 'duplicate' WHEN v.n_versions > 1 THEN 'conflict'
            WHEN c.chat_id NOT IN (SELECT id FROM chats) THEN 'unknown_chat' END AS reason
FROM c JOIN v ON v.chat_id = c.chat_id AND v.id = c.id
UNION ALL
SELECT id, send_date, chat_id, sender_user_id, content_type, message_text, metadata, uploaded, 'null_key'
FROM r WHERE id IS NULL OR chat_id IS NULL OR send_date IS NULL OR sender_user_id IS NULL
"""


def clean_archive(validated: DataFrame) -> DataFrame:
    """The good rows, one per ``(chat_id, id)``."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def quarantine(validated: DataFrame) -> DataFrame:
    """The bad rows with their reason."""
    return validated.where(F.col("reason").isNotNull())
