"""The edit history of channel posts, which merging into the archive does not keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.media import CLASSIFIED_POSTS_SQL
from parley.sources.landed import parse_channel_messages

KEY, STATE = ["chat_id", "id"], ["message_text", "content_type", "metadata"]


def post_revisions(posts: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per state that a landed post was seen in: chat_id, id, revision, seen_from, seen_until and the state.

    A post's stored state comes first, then its landed versions by ``fetched_at`` (ties by type, metadata
    and text, nulls first). Neighbouring equal states are one revision; a state that returns is a new one.
    ``seen_from`` is null for a revision that begins with the stored state, ``seen_until`` for the last one.
    """
    landed = parse_channel_messages(posts).select(*KEY, "fetched_at", *STATE).distinct()
    stored = (messages.select(*KEY, F.lit(None).cast("timestamp").alias("fetched_at"), *STATE)
              .join(landed.select(*KEY).distinct(), KEY, "left_semi").distinct())
    in_order = Window.partitionBy(*KEY).orderBy("fetched_at", "content_type", "metadata", "message_text")
    state = F.struct(*STATE)
    changed = (landed.unionByName(stored).withColumn("last", F.lag(state).over(in_order))
               .where(F.col("last").isNull() | ~state.eqNullSafe(F.col("last"))))
    return changed.select(*KEY, F.row_number().over(in_order).alias("revision"), F.col("fetched_at").alias("seen_from"),
                          F.lead("fetched_at").over(in_order).alias("seen_until"), *STATE)


POST_REVISIONS_SQL = CLASSIFIED_POSTS_SQL + """,
v AS (SELECT chat_id, id, fetched_at, message_text, content_type, metadata FROM cls
      UNION SELECT chat_id, id, NULL, message_text, content_type, metadata FROM messages WHERE (chat_id, id) IN (SELECT (chat_id, id) FROM cls)),
c AS (SELECT *, row_number() OVER w = 1 OR message_text IS DISTINCT FROM lag(message_text) OVER w OR content_type IS DISTINCT FROM lag(content_type) OVER w
                OR metadata IS DISTINCT FROM lag(metadata) OVER w AS changed
      FROM v WINDOW w AS (PARTITION BY chat_id, id ORDER BY fetched_at NULLS FIRST, content_type NULLS FIRST, metadata NULLS FIRST, message_text NULLS FIRST))
SELECT chat_id, id, CAST(row_number() OVER w AS INTEGER) AS revision, fetched_at AS seen_from, lead(fetched_at) OVER w AS seen_until,
       message_text, content_type, metadata
FROM c WHERE changed
WINDOW w AS (PARTITION BY chat_id, id ORDER BY fetched_at NULLS FIRST, content_type NULLS FIRST, metadata NULLS FIRST, message_text NULLS FIRST)
"""
