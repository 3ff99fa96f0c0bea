"""Explicit schemas of the archive tables and the landed payloads.

Nothing is inferred: every reader passes one of these, so a malformed file fails loudly or
yields nulls instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, TS, I = T.LongType(), T.StringType(), T.TimestampType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The stored archive. Identity is (chat_id, id); id alone repeats across chats.
MESSAGES = _struct(
    ("id", L), ("send_date", TS), ("chat_id", L), ("sender_user_id", L),
    ("content_type", S), ("message_text", S), ("metadata", S), ("uploaded", S),
)
MESSAGE_COLUMNS = MESSAGES.fieldNames()

CHATS = _struct(("id", L), ("title", S), ("username", S))
USERS = _struct(("id", L), ("first_name", S), ("last_name", S), ("username", S), ("type", S))

# One landed page of group history: up to a page of messages of one chat, newest first.
GROUP_MESSAGE = _struct(
    ("id", L), ("date", L), ("chat_id", L), ("sender_user_id", L),
    ("content", _struct(("@type", S), ("text", _struct(("text", S))))),
)
GROUP_PAGES = _struct(("fetched_at", TS), ("messages", T.ArrayType(GROUP_MESSAGE, True)))

# One landed version of a channel post; media is a tagged union with an ordered attribute list.
MEDIA_ATTRIBUTE = _struct(("kind", S), ("file_name", S))
MEDIA = _struct(("kind", S), ("url", S), ("attributes", T.ArrayType(MEDIA_ATTRIBUTE, True)))
CHANNEL_POSTS = _struct(
    ("fetched_at", TS), ("channel_id", L), ("id", L), ("date", TS), ("message", S), ("media", MEDIA),
)

CHAT_PROFILES = _struct(("id", L), ("title", S), ("username", S), ("fetched_at", TS))
USER_PROFILES = _struct(
    ("id", L), ("first_name", S), ("last_name", S), ("username", S),
    ("type", _struct(("@type", S))), ("fetched_at", TS),
)

# Folder listings: path = <root>/<folder>/<name>, folder is the chat id as text.
FILES = _struct(("path", S), ("folder", S), ("name", S), ("size", L))

TRANSFER_LOG = _struct(
    ("attempt_id", L), ("attempted_at", TS), ("kind", S), ("source", S),
    ("dest_key", S), ("status", S), ("url", S),
)

ALIAS_WORDS = _struct(("line_no", I), ("word", S))

TABLES: dict[str, T.StructType] = {
    "messages": MESSAGES,
    "chats": CHATS,
    "users": USERS,
    "group_pages": GROUP_PAGES,
    "channel_posts": CHANNEL_POSTS,
    "chat_profiles": CHAT_PROFILES,
    "user_profiles": USER_PROFILES,
    "media_files": FILES,
    "remote_files": FILES,
    "transfer_log": TRANSFER_LOG,
    "alias_words": ALIAS_WORDS,
}
