"""Selections every activity and report query starts from.

* ``distinct_messages``  – one row per ``(chat_id, id)``; repeated export rows are exact copies.
* ``messages_of_title``  – the messages of every chat carrying one exact title.
* ``chat_messages_base`` – those messages from senders with a users row, with display name,
  the base table of the report.

Chats are chosen by a semi join with the ``chats`` dimension, whatever their number. On an archive
partitioned by ``chat_id`` Spark prunes the partitions by the join's ids at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import display_name


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(chat_id, id)``.

    Copies of a key are exact repeats, so keeping any one is exact. The shuffle is keyed by
    ``(chat_id, id)``, which spreads even the largest chat evenly over partitions.
    """
    return messages.dropDuplicates(["chat_id", "id"])


class ChatSelection:
    """A set of chats (one column ``id``), with the title they share if they were chosen by it."""

    def __init__(self, chat_ids: DataFrame, title: str | None = None):
        self.title = title
        self._frame = chat_ids.select(F.col("id").alias("chat_id")).distinct()

    def apply(self, messages: DataFrame) -> DataFrame:
        return messages.join(self._frame, "chat_id", "left_semi")


# A chat title, or chats already resolved from one.
ChatArg = "str | ChatSelection"


def chats_titled(chats: DataFrame, title: str) -> DataFrame:
    """The chats whose title equals ``title`` exactly (case and spaces count)."""
    return chats.where(F.col("title") == F.lit(title)).select("id", "title")


def resolve_chat(chats: DataFrame, chat: "str | ChatSelection") -> ChatSelection:
    """The chats titled ``chat`` (an already resolved selection is returned as it is)."""
    return chat if isinstance(chat, ChatSelection) else ChatSelection(chats_titled(chats, chat), chat)


def restrict_to_chats(messages: DataFrame, chat_ids: DataFrame) -> DataFrame:
    """Keep messages whose chat is in ``chat_ids`` (one column ``id``)."""
    return ChatSelection(chat_ids).apply(messages)


def messages_of_title(messages: DataFrame, chats: DataFrame, title: "str | ChatSelection") -> DataFrame:
    """Distinct messages of all chats titled ``title``; chats sharing the title pool."""
    return distinct_messages(resolve_chat(chats, title).apply(messages))


def messages_of_known_chats(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Messages whose chat has a chats row (an inner join without duplication: ids are unique)."""
    return messages.join(chats.select(F.col("id").alias("chat_id")), "chat_id", "left_semi")


def sender_names(users: DataFrame) -> DataFrame:
    """``(sender_user_id, name)`` for every users row; name as the report prints it."""
    return users.select(
        F.col("id").alias("sender_user_id"),
        display_name(F.col("first_name"), F.col("last_name")).alias("name"),
    )


def chat_messages_base(messages: DataFrame, chats: DataFrame, users: DataFrame, title: ChatArg,
                       columns: tuple[str, ...] = ("chat_id", "id", "send_date", "content_type",
                                                   "message_text")) -> DataFrame:
    """The report's base selection: distinct messages of the titled chats whose sender has a
    users row, with ``name``. Only ``columns`` of the message are carried, so the scan prunes."""
    needed = list(dict.fromkeys(("chat_id", "id", "sender_user_id") + tuple(columns)))
    selected = messages_of_title(messages.select(*needed), chats, title)
    return selected.join(sender_names(users), "sender_user_id").select(*columns, "name")
