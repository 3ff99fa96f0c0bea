"""Activity shares: who writes, when, what, and how long, in one chat or in all chats.

Each operator takes the archive tables as DataFrames and returns a DataFrame. Counting happens
before the ``users`` join (per sender, then mapped to names), so the join sees one row per
sender and cell instead of one per message. Shares divide by the sum of the grouped counts, taken
over the group rows (never over messages), so no cross join and no second pass are needed.

Beside each operator is its reference SQL (DuckDB, tables registered as views under their own
names, ``{chat}`` and similar placeholders filled by ``parley.functions.sql_text.render_sql``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import (
    code_points,
    contains_any,
    percent_half_up,
    utc_day_index,
    utc_hour,
    utc_hour_text,
    utc_month_name,
    utc_month_start,
    utc_weekday_name,
    utc_year_text,
)
from parley.operators.selection import ChatArg, distinct_messages, messages_of_known_chats, messages_of_title

# Default keyword set of the keyword trend queries: Cyrillic stems for "coronavirus" and "virus".
DEFAULT_KEYWORDS = ("коронави", "коронови", "вирус")

WHO = ("username", "first_name", "last_name")


def with_share(counts: DataFrame, count_col: str = "message_count", out: str = "prop") -> DataFrame:
    """Add ``prop``: each row's percentage of the summed counts, rounded half up to 2 places.

    ``counts`` is already aggregated (one row per group: weekday, month, type, sender...). The
    total is one aggregated row that is attached as a column, so no task gathers the group rows;
    Spark runs the shuffle that both need once.
    """
    return (counts.withColumn("__total", counts.select(F.sum(count_col)).scalar())
            .withColumn(out, percent_half_up(F.col(count_col), F.col("__total")))
            .drop("__total"))


def _known_sender_counts(selection: DataFrame, users: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Messages per (sender, keys...), restricted to senders with a users row, with WHO columns."""
    per_sender = selection.groupBy("sender_user_id", *keys).agg(F.count("*").alias("n"))
    return per_sender.join(users.select(F.col("id").alias("sender_user_id"), *WHO), "sender_user_id")


# --- all chats -----------------------------------------------------------------------------

def chat_share(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Messages per chat title over known chats; chats with one title merge; null is a group."""
    per_chat = distinct_messages(messages.select("chat_id", "id")).groupBy("chat_id").agg(
        F.count("*").alias("n"))
    per_title = (per_chat.join(chats.select(F.col("id").alias("chat_id"), F.col("title").alias("chat_title")),
                               "chat_id")
                 .groupBy("chat_title").agg(F.sum("n").alias("message_count")))
    return with_share(per_title).orderBy(F.desc("message_count"), F.asc_nulls_last("chat_title"))


CHAT_SHARE_SQL = """
WITH sel AS (SELECT DISTINCT m.chat_id, m.id, c.title FROM messages m JOIN chats c ON c.id = m.chat_id),
cnt AS (SELECT title AS chat_title, count(*) AS message_count FROM sel GROUP BY title)
SELECT chat_title, message_count,
       ((20000 * message_count + t.total) // (2 * t.total)) / 100 AS prop
FROM cnt, (SELECT sum(message_count) AS total FROM cnt) t
"""


def user_share_all_chats(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Messages per (chat, sender) in every known chat, with the share of the chat's messages."""
    per_sender = (messages_of_known_chats(distinct_messages(messages.select("chat_id", "id", "sender_user_id")),
                                          chats)
                  .groupBy("chat_id", "sender_user_id").agg(F.count("*").alias("message_count")))
    per_chat = per_sender.groupBy("chat_id").agg(F.sum("message_count").alias("chat_total"))
    return (per_sender.join(per_chat, "chat_id")
            .select("chat_id", "sender_user_id", "message_count",
                    percent_half_up(F.col("message_count"), F.col("chat_total")).alias("prop")))


USER_SHARE_ALL_CHATS_SQL = """
WITH sel AS (SELECT DISTINCT m.chat_id, m.id, m.sender_user_id FROM messages m
             WHERE m.chat_id IN (SELECT id FROM chats)),
cnt AS (SELECT chat_id, sender_user_id, count(*) AS message_count FROM sel GROUP BY ALL)
SELECT chat_id, sender_user_id, message_count,
       ((20000 * message_count + sum(message_count) OVER w) // (2 * sum(message_count) OVER w)) / 100 AS prop
FROM cnt WINDOW w AS (PARTITION BY chat_id)
"""


def weekday_hour_by_chat(messages: DataFrame) -> DataFrame:
    """Weekday (1 = Monday) by UTC hour message counts for every chat, known or not."""
    ts = F.col("send_date")
    return (distinct_messages(messages.select("chat_id", "id", "send_date"))
            .groupBy("chat_id", utc_day_index(ts).alias("day_index"), utc_hour(ts).alias("hod"))
            .agg(F.count("*").alias("message_count")))


WEEKDAY_HOUR_BY_CHAT_SQL = """
WITH sel AS (SELECT DISTINCT chat_id, id, send_date AT TIME ZONE 'UTC' AS ts FROM messages)
SELECT chat_id, CAST(isodow(ts) AS INTEGER) AS day_index, CAST(hour(ts) AS INTEGER) AS hod,
       count(*) AS message_count
FROM sel GROUP BY ALL
"""


def keyword_trend_by_chat(messages: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Per chat and UTC month: messages, messages mentioning any keyword, and their share."""
    sel = distinct_messages(messages.select("chat_id", "id", "send_date", contains_any(F.col("message_text"), keywords).alias("hit")))
    counts = sel.groupBy("chat_id", utc_month_start(F.col("send_date")).alias("month")).agg(
        F.count("*").alias("n_messages"), F.count(F.when(F.col("hit"), 1)).alias("n_matching"))
    return counts.withColumn("prop", percent_half_up(F.col("n_matching"), F.col("n_messages")))


KEYWORD_TREND_BY_CHAT_SQL = """
WITH sel AS (SELECT DISTINCT chat_id, id, send_date, message_text FROM messages),
k AS (SELECT chat_id, CAST(date_trunc('month', send_date AT TIME ZONE 'UTC') AS DATE) AS month,
             coalesce(list_bool_or(list_transform({keywords}, lambda w: contains(message_text, w))), false) AS hit
      FROM sel)
SELECT chat_id, month, count(*) AS n_messages, count(*) FILTER (WHERE hit) AS n_matching,
       ((20000 * count(*) FILTER (WHERE hit) + count(*)) // (2 * count(*))) / 100 AS prop
FROM k GROUP BY ALL
"""


# --- one chat, all senders -----------------------------------------------------------------

def _chat_share_by(messages: DataFrame, chats: DataFrame, chat: ChatArg, keys: dict[str, Column],
                   columns: Sequence[str] = ("send_date",), where: Column | None = None) -> DataFrame:
    if where is not None:
        messages = messages.where(where)
    sel = messages_of_title(messages.select("chat_id", "id", *columns), chats, chat)
    counts = sel.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(F.count("*").alias("message_count"))
    return with_share(counts).orderBy(F.desc("message_count"), *[F.asc_nulls_last(k) for k in keys])


def weekday_share(messages: DataFrame, chats: DataFrame, chat: ChatArg) -> DataFrame:
    """Messages per UTC weekday in one chat, all senders, with percentages."""
    return _chat_share_by(messages, chats, chat, {"day_of_week": utc_weekday_name(F.col("send_date"))})


_CHAT_SELECTION = """
WITH sel AS (SELECT DISTINCT m.chat_id, m.id, m.send_date AT TIME ZONE 'UTC' AS ts, m.content_type, m.message_text
             FROM messages m JOIN chats c ON c.id = m.chat_id WHERE c.title = {chat})"""

_SHARE_TAIL = """
SELECT *, ((20000 * message_count + sum(message_count) OVER ()) // (2 * sum(message_count) OVER ())) / 100 AS prop
FROM cnt"""

WEEKDAY_SHARE_SQL = _CHAT_SELECTION + """,
cnt AS (SELECT dayname(ts) AS day_of_week, count(*) AS message_count FROM sel GROUP BY ALL)""" + _SHARE_TAIL


def month_share(messages: DataFrame, chats: DataFrame, chat: ChatArg) -> DataFrame:
    """Messages per UTC month name in one chat, years pooled, with percentages."""
    return _chat_share_by(messages, chats, chat, {"month": utc_month_name(F.col("send_date"))})


MONTH_SHARE_SQL = _CHAT_SELECTION + """,
cnt AS (SELECT monthname(ts) AS month, count(*) AS message_count FROM sel GROUP BY ALL)""" + _SHARE_TAIL


def year_month_share(messages: DataFrame, chats: DataFrame, chat: ChatArg) -> DataFrame:
    """Messages per UTC year (text) and month name in one chat, with percentages."""
    ts = F.col("send_date")
    return _chat_share_by(messages, chats, chat, {"year": utc_year_text(ts), "month": utc_month_name(ts)})


YEAR_MONTH_SHARE_SQL = _CHAT_SELECTION + """,
cnt AS (SELECT strftime(ts, '%Y') AS year, monthname(ts) AS month, count(*) AS message_count
        FROM sel GROUP BY ALL)""" + _SHARE_TAIL


def content_type_share(messages: DataFrame, chats: DataFrame, chat: ChatArg) -> DataFrame:
    """Messages per stored content type in one chat (null is a group), with percentages."""
    return _chat_share_by(messages, chats, chat, {"content_type": F.col("content_type")},
                          columns=("content_type",))


CONTENT_TYPE_SHARE_SQL = _CHAT_SELECTION + """,
cnt AS (SELECT content_type, count(*) AS message_count FROM sel GROUP BY ALL)""" + _SHARE_TAIL


def keyword_month_share(messages: DataFrame, chats: DataFrame, chat: ChatArg,
                        keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Messages mentioning any keyword per UTC month name in one chat; the total is the matches."""
    return _chat_share_by(messages, chats, chat, {"month": utc_month_name(F.col("send_date"))},
                          where=contains_any(F.col("message_text"), keywords))


KEYWORD_MONTH_SHARE_SQL = _CHAT_SELECTION + """,
cnt AS (SELECT monthname(ts) AS month, count(*) AS message_count FROM sel
        WHERE coalesce(list_bool_or(list_transform({keywords}, lambda w: contains(message_text, w))), false)
        GROUP BY ALL)""" + _SHARE_TAIL


# --- one chat, known senders ---------------------------------------------------------------

def _known_selection(messages: DataFrame, chats: DataFrame, chat: ChatArg, columns: Sequence[str]) -> DataFrame:
    return messages_of_title(messages.select("chat_id", "id", "sender_user_id", *columns), chats, chat)


def users_by_message_count(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg,
                           limit: int | None = None) -> DataFrame:
    """Messages per user id in one chat with the share of messages from known users."""
    counts = (_known_sender_counts(_known_selection(messages, chats, chat, ()), users, [])
              .select(F.col("sender_user_id").alias("uid"), *WHO, F.col("n").alias("message_count")))
    ranked = with_share(counts).orderBy(F.desc("message_count"), F.asc("uid"))
    return ranked.limit(limit) if limit is not None else ranked


_KNOWN_SELECTION = """
WITH sel AS (SELECT DISTINCT m.chat_id, m.id, m.sender_user_id, m.send_date AT TIME ZONE 'UTC' AS ts,
                    m.content_type, m.message_text
             FROM messages m JOIN chats c ON c.id = m.chat_id WHERE c.title = {chat}),
ks AS (SELECT sel.*, u.username, u.first_name, u.last_name FROM sel JOIN users u ON u.id = sel.sender_user_id)"""

USERS_BY_MESSAGE_COUNT_SQL = _KNOWN_SELECTION + """,
cnt AS (SELECT sender_user_id AS uid, username, first_name, last_name, count(*) AS message_count
        FROM ks GROUP BY ALL)""" + _SHARE_TAIL


def user_weekday_share(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """Messages per person (username, first, last; namesakes merge) and UTC weekday in one chat."""
    counts = (_known_sender_counts(_known_selection(messages, chats, chat, ("send_date",)), users,
                                   [utc_weekday_name(F.col("send_date")).alias("day_of_week")])
              .groupBy(*WHO, "day_of_week").agg(F.sum("n").alias("message_count")))
    return with_share(counts).orderBy(F.desc("message_count"), *[F.asc_nulls_last(c) for c in WHO + ("day_of_week",)])


USER_WEEKDAY_SHARE_SQL = _KNOWN_SELECTION + """,
cnt AS (SELECT username, first_name, last_name, dayname(ts) AS day_of_week, count(*) AS message_count
        FROM ks GROUP BY ALL)""" + _SHARE_TAIL


def _user_ranked(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg,
                 key: str, key_expr: Column, columns: Sequence[str]) -> DataFrame:
    """Person x key counts ordered by the person's total, then the cell count.

    The person's total is a hidden group key, so namesakes merge only when totals agree.
    """
    per_sender = _known_sender_counts(_known_selection(messages, chats, chat, columns), users,
                                      [key_expr.alias(key)])
    totals = per_sender.groupBy("sender_user_id").agg(F.sum("n").alias("user_total"))
    cells = (per_sender.join(totals, "sender_user_id")
             .groupBy(*WHO, "user_total", key).agg(F.sum("n").alias("message_count")))
    return (with_share(cells)
            .orderBy(F.desc("user_total"), F.desc("message_count"),
                     *[F.asc_nulls_last(c) for c in WHO + (key,)])
            .select(*WHO, key, "message_count", "prop"))


def user_weekday_ranked(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    return _user_ranked(messages, chats, users, chat, "day_of_week",
                        utc_weekday_name(F.col("send_date")), ("send_date",))


def user_month_ranked(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    return _user_ranked(messages, chats, users, chat, "month",
                        utc_month_name(F.col("send_date")), ("send_date",))


def user_content_type_ranked(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    return _user_ranked(messages, chats, users, chat, "content_type", F.col("content_type"), ("content_type",))


_RANKED = _KNOWN_SELECTION + """,
tot AS (SELECT sender_user_id, count(*) AS user_total FROM ks GROUP BY ALL),
cnt AS (SELECT username, first_name, last_name, user_total, {key_expr} AS {key}, count(*) AS message_count
        FROM ks JOIN tot USING (sender_user_id) GROUP BY ALL)
SELECT username, first_name, last_name, {key}, message_count,
       ((20000 * message_count + sum(message_count) OVER ()) // (2 * sum(message_count) OVER ())) / 100 AS prop
FROM cnt"""

USER_WEEKDAY_RANKED_SQL = _RANKED.replace("{key_expr}", "dayname(ts)").replace("{key}", "day_of_week")
USER_MONTH_RANKED_SQL = _RANKED.replace("{key_expr}", "monthname(ts)").replace("{key}", "month")
USER_CONTENT_TYPE_RANKED_SQL = _RANKED.replace("{key_expr}", "content_type").replace("{key}", "content_type")


def _text_lengths(messages: DataFrame, chats: DataFrame, chat: ChatArg) -> DataFrame:
    """Text messages with their length; texts are measured at the scan and go no further."""
    texts = messages.where(F.col("content_type") == "messageText").withColumn("text_length", code_points(F.col("message_text")))
    return _known_selection(texts, chats, chat, ("text_length",))


def text_lengths(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """Code-point length of every ``messageText`` message in one chat, with its author."""
    sel = _text_lengths(messages, chats, chat)
    return (sel.join(users.select(F.col("id").alias("sender_user_id"), *WHO), "sender_user_id")
            .select("first_name", "last_name", "username", "text_length"))


TEXT_LENGTHS_SQL = _KNOWN_SELECTION + """
SELECT first_name, last_name, username, CAST(length(message_text) AS BIGINT) AS text_length
FROM ks WHERE content_type = 'messageText'
"""


def avg_text_length(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """Mean text length per person (first, last, username; namesakes merge), longest first."""
    per_sender = _text_lengths(messages, chats, chat).groupBy("sender_user_id").agg(
        F.sum("text_length").alias("s"), F.count("text_length").alias("c"))
    per_person = (per_sender.join(users.select(F.col("id").alias("sender_user_id"), *WHO), "sender_user_id")
                  .groupBy("first_name", "last_name", "username")
                  .agg(F.try_divide(F.sum("s"), F.sum("c")).alias("av")))
    return per_person.orderBy(F.desc_nulls_first("av"), *[F.asc_nulls_last(c) for c in ("first_name", "last_name", "username")])


AVG_TEXT_LENGTH_SQL = _KNOWN_SELECTION + """
SELECT first_name, last_name, username, avg(length(message_text)) AS av
FROM ks WHERE content_type = 'messageText' GROUP BY ALL
"""


def message_hour_weekday(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """Every message of one chat from a known sender, with its UTC hour (two digits) and weekday."""
    sel = _known_selection(messages, chats, chat, ("send_date",))
    ts = F.col("send_date")
    return (sel.join(users.select(F.col("id").alias("sender_user_id"), "first_name", "last_name"), "sender_user_id")
            .select("first_name", "last_name", utc_hour_text(ts).alias("hod"),
                    utc_weekday_name(ts).alias("dow"), "id"))


MESSAGE_HOUR_WEEKDAY_SQL = _KNOWN_SELECTION + """
SELECT first_name, last_name, strftime(ts, '%H') AS hod, dayname(ts) AS dow, id FROM ks
"""


def content_type_trend_by_chat(messages: DataFrame) -> DataFrame:
    """Per chat, UTC month and content type: messages and their share of the chat's month.

    Shows when a chat moved from text to photos, stickers or video. Null types are a group.
    """
    sel = distinct_messages(messages.select("chat_id", "id", "send_date", "content_type"))
    cells = sel.groupBy("chat_id", utc_month_start(F.col("send_date")).alias("month"), "content_type").agg(
        F.count("*").alias("n_messages"))
    # A month has one row per content type, so its total is a sum over a handful of group rows.
    month_total = F.sum("n_messages").over(Window.partitionBy("chat_id", "month"))
    return cells.select("chat_id", "month", "content_type", "n_messages",
                        percent_half_up(F.col("n_messages"), month_total).alias("prop"))


CONTENT_TYPE_TREND_BY_CHAT_SQL = """
WITH sel AS (SELECT DISTINCT chat_id, id, send_date, content_type FROM messages),
c AS (SELECT chat_id, CAST(date_trunc('month', send_date AT TIME ZONE 'UTC') AS DATE) AS month, content_type,
             count(*) AS n_messages FROM sel GROUP BY ALL)
SELECT chat_id, month, content_type, n_messages,
       ((20000 * n_messages + sum(n_messages) OVER w) // (2 * sum(n_messages) OVER w)) / 100 AS prop
FROM c WINDOW w AS (PARTITION BY chat_id, month)
"""


def author_retention(messages: DataFrame) -> DataFrame:
    """Per chat and UTC month with messages: distinct authors, how many of them also wrote in the
    chat the calendar month before, and that share (half up, 2 places).

    Works on distinct (chat, month, sender) rows, a shuffle of those triples rather than of
    messages; the previous month is an equi-join on (chat, sender, month), so a busy chat
    spreads over its senders.
    """
    active = (messages.select("chat_id", "sender_user_id", utc_month_start(F.col("send_date")).alias("month"))
              .distinct())
    before = active.select("chat_id", "sender_user_id", F.add_months("month", 1).alias("month"),
                           F.lit(1).alias("was_active"))
    marked = active.join(before, ["chat_id", "sender_user_id", "month"], "left")
    counts = marked.groupBy("chat_id", "month").agg(F.count("*").alias("active_authors"),
                                                   F.count("was_active").alias("retained_authors"))
    return counts.withColumn("prop", percent_half_up(F.col("retained_authors"), F.col("active_authors")))


AUTHOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT chat_id, sender_user_id,
                  CAST(date_trunc('month', send_date AT TIME ZONE 'UTC') AS DATE) AS month FROM messages)
SELECT a.chat_id, a.month, count(*) AS active_authors, count(b.sender_user_id) AS retained_authors,
       ((20000 * count(b.sender_user_id) + count(*)) // (2 * count(*))) / 100 AS prop
FROM a LEFT JOIN a AS b ON b.chat_id = a.chat_id AND b.sender_user_id = a.sender_user_id
                       AND b.month + INTERVAL 1 MONTH = a.month
GROUP BY a.chat_id, a.month
"""
