"""Report tables of one chat: authors by display name, weekdays, hours, content types, lengths.

People are identified by display name here (``first_name + ' ' + last_name``, a missing part
printed ``NA``), so namesakes merge. An author is *active* with strictly more than ``threshold``
messages. Counting is done per sender id before names are attached; per-message outputs join
small per-name tables back instead of windowing over one author (a handful of authors may write
most of a chat, and a window per author would put each of them in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import code_points, utc_day_index, utc_hour, utc_weekday_name, weekday_name_of_index
from parley.operators.selection import (
    ChatArg,
    ChatSelection,
    chats_titled,
    chat_messages_base,
    distinct_messages,
    messages_of_title,
    restrict_to_chats,
    sender_names,
)

DEFAULT_THRESHOLD = 100


# --- chat choice ---------------------------------------------------------------------------

def chat_counts(messages: DataFrame, chats: DataFrame, pattern: str = "%") -> DataFrame:
    """Distinct messages per chat title, for titles matching a case-sensitive LIKE pattern."""
    matching = chats.where(F.col("title").like(pattern)).select("id", F.col("title").alias("chat_title"))
    per_chat = (distinct_messages(restrict_to_chats(messages.select("chat_id", "id"), matching))
                .groupBy("chat_id").agg(F.count("*").alias("n")))
    return (per_chat.join(matching.withColumnRenamed("id", "chat_id"), "chat_id")
            .groupBy("chat_title").agg(F.sum("n").alias("message_count"))
            .orderBy(F.desc("message_count"), F.asc("chat_title")))


CHAT_COUNTS_SQL = """
SELECT c.title AS chat_title, count(DISTINCT (m.chat_id, m.id)) AS message_count
FROM messages m JOIN chats c ON c.id = m.chat_id WHERE c.title LIKE {pattern} GROUP BY ALL
"""


def top_chats(messages: DataFrame, chats: DataFrame, pattern: str = "%", k: int = 2) -> DataFrame:
    """The ``k`` busiest titles (ties by title), ranked from 1."""
    top = chat_counts(messages, chats, pattern).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("message_count"), F.asc("chat_title")))
                      .cast("int").alias("rank"), "chat_title", "message_count")


TOP_CHATS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY message_count DESC, chat_title) AS INTEGER) AS rank, chat_title, message_count
FROM (""" + CHAT_COUNTS_SQL + """) ORDER BY message_count DESC, chat_title LIMIT {k}
"""


def _busiest(messages: DataFrame, chats: DataFrame, pattern: str) -> DataFrame:
    per_chat = distinct_messages(messages.select("chat_id", "id")).groupBy("chat_id").agg(F.count("*").alias("n"))
    titled = chats.where(F.col("title").like(pattern)).select(F.col("id").alias("chat_id"), F.col("title"))
    return (per_chat.join(titled, "chat_id").groupBy("title").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), F.asc("title")).select("title").limit(1))


def busiest_title(messages: DataFrame, chats: DataFrame, pattern: str = "%") -> str | None:
    """Title of the busiest chat (ties by title), the one the report describes; ``None`` for an
    empty archive. Messages are counted per chat before titles are attached."""
    row = _busiest(messages, chats, pattern).first()
    return row["title"] if row else None


def busiest_chat(messages: DataFrame, chats: DataFrame, pattern: str = "%") -> ChatSelection:
    """The chats carrying the busiest title."""
    title = busiest_title(messages, chats, pattern) or ""
    return ChatSelection(chats_titled(chats, title), title)


# --- shared pieces -------------------------------------------------------------------------

def _name_counts(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg,
                 keys: dict[str, Column], columns: Sequence[str] = ()) -> DataFrame:
    """Messages of the report base per (name, keys...), counted per sender first."""
    sel = messages_of_title(messages.select("chat_id", "id", "sender_user_id", *columns), chats, chat)
    per_sender = sel.groupBy("sender_user_id", *[c.alias(k) for k, c in keys.items()]).agg(
        F.count("*").alias("n"))
    return (per_sender.join(sender_names(users), "sender_user_id")
            .groupBy("name", *keys).agg(F.sum("n").alias("message_count")))


def author_counts(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """Messages per author display name in one chat, most active first."""
    return _name_counts(messages, chats, users, chat, {}).orderBy(F.desc("message_count"), F.asc("name"))


def active_authors(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg,
                   threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Authors with strictly more than ``threshold`` messages in one chat."""
    return (_name_counts(messages, chats, users, chat, {})
            .where(F.col("message_count") > threshold)
            .orderBy(F.desc("message_count"), F.asc("name")))


def _active(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg, threshold: int) -> DataFrame:
    return _active_from_cells(_name_counts(messages, chats, users, chat, {}), threshold)


def _active_from_cells(cells: DataFrame, threshold: int) -> DataFrame:
    """Active names with their totals, summed from finer (name, key) counts of the same base,
    so the base is computed once for both."""
    return (cells.groupBy("name").agg(F.sum("message_count").alias("user_message_count"))
            .where(F.col("user_message_count") > threshold))


_CM = """
WITH cm AS (SELECT DISTINCT m.chat_id, m.id, m.send_date, m.send_date AT TIME ZONE 'UTC' AS ts,
                   m.content_type, m.message_text,
                   concat_ws(' ', coalesce(u.first_name, 'NA'), coalesce(u.last_name, 'NA')) AS name
            FROM messages m JOIN chats c ON c.id = m.chat_id JOIN users u ON u.id = m.sender_user_id
            WHERE c.title = {chat}),
totals AS (SELECT name, count(*) AS user_message_count FROM cm GROUP BY name),
active AS (SELECT * FROM totals WHERE user_message_count > {threshold})"""

AUTHOR_COUNTS_SQL = _CM + """
SELECT name, user_message_count AS message_count FROM totals
"""

ACTIVE_AUTHORS_SQL = _CM + """
SELECT name, user_message_count AS message_count FROM active
"""


def active_authors_all_chats(messages: DataFrame, users: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per chat, authors by display name with strictly more than ``threshold`` messages."""
    per_sender = (distinct_messages(messages.select("chat_id", "id", "sender_user_id"))
                  .groupBy("chat_id", "sender_user_id").agg(F.count("*").alias("n")))
    return (per_sender.join(sender_names(users), "sender_user_id")
            .groupBy("chat_id", "name").agg(F.sum("n").alias("message_count"))
            .where(F.col("message_count") > threshold))


ACTIVE_AUTHORS_ALL_CHATS_SQL = """
WITH cm AS (SELECT DISTINCT m.chat_id, m.id,
                   concat_ws(' ', coalesce(u.first_name, 'NA'), coalesce(u.last_name, 'NA')) AS name
            FROM messages m JOIN users u ON u.id = m.sender_user_id)
SELECT chat_id, name, count(*) AS message_count FROM cm GROUP BY ALL HAVING count(*) > {threshold}
"""


# --- per message ---------------------------------------------------------------------------

def chat_messages(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """The report base: one chat's messages from known senders with name, weekday and hour."""
    cm = chat_messages_base(messages, chats, users, chat)
    ts = F.col("send_date")
    return cm.select("chat_id", "id", "send_date", "content_type", "message_text", "name",
                     utc_weekday_name(ts).alias("day_of_week"), utc_day_index(ts).alias("day_index"),
                     utc_hour(ts).alias("hour_of_day"))


CHAT_MESSAGES_SQL = _CM + """
SELECT chat_id, id, send_date, content_type, message_text, name, dayname(ts) AS day_of_week,
       CAST(isodow(ts) AS INTEGER) AS day_index, CAST(hour(ts) AS INTEGER) AS hour_of_day FROM cm
"""


def weekday_counts(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """Messages per UTC weekday from known senders, Monday first."""
    sel = messages_of_title(messages.select("chat_id", "id", "sender_user_id", "send_date"), chats, chat)
    per_sender = sel.groupBy("sender_user_id", utc_day_index(F.col("send_date")).alias("day_index")).agg(
        F.count("*").alias("n"))
    known = per_sender.join(users.select(F.col("id").alias("sender_user_id")), "sender_user_id", "left_semi")
    return (known.groupBy("day_index").agg(F.sum("n").alias("message_count"))
            .select(weekday_name_of_index(F.col("day_index")).alias("day_of_week"), "day_index", "message_count")
            .orderBy("day_index"))


WEEKDAY_COUNTS_SQL = _CM + """
SELECT dayname(ts) AS day_of_week, CAST(isodow(ts) AS INTEGER) AS day_index, count(*) AS message_count
FROM cm GROUP BY ALL
"""


def author_weekday_activity(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg,
                            threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per message of an active author, tagged with the author's weekday and total counts."""
    cells = _name_counts(messages, chats, users, chat, {"day_of_week": utc_weekday_name(F.col("send_date"))},
                         ("send_date",))
    active = _active_from_cells(cells, threshold)
    cm = chat_messages_base(messages, chats, users, chat, ("send_date",)).select(
        utc_weekday_name(F.col("send_date")).alias("day_of_week"), "name")
    return (cm.join(active, "name").join(cells, ["name", "day_of_week"])
            .select("day_of_week", "name", "message_count", "user_message_count"))


AUTHOR_WEEKDAY_ACTIVITY_SQL = _CM + """,
cells AS (SELECT name, dayname(ts) AS day_of_week, count(*) AS message_count FROM cm GROUP BY ALL)
SELECT dayname(cm.ts) AS day_of_week, cm.name, cells.message_count, active.user_message_count
FROM cm JOIN active USING (name) JOIN cells ON cells.name = cm.name AND cells.day_of_week = dayname(cm.ts)
"""


def hour_weekday_grid(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """Counts per UTC weekday name and hour; empty cells are absent."""
    sel = messages_of_title(messages.select("chat_id", "id", "sender_user_id", "send_date"), chats, chat)
    ts = F.col("send_date")
    per_sender = sel.groupBy("sender_user_id", utc_weekday_name(ts).alias("dow"), utc_hour(ts).alias("hod")).agg(
        F.count("*").alias("n"))
    known = per_sender.join(users.select(F.col("id").alias("sender_user_id")), "sender_user_id", "left_semi")
    return known.groupBy("dow", "hod").agg(F.sum("n").alias("count"))


HOUR_WEEKDAY_GRID_SQL = _CM + """
SELECT dayname(ts) AS dow, CAST(hour(ts) AS INTEGER) AS hod, count(*) AS count FROM cm GROUP BY ALL
"""


def author_hours_on_day(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg,
                        day: str = "Friday", threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """For one UTC weekday: messages per hour and active author, with the author's total."""
    ts = F.col("send_date")
    all_cells = _name_counts(messages, chats, users, chat,
                             {"dow": utc_weekday_name(ts), "hod": utc_hour(ts)}, ("send_date",))
    active = _active_from_cells(all_cells, threshold)
    cells = (all_cells.where(F.col("dow") == F.lit(day))
             .select("hod", "name", F.col("message_count").alias("count")))
    return (cells.join(active, "name")
            .select("hod", "name", "count", F.col("user_message_count").alias("message_count")))


AUTHOR_HOURS_ON_DAY_SQL = _CM + """
SELECT CAST(hour(ts) AS INTEGER) AS hod, name, count(*) AS count, any_value(user_message_count) AS message_count
FROM cm JOIN active USING (name) WHERE dayname(ts) = {day} GROUP BY hod, name
"""


def content_type_counts(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """Messages per content type (null a group); the first row is the dominant type."""
    sel = messages_of_title(messages.select("chat_id", "id", "sender_user_id", "content_type"), chats, chat)
    per_sender = sel.groupBy("sender_user_id", "content_type").agg(F.count("*").alias("n"))
    known = per_sender.join(users.select(F.col("id").alias("sender_user_id")), "sender_user_id", "left_semi")
    return (known.groupBy("content_type").agg(F.sum("n").alias("message_count"))
            .orderBy(F.desc("message_count"), F.asc_nulls_last("content_type")))


CONTENT_TYPE_COUNTS_SQL = _CM + """
SELECT content_type, count(*) AS message_count FROM cm GROUP BY ALL
"""


def author_content_types(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg,
                         threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Active author x content type counts, by author total, then cell count."""
    cells = _name_counts(messages, chats, users, chat, {"content_type": F.col("content_type")}, ("content_type",))
    active = _active_from_cells(cells, threshold)
    return (cells.join(active, "name")
            .select("name", "content_type", "message_count", "user_message_count")
            .orderBy(F.desc("user_message_count"), F.desc("message_count"), F.asc("name"),
                     F.asc_nulls_last("content_type")))


AUTHOR_CONTENT_TYPES_SQL = _CM + """
SELECT name, content_type, count(*) AS message_count, any_value(user_message_count) AS user_message_count
FROM cm JOIN active USING (name) GROUP BY name, content_type
"""


def content_type_leaders(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg,
                         ctype: str = "messagePhoto", threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Active authors ranked by their messages of one content type."""
    return (author_content_types(messages, chats, users, chat, threshold)
            .where(F.col("content_type") == F.lit(ctype))
            .orderBy(F.desc("message_count"), F.asc("name")))


CONTENT_TYPE_LEADERS_SQL = _CM + """
SELECT name, content_type, count(*) AS message_count, any_value(user_message_count) AS user_message_count
FROM cm JOIN active USING (name) WHERE content_type = {ctype} GROUP BY name, content_type
"""


def _with_text_length(messages: DataFrame) -> DataFrame:
    """``text_length`` of text messages, null for others; texts are measured at the scan and go no further."""
    return messages.withColumn("text_length", F.when(F.col("content_type") == "messageText", code_points(F.col("message_text"))))


def _active_text_lengths(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg,
                         threshold: int) -> tuple[DataFrame, DataFrame]:
    active = _active(messages, chats, users, chat, threshold)
    texts = (chat_messages_base(_with_text_length(messages).where(F.col("content_type") == "messageText"), chats, users, chat,
                                ("chat_id", "id", "text_length"))
             .select("chat_id", "id", "name", "text_length"))
    return texts.join(active, "name"), active


def author_text_lengths(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg,
                        threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Each text message of an active author with its length, the author's mean and total."""
    texts, _ = _active_text_lengths(messages, chats, users, chat, threshold)
    means = texts.groupBy("name").agg(F.avg("text_length").alias("mean"))
    return (texts.join(means, "name")
            .select("chat_id", "id", "name", "text_length", "mean",
                    F.col("user_message_count").alias("message_count")))


AUTHOR_TEXT_LENGTHS_SQL = _CM + """,
t AS (SELECT chat_id, id, name, CAST(length(message_text) AS BIGINT) AS text_length, user_message_count
      FROM cm JOIN active USING (name) WHERE content_type = 'messageText')
SELECT chat_id, id, name, text_length, avg(text_length) OVER (PARTITION BY name) AS mean,
       user_message_count AS message_count FROM t
"""


def text_length_boxplot(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg,
                        threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Box-plot numbers of text length per active author: interpolated quartiles, 1.5 IQR
    whiskers, mean and message total.

    One aggregate counts messages per (name, text length); author totals and the length
    frequencies are read from it, and a second aggregate per author gives the quartiles, the mean
    and the author's distinct lengths, from which the whiskers are picked. Exact quantiles hold
    every distinct value of a group, so they take the lengths with their frequency: buffers are
    bounded by distinct lengths, not by messages.
    """
    cells = _name_counts(_with_text_length(messages), chats, users, chat, {"text_length": F.col("text_length")}, ("text_length",))
    active = _active_from_cells(cells, threshold)
    freq = (cells.where(F.col("text_length").isNotNull())
            .groupBy("name", "text_length").agg(F.sum("message_count").alias("f"))
            .join(active.select("name"), "name", "left_semi"))
    # One aggregate per author: quartiles from the (length, frequency) pairs, the mean, and the
    # author's distinct lengths, which the whiskers are picked from.
    stats = freq.groupBy("name").agg(
        F.percentile(F.col("text_length"), [0.25, 0.5, 0.75], F.col("f")).alias("q"),
        (F.sum(F.col("text_length") * F.col("f")) / F.sum("f")).alias("mean"),
        F.collect_list("text_length").alias("lengths"))
    q1, q3 = F.col("q")[0], F.col("q")[2]
    iqr = q3 - q1
    low = F.array_min(F.filter("lengths", lambda x: x >= q1 - 1.5 * iqr))
    high = F.array_max(F.filter("lengths", lambda x: x <= q3 + 1.5 * iqr))
    return (stats.join(active, "name")
            .select("name", q1.alias("q1"), F.col("q")[1].alias("median"), q3.alias("q3"),
                    low.alias("whisker_low"), high.alias("whisker_high"), "mean",
                    F.col("user_message_count").alias("message_count")))


TEXT_LENGTH_BOXPLOT_SQL = _CM + """,
t AS (SELECT name, length(message_text) AS len, user_message_count
      FROM cm JOIN active USING (name) WHERE content_type = 'messageText' AND message_text IS NOT NULL),
q AS (SELECT name, quantile_cont(len, 0.25) AS q1, quantile_cont(len, 0.5) AS median,
             quantile_cont(len, 0.75) AS q3, avg(len) AS mean, any_value(user_message_count) AS message_count
      FROM t GROUP BY name)
SELECT q.name, q1, median, q3,
       CAST(min(len) FILTER (WHERE len >= q1 - 1.5 * (q3 - q1)) AS BIGINT) AS whisker_low,
       CAST(max(len) FILTER (WHERE len <= q3 + 1.5 * (q3 - q1)) AS BIGINT) AS whisker_high,
       mean, message_count
FROM q JOIN t USING (name) GROUP BY q.name, q1, median, q3, mean, message_count
"""
