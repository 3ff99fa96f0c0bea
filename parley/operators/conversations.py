"""Conversations: one chat's messages cut into days, and who opens and who answers them.

Two definitions of a day are in use, as in the report this rebuilds:

* sizes use a day that starts at 06:00 UTC (``shift_hours``);
* starters and responders use the UTC calendar date and only messages from 07:00 (hour > 6).

Within a day messages are ordered by ``(send_date, id, chat_id)``. Starters and responders come
from each author's first message of the day (an aggregate with map-side combining); the second
message of a day from an aggregate over the messages after the first. No step sorts a whole day
of messages in one task: where every message needs its number or its predecessor, messages are
ordered within one hour, and one small row per hour carries the result on to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import percent_half_even, utc_date, utc_hour
from parley.operators.selection import ChatArg, chat_messages_base, distinct_messages, messages_of_title, sender_names

DAY_SHIFT_HOURS = 6
DAYTIME_AFTER_HOUR = 6


# --- sizes ---------------------------------------------------------------------------------

def conversation_sizes(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg,
                       shift_hours: int = DAY_SHIFT_HOURS) -> DataFrame:
    """Messages per conversation day of one chat (known senders), a day starting at 06:00 UTC."""
    sel = messages_of_title(messages.select("chat_id", "id", "sender_user_id", "send_date"), chats, chat)
    known = sel.join(users.select(F.col("id").alias("sender_user_id")), "sender_user_id", "left_semi")
    return (known.groupBy(utc_date(F.col("send_date"), shift_hours).alias("date"))
            .agg(F.count("*").alias("n_messages")))


_CM = """
WITH cm AS (SELECT DISTINCT m.chat_id, m.id, m.send_date, m.send_date AT TIME ZONE 'UTC' AS ts,
                   concat_ws(' ', coalesce(u.first_name, 'NA'), coalesce(u.last_name, 'NA')) AS name
            FROM messages m JOIN chats c ON c.id = m.chat_id JOIN users u ON u.id = m.sender_user_id
            WHERE c.title = {chat})"""

_SIZES = _CM + """,
sizes AS (SELECT CAST(ts - INTERVAL 6 HOUR AS DATE) AS date, count(*) AS n_messages FROM cm GROUP BY ALL)"""

CONVERSATION_SIZES_SQL = _SIZES + """
SELECT * FROM sizes
"""


def conversation_sizes_all_chats(messages: DataFrame, shift_hours: int = DAY_SHIFT_HOURS) -> DataFrame:
    """Messages per (chat, conversation day) over every chat and sender."""
    return (distinct_messages(messages.select("chat_id", "id", "send_date"))
            .groupBy("chat_id", utc_date(F.col("send_date"), shift_hours).alias("date"))
            .agg(F.count("*").alias("n_messages")))


CONVERSATION_SIZES_ALL_CHATS_SQL = """
SELECT chat_id, CAST((send_date AT TIME ZONE 'UTC') - INTERVAL 6 HOUR AS DATE) AS date,
       count(DISTINCT id) AS n_messages
FROM messages GROUP BY ALL
"""


def conversation_size_histogram(sizes: DataFrame, below: int | None = None) -> DataFrame:
    """Number of days of each size; ``below`` keeps sizes strictly under it."""
    if below is not None:
        sizes = sizes.where(F.col("n_messages") < below)
    return sizes.groupBy("n_messages").agg(F.count("*").alias("n_convos"))


CONVERSATION_SIZE_HISTOGRAM_SQL = _SIZES + """
SELECT n_messages, count(*) AS n_convos FROM sizes GROUP BY ALL
"""


def conversation_stats(sizes: DataFrame) -> DataFrame:
    """Number of days and the median (interpolated) and mean day size; one row.

    Sizes are counted by value first, so the exact median buffers distinct sizes only.
    """
    freq = sizes.groupBy("n_messages").agg(F.count("*").alias("f"))
    return freq.agg(
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("total_convos"),
        F.percentile(F.col("n_messages"), 0.5, F.col("f")).alias("median_convo_length"),
        F.try_divide(F.sum(F.col("n_messages") * F.col("f")), F.sum("f")).cast("double").alias("mean_convo_length"),
    )


CONVERSATION_STATS_SQL = _SIZES + """
SELECT count(*) AS total_convos, CAST(median(n_messages) AS DOUBLE) AS median_convo_length,
       avg(n_messages) AS mean_convo_length FROM sizes
"""


# --- starters and responders ---------------------------------------------------------------

def _daytime(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    cm = chat_messages_base(messages, chats, users, chat, ("chat_id", "id", "send_date"))
    return (cm.where(utc_hour(F.col("send_date")) > DAYTIME_AFTER_HOUR)
            .withColumn("date", utc_date(F.col("send_date")))
            .withColumn("k", F.struct("send_date", "id", "chat_id")))


def _numbered(day: DataFrame) -> DataFrame:
    """``day`` with ``seq``, the place of each message in its date, and the date's ``starter``.

    Messages are numbered within their hour; the counts of the date's earlier hours are added.
    """
    rows = day.withColumn("hour", utc_hour(F.col("send_date")))
    earlier = Window.partitionBy("date").orderBy("hour")
    hours = (rows.groupBy("date", "hour").agg(F.count("*").alias("n"), F.min_by("name", "k").alias("opener"))
             .select("date", "hour", (F.sum("n").over(earlier) - F.col("n")).alias("before"),
                     F.first("opener").over(earlier).alias("starter")))
    inside = F.row_number().over(Window.partitionBy("date", "hour").orderBy("k"))
    return rows.withColumn("place", inside).join(hours, ["date", "hour"]).withColumn("seq", F.col("before") + F.col("place"))


def daytime_messages(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """Messages from 07:00 UTC, numbered in time order within each calendar date."""
    return _numbered(_daytime(messages, chats, users, chat)).select("date", "seq", "chat_id", "id", "name")


_DAYTIME = _CM + """,
d AS (SELECT CAST(ts AS DATE) AS date,
             row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY send_date, id, chat_id) AS seq,
             chat_id, id, name
      FROM cm WHERE hour(ts) > 6)"""

DAYTIME_MESSAGES_SQL = _DAYTIME + """
SELECT * FROM d
"""


def _openers(day: DataFrame, keys: list[str]) -> DataFrame:
    """Per day: ordering key and author of its first message."""
    return day.groupBy(*keys).agg(F.min("k").alias("k1"), F.min_by("name", "k").alias("first"))


def daily_starters(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """Per calendar date with daytime messages: the author of the first one."""
    return _openers(_daytime(messages, chats, users, chat), ["date"]).select("date", "first")


def opening_pairs(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """Authors of each day's first and second daytime message; ``second`` null for one message."""
    day = _daytime(messages, chats, users, chat)
    openers = _openers(day, ["date"])
    # Every daytime message beside its day's opener (one small row per day); the second message
    # is the earliest one after the opener, null on a day with a single message.
    return (day.join(openers, "date")
            .groupBy("date").agg(F.min("first").alias("first"),
                                 F.min_by("name", F.when(F.col("k") > F.col("k1"), F.col("k"))).alias("second")))


OPENING_PAIRS_SQL = _DAYTIME + """
SELECT date, max(name) FILTER (WHERE seq = 1) AS first, max(name) FILTER (WHERE seq = 2) AS second
FROM d GROUP BY date
"""


def opening_pair_counts(pairs: DataFrame) -> DataFrame:
    """Frequency of each (first, second) pair of days that have a second message."""
    return (pairs.where(F.col("second").isNotNull())
            .groupBy("first", "second").agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), "first", "second"))


OPENING_PAIR_COUNTS_SQL = """
SELECT first, second, count(*) AS n FROM (""" + OPENING_PAIRS_SQL + """) WHERE second IS NOT NULL GROUP BY ALL
"""


def collapse_starter(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """The opening daytime message of each day plus every message by someone other than its
    author; all later messages by the starter are dropped (A A B B A C keeps A B B C)."""
    return (_numbered(_daytime(messages, chats, users, chat))
            .where((F.col("seq") == 1) | (F.col("name") != F.col("starter")))
            .select("date", "seq", "chat_id", "id", "name"))


COLLAPSE_STARTER_SQL = _DAYTIME + """
SELECT d.date, d.seq, d.chat_id, d.id, d.name FROM d JOIN d AS s ON s.date = d.date AND s.seq = 1
WHERE d.seq = 1 OR d.name <> s.name
"""


def _starter_responder(day: DataFrame, keys: list[str]) -> DataFrame:
    """Starter and first responder per day in one pass over the messages.

    Each author's first message of the day is an aggregate; the starter is the author whose
    first message is earliest and the responder the author whose first message comes next,
    necessarily someone else. Only the per-(day, author) rows are ranked, never the messages.
    """
    per_author = day.groupBy(*keys, "name").agg(F.min("k").alias("kmin"))
    ranked = per_author.withColumn("r", F.row_number().over(Window.partitionBy(*keys).orderBy("kmin")))
    return (ranked.where(F.col("r") <= 2).groupBy(*keys)
            .agg(F.max(F.when(F.col("r") == 1, F.col("name"))).alias("first"),
                 F.max(F.when(F.col("r") == 2, F.col("name"))).alias("second")))


def starter_responder(messages: DataFrame, chats: DataFrame, users: DataFrame, chat: ChatArg) -> DataFrame:
    """Each day's starter and the first other person to write after them (null if nobody)."""
    return _starter_responder(_daytime(messages, chats, users, chat), ["date"])


_STARTER_RESPONDER = _DAYTIME + """,
s AS (SELECT date, name AS first FROM d WHERE seq = 1),
sr AS (SELECT s.date, s.first, (SELECT d.name FROM d WHERE d.date = s.date AND d.name <> s.first
                                ORDER BY d.seq LIMIT 1) AS second FROM s)"""

STARTER_RESPONDER_SQL = _STARTER_RESPONDER + """
SELECT * FROM sr
"""


def starter_responder_all_chats(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Starter and first responder of every (chat, calendar date) with daytime messages."""
    day = (distinct_messages(messages.select("chat_id", "id", "sender_user_id", "send_date"))
           .join(sender_names(users), "sender_user_id")
           .where(utc_hour(F.col("send_date")) > DAYTIME_AFTER_HOUR)
           .withColumn("date", utc_date(F.col("send_date")))
           .withColumn("k", F.struct("send_date", "id")))
    return _starter_responder(day, ["chat_id", "date"])


STARTER_RESPONDER_ALL_CHATS_SQL = """
WITH cm AS (SELECT DISTINCT m.chat_id, m.id, m.send_date, m.send_date AT TIME ZONE 'UTC' AS ts,
                   concat_ws(' ', coalesce(u.first_name, 'NA'), coalesce(u.last_name, 'NA')) AS name
            FROM messages m JOIN users u ON u.id = m.sender_user_id),
d AS (SELECT chat_id, CAST(ts AS DATE) AS date,
             row_number() OVER (PARTITION BY chat_id, CAST(ts AS DATE) ORDER BY send_date, id) AS seq, name
      FROM cm WHERE hour(ts) > 6),
s AS (SELECT chat_id, date, name AS first FROM d WHERE seq = 1),
r AS (SELECT d.chat_id, d.date, arg_min(d.name, d.seq) AS second
      FROM d JOIN s ON s.chat_id = d.chat_id AND s.date = d.date WHERE d.name <> s.first GROUP BY ALL)
SELECT s.chat_id, s.date, s.first, r.second FROM s LEFT JOIN r USING (chat_id, date)
"""


def starter_responder_counts(pairs: DataFrame) -> DataFrame:
    """Frequency of each answered (starter, responder) pair."""
    return (pairs.where(F.col("second").isNotNull())
            .groupBy("first", "second").agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), "first", "second"))


STARTER_RESPONDER_COUNTS_SQL = _STARTER_RESPONDER + """
SELECT first, second, count(*) AS n FROM sr WHERE second IS NOT NULL GROUP BY ALL
"""


def starter_counts(pairs: DataFrame) -> DataFrame:
    """Days started per author."""
    return pairs.groupBy("first").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "first")


STARTER_COUNTS_SQL = _DAYTIME + """
SELECT name AS first, count(*) AS n FROM d WHERE seq = 1 GROUP BY ALL
"""


def responder_counts(pairs: DataFrame) -> DataFrame:
    """Days answered per first responder; unanswered days form a null row."""
    return pairs.groupBy("second").agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.asc_nulls_last("second"))


RESPONDER_COUNTS_SQL = _STARTER_RESPONDER + """
SELECT second, count(*) AS n FROM sr GROUP BY ALL
"""


def unanswered_rate(pairs: DataFrame) -> DataFrame:
    """Per starter with an unanswered day: unanswered days, days started, percentage (half even)."""
    per_starter = pairs.groupBy("first").agg(
        F.count(F.when(F.col("second").isNull(), 1)).alias("n_single"), F.count("*").alias("n_total"))
    return (per_starter.where(F.col("n_single") > 0)
            .select("first", "n_single", "n_total",
                    percent_half_even(F.col("n_single"), F.col("n_total")).alias("percent"))
            .orderBy(F.desc("n_total"), "first"))


UNANSWERED_RATE_SQL = _STARTER_RESPONDER + """
SELECT first, count(*) FILTER (WHERE second IS NULL) AS n_single, count(*) AS n_total,
       round_even(100.0 * count(*) FILTER (WHERE second IS NULL) / count(*), 2) AS percent
FROM sr GROUP BY ALL HAVING count(*) FILTER (WHERE second IS NULL) > 0
"""


# --- conversations cut by inactivity -------------------------------------------------------

DEFAULT_GAP_MINUTES = 120


def gap_conversations(messages: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Conversations of every chat cut by inactivity: a message more than ``gap_minutes`` after
    the previous one (by ``send_date``, then ``id``) starts a new conversation.

    Two levels keep a busy chat from landing in one task. Sessions are found and numbered inside
    each (chat, hour). Then one row per hour, with its first and last message and its number of
    sessions, says how many conversations the chat had before and whether the hour's first session
    goes on with the last one of the hour before it.
    """
    gap = F.lit(gap_minutes * 60 * 1_000_000)
    rows = (distinct_messages(messages.select("chat_id", "id", "send_date", "sender_user_id"))
            .withColumn("t", F.unix_micros("send_date"))
            .withColumn("hour", F.floor(F.col("t") / F.lit(3_600_000_000))))
    in_hour = Window.partitionBy("chat_id", "hour").orderBy("t", "id")
    flagged = rows.withColumn(
        "starts", F.coalesce((F.col("t") - F.lag("t").over(in_hour)) > gap, F.lit(True)).cast("int"))
    local = (flagged.withColumn("local", F.sum("starts").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("chat_id", "hour", "local")
             .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.count("*").alias("n_messages"),
                  F.min_by("sender_user_id", F.struct("t", "id")).alias("starter_user_id")))
    in_chat = Window.partitionBy("chat_id").orderBy("hour")
    hours = (local.groupBy("chat_id", "hour")
             .agg(F.min("start").alias("first"), F.max("end").alias("last"), F.count("*").alias("n"))
             .withColumn("goes_on", F.coalesce(F.col("first") - F.lag("last").over(in_chat) <= gap, F.lit(False)).cast("int"))
             .select("chat_id", "hour", (F.sum(F.col("n") - F.col("goes_on")).over(in_chat) - F.col("n")).alias("before")))
    numbered = local.join(hours, ["chat_id", "hour"]).withColumn("conversation", F.col("before") + F.col("local"))
    return (numbered.groupBy("chat_id", "conversation")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.sum("n_messages").alias("n_messages"),
                 F.min_by("starter_user_id", "start").alias("starter_user_id"))
            .select("chat_id", F.col("conversation").cast("long").alias("conversation"),
                    F.timestamp_micros("start").alias("start"), F.timestamp_micros("end").alias("end"),
                    F.col("n_messages").cast("long").alias("n_messages"), "starter_user_id"))


GAP_CONVERSATIONS_SQL = """
WITH m AS (SELECT DISTINCT chat_id, id, send_date, sender_user_id FROM messages),
f AS (SELECT *, CASE WHEN lag(send_date) OVER w IS NULL
                       OR epoch_us(send_date) - epoch_us(lag(send_date) OVER w) > CAST({gap_minutes} AS BIGINT) * 60 * 1000000
                     THEN 1 ELSE 0 END AS starts
      FROM m WINDOW w AS (PARTITION BY chat_id ORDER BY send_date, id)),
c AS (SELECT *, sum(starts) OVER (PARTITION BY chat_id ORDER BY send_date, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS conversation FROM f)
SELECT chat_id, CAST(conversation AS BIGINT) AS conversation, min(send_date) AS start, max(send_date) AS "end",
       count(*) AS n_messages, arg_min(sender_user_id, (send_date, id)) AS starter_user_id
FROM c GROUP BY chat_id, conversation
"""
