"""How chats and people relate: who repeats whose texts, which chats share authors, who answers how fast.

Every operator covers the whole archive at once. Groups that can hold much of it, such as a greeting
that every channel posts, an author who writes in thousands of chats or a chat with a tenth of all
messages, are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.selection import distinct_messages
from parley.operators.spread import join_spread

MICROS = 1_000_000
HOUR = 3600 * MICROS
#: An author's chats are paired in groups of about so many.
CHATS_PER_GROUP = 256


def exact_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, n, median): the median of non-negative whole ``value``; of two middle values their mean.

    Equal values are counted first. Then a small table of value ranges says in which range the middle
    ranks lie, and only those ranges are put in order, so no group has to fit in one buffer.
    """
    span = F.floor(F.log2(F.col(value) + 1) * 64)
    counts = rows.groupBy(*keys, span.alias("span"), value).agg(F.count(F.lit(1)).alias("times"))
    upto = Window.partitionBy(*keys).orderBy("span")
    spans = (counts.groupBy(*keys, "span").agg(F.sum("times").alias("here"))
             .withColumn("before", F.sum("here").over(upto) - F.col("here")).withColumn("n", F.sum("here").over(Window.partitionBy(*keys))))
    low, high = F.floor((F.col("n") + 1) / 2), F.floor((F.col("n") + 2) / 2)
    spans = spans.where((low > F.col("before")) & (low <= F.col("before") + F.col("here"))
                        | (high > F.col("before")) & (high <= F.col("before") + F.col("here"))).drop("here")
    ordered = Window.partitionBy(*keys, "span").orderBy(value)
    ranked = counts.join(spans, [*keys, "span"]).withColumn("last", F.col("before") + F.sum("times").over(ordered))
    holds = lambda rank: (rank > F.col("last") - F.col("times")) & (rank <= F.col("last"))
    middle = ranked.where(holds(low) | holds(high))
    return middle.groupBy(*keys).agg(F.max("n").alias("n"), ((F.min(value) + F.max(value)) / 2).alias("median"))


def plain_text(text: Column) -> Column:
    """Lower case, with each run of ASCII white space as one space and none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[\x20\x09-\x0D]+", " "))


def repost_flow(messages: DataFrame) -> DataFrame:
    """Per pair of channels: how many texts of the first one the second one repeated, and the median delay in seconds.

    Texts are compared as ``plain_text``; null and empty ones don't count. A text's source is the channel
    that posted it first (ties: the smallest id); every other channel repeats it once, at its own first
    post of it. Texts travel as 128-bit hashes.
    """
    text = plain_text(F.col("message_text"))
    posts = messages.where((F.col("sender_user_id") == F.col("chat_id")) & (text != "")).select(
        F.md5(text.cast("binary")).alias("text"), "chat_id", F.unix_micros("send_date").alias("at"))
    first = posts.groupBy("text", "chat_id").agg(F.min("at").alias("at"))
    source = first.groupBy("text").agg(F.min(F.struct("at", "chat_id")).alias("source"), F.count(F.lit(1)).alias("channels"))
    source = source.where("channels > 1").select("text", F.col("source.chat_id").alias("source_id"), F.col("source.at").alias("since"))
    repeats = (join_spread(first, source, ["text"], F.col("chat_id")).where("chat_id <> source_id")
               .select("source_id", F.col("chat_id").alias("repeater_id"), (F.col("at") - F.col("since")).alias("delay")))
    return exact_median(repeats, ["source_id", "repeater_id"], "delay").select(
        "source_id", "repeater_id", F.col("n").alias("n_texts"), (F.col("median") / MICROS).alias("median_delay"))


REPOST_FLOW_SQL = r"""
WITH p AS (SELECT DISTINCT chat_id, send_date, trim(regexp_replace(lower(message_text), '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS text
           FROM messages WHERE sender_user_id = chat_id),
f AS (SELECT text, chat_id, epoch_us(min(send_date)) AS t FROM p WHERE text <> '' GROUP BY ALL),
s AS (SELECT text, arg_min(chat_id, (t, chat_id)) AS source_id, min(t) AS since FROM f GROUP BY text)
SELECT source_id, chat_id AS repeater_id, count(*) AS n_texts, median(t - since) / 1e6 AS median_delay
FROM f JOIN s USING (text) WHERE chat_id <> source_id GROUP BY ALL
"""


def chat_overlap(messages: DataFrame, group: int = CHATS_PER_GROUP) -> DataFrame:
    """Per pair of chats with a common author: authors of each, common ones, and their Jaccard similarity.

    An author's chats are dealt into groups of about ``group``, and each pair of groups is a task's worth
    of pairs, so an author of thousands of chats is spread out. Pairs are counted before they are shuffled.
    """
    members = messages.select("chat_id", "sender_user_id").distinct()
    authors = members.groupBy("chat_id").agg(F.count(F.lit(1)).alias("authors"))
    groups = members.groupBy("sender_user_id").agg(F.count(F.lit(1)).alias("chats")).where("chats > 1").select(
        "sender_user_id", F.ceil(F.col("chats") / group).alias("groups"))
    dealt = join_spread(members, groups, ["sender_user_id"], F.col("chat_id")).withColumn("own", F.pmod(F.xxhash64("chat_id"), F.col("groups")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))
    left = dealt.select("sender_user_id", F.col("chat_id").alias("chat_a"), F.col("own").alias("group_a"), every.alias("group_b"))
    right = dealt.select("sender_user_id", F.col("chat_id").alias("chat_b"), F.col("own").alias("group_b"), every.alias("group_a"))
    shared = (left.join(right, ["sender_user_id", "group_a", "group_b"]).where("chat_a < chat_b")
              .groupBy("chat_a", "chat_b").agg(F.count(F.lit(1)).alias("shared")))
    of = lambda side: authors.select(F.col("chat_id").alias(f"chat_{side}"), F.col("authors").alias(f"authors_{side}"))
    return shared.join(of("a"), "chat_a").join(of("b"), "chat_b").select(
        "chat_a", "chat_b", "authors_a", "authors_b", "shared",
        (F.col("shared") / (F.col("authors_a") + F.col("authors_b") - F.col("shared"))).alias("similarity"))


CHAT_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT chat_id, sender_user_id FROM messages), n AS (SELECT chat_id, count(*) AS authors FROM m GROUP BY chat_id),
s AS (SELECT a.chat_id AS chat_a, b.chat_id AS chat_b, count(*) AS shared
      FROM m a JOIN m b ON a.sender_user_id = b.sender_user_id AND a.chat_id < b.chat_id GROUP BY ALL)
SELECT chat_a, chat_b, a.authors AS authors_a, b.authors AS authors_b, shared, shared / (a.authors + b.authors - shared) AS similarity
FROM s JOIN n a ON a.chat_id = chat_a JOIN n b ON b.chat_id = chat_b
"""


def answers(messages: DataFrame) -> DataFrame:
    """(chat_id, sender_user_id, answered_id, latency): messages that follow right upon one by someone else.

    A chat's messages go by ``send_date``, then ``id``; ``latency`` is in microseconds. The message before is
    looked up within the hour. Only for an hour's first message it comes from a table with one row for
    each hour, so a busy chat is not put in order in one task.
    """
    rows = (distinct_messages(messages.select("chat_id", "id", "send_date", "sender_user_id"))
            .select("chat_id", "id", "sender_user_id", F.unix_micros("send_date").alias("at")).withColumn("hour", F.floor(F.col("at") / HOUR)))
    message = F.struct("at", "id", "sender_user_id")
    hours = rows.groupBy("chat_id", "hour").agg(F.max(message).alias("last")).select(
        "chat_id", "hour", F.lag("last").over(Window.partitionBy("chat_id").orderBy("hour")).alias("hour_before"))
    in_hour = rows.withColumn("before", F.lag(message).over(Window.partitionBy("chat_id", "hour").orderBy("at", "id")))
    return (in_hour.join(hours, ["chat_id", "hour"]).withColumn("before", F.coalesce("before", "hour_before"))
            .where(F.col("before.sender_user_id") != F.col("sender_user_id"))
            .select("chat_id", "sender_user_id", F.col("before.sender_user_id").alias("answered_id"), (F.col("at") - F.col("before.at")).alias("latency")))


def reply_latency(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per chat and author: number of answers, and median and 90th percentile of whole seconds to the message before.

    Quantiles are values that occur, at ranks within ``n / accuracy``; their memory is bounded.
    """
    quantiles = F.percentile_approx(F.floor(F.col("latency") / MICROS), [0.5, 0.9], accuracy)
    found = answers(messages).groupBy("chat_id", "sender_user_id").agg(F.count(F.lit(1)).alias("n_answers"), quantiles.alias("q"))
    return found.select("chat_id", "sender_user_id", "n_answers", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"))


#: With exact quantiles, which bounded groups have here too.
REPLY_LATENCY_SQL = """
WITH m AS (SELECT DISTINCT chat_id, id, send_date, sender_user_id FROM messages),
p AS (SELECT *, lag(sender_user_id) OVER w AS answered, (epoch_us(send_date) - epoch_us(lag(send_date) OVER w)) // 1000000 AS latency
      FROM m WINDOW w AS (PARTITION BY chat_id ORDER BY send_date, id))
SELECT chat_id, sender_user_id, count(*) AS n_answers, quantile_disc(latency, 0.5) AS p50, quantile_disc(latency, 0.9) AS p90
FROM p WHERE answered <> sender_user_id GROUP BY ALL
"""
