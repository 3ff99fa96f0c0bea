"""Web sites that messages link to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.operators.selection import distinct_messages

#: What follows each ``http://`` or ``https://``. Looking back leaves the text to later links, so a link within a link is found.
SITE = r"(?i)(?<=https?://)[\p{L}\p{M}\p{Nd}._-]+"


def linked_sites(text: Column) -> Column:
    """The different sites a text links to: lower case, without dots at the end and one ``www.`` at the start."""
    plain = lambda site: F.regexp_replace(F.regexp_replace(F.lower(site), r"\.+$", ""), r"^www\.", "")
    return F.array_distinct(F.filter(F.transform(F.regexp_extract_all(text, F.lit(SITE), F.lit(0)), plain), lambda site: site != ""))


def cited_sites(messages: DataFrame) -> DataFrame:
    """Per site: messages and chats that cite it, and when and in which chat it was cited first (ties: smallest chat id).

    Links count in texts and in link metadata. Sites are counted by chat first, so one that a third of all
    messages cite takes a few rows per chat.
    """
    text = F.concat_ws("\n", "message_text", "metadata")
    citing = distinct_messages(messages.where(text.contains("://")).select("chat_id", "id", "send_date", linked_sites(text).alias("sites")))
    by_chat = (citing.select("chat_id", "send_date", F.explode("sites").alias("site")).groupBy("site", "chat_id")
               .agg(F.count(F.lit(1)).alias("n"), F.min("send_date").alias("since")))
    return by_chat.groupBy("site").agg(
        F.sum("n").alias("n_messages"), F.count(F.lit(1)).alias("n_chats"), F.min(F.struct("since", "chat_id")).alias("first")).select(
        "site", "n_messages", "n_chats", F.col("first.since").alias("first_cited"), F.col("first.chat_id").alias("first_chat_id"))


#: A link is a part between two ``://`` of which the part before ends in http or https.
CITED_SITES_SQL = r"""
WITH m AS (SELECT DISTINCT chat_id, id, send_date, string_split(lower(concat_ws(chr(10), message_text, metadata)), '://') AS parts FROM messages),
p AS (SELECT chat_id, id, send_date, parts, unnest(range(2, len(parts) + 1)) AS i FROM m),
s AS (SELECT DISTINCT chat_id, id, send_date, regexp_replace(rtrim(regexp_extract(parts[i], '^[\p{{L}}\p{{M}}\p{{Nd}}._-]+'), '.'), '^www\.', '') AS site
      FROM p WHERE regexp_matches(parts[i - 1], 'https?$'))
SELECT site, count(*) AS n_messages, count(DISTINCT chat_id) AS n_chats, min(send_date) AS first_cited,
       arg_min(chat_id, (send_date, chat_id)) AS first_chat_id
FROM s WHERE site <> '' GROUP BY site
"""
