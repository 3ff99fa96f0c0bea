"""Deterministic, reversible pseudonyms for people and chats.

Every distinct person display name and chat title gets one alias ``<Word> <Suffix>[ <lap>]``,
``Anonymous`` for people and ``Chat`` for chats. Names are ranked within their kind by the MD5
of ``seed + ':' + name`` (ties by name); rank ``r`` takes word ``(r - 1) mod s`` of the pool of
``s`` words and, from the second lap on, appends the lap number. The map is one-to-one within
and across kinds, so it can be reversed; it is stored apart from report output.

The rank is computed without a global sort: names are bucketed by a hash prefix, bucket sizes
(a few thousand rows at most) give each bucket's offset, and names are numbered inside their
bucket. Words that capitalise alike (``tenqui`` and ``Tenqui``) would give two names one alias,
so the pool keeps only the first slot of each capitalised word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import display_name
from parley.operators.selection import distinct_messages
from parley.operators.spread import join_spread

PERSON, CHAT = "person", "chat"
SUFFIXES = {PERSON: "Anonymous", CHAT: "Chat"}
DEFAULT_SEED = "42"
# Hex digits of the MD5 used as the rank bucket: 16**3 = 4096 buckets per kind.
BUCKET_DIGITS = 3


def load_alias_pool(words: DataFrame) -> DataFrame:
    """Word list -> ``(slot, word)``: trimmed, empty lines dropped, first occurrence of each
    exact word kept, numbered 1.. in order of that first line. The list has a fixed size."""
    trimmed = words.select("line_no", F.regexp_replace("word", r"^\s+|\s+$", "").alias("word"))
    first = (trimmed.where(F.col("word") != "")
             .groupBy("word").agg(F.min("line_no").alias("first_line")))
    return first.select(F.row_number().over(Window.orderBy("first_line")).cast("int").alias("slot"), "word")


LOAD_ALIAS_POOL_SQL = """
WITH t AS (SELECT line_no, regexp_replace(word, '^\\s+|\\s+$', '', 'g') AS word FROM alias_words),
f AS (SELECT word, min(line_no) AS first_line FROM t WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS slot, word FROM f
"""


def capitalise_words(word: Column) -> Column:
    """Each space-separated part with its first letter upper case and the rest lower case."""
    return F.initcap(word)


def alias_words(pool: DataFrame) -> DataFrame:
    """The pool as the aliases use it: capitalised, one slot per distinct capitalised word."""
    cap = pool.select("slot", capitalise_words(F.col("word")).alias("word"))
    first = cap.groupBy("word").agg(F.min("slot").alias("first_slot"))
    return first.select(F.row_number().over(Window.orderBy("first_slot")).cast("long").alias("pos"), "word")


def names_to_alias(users: DataFrame, chats: DataFrame) -> DataFrame:
    """``(kind, original)`` for every distinct person display name and non-empty chat title."""
    people = users.select(F.lit(PERSON).alias("kind"),
                          display_name(F.col("first_name"), F.col("last_name")).alias("original"))
    titles = chats.select(F.lit(CHAT).alias("kind"), F.col("title").alias("original"))
    return (people.unionByName(titles)
            .where(F.col("original").isNotNull() & (F.col("original") != ""))
            .distinct())


def rank_by_hash(names: DataFrame, seed: str) -> DataFrame:
    """Number names 1.. within each kind by ``(md5(seed:name), name)``, without a global sort."""
    hashed = names.withColumn("h", F.md5(F.concat(F.lit(seed + ":"), F.col("original"))))
    hashed = hashed.withColumn("bucket", F.substring("h", 1, BUCKET_DIGITS))
    sizes = hashed.groupBy("kind", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("kind").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("kind", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("kind", "bucket").orderBy("h", "original")
    return (hashed.join(F.broadcast(offsets), ["kind", "bucket"])
            .select("kind", "original", (F.col("offset") + F.row_number().over(inside)).alias("rank")))


def extend_aliases(existing: DataFrame | None, names: DataFrame, pool: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """``existing`` (kind, original, anonymized) and an alias for each of ``names`` (kind, original) without one; ``is_new`` tells them apart.

    New names are ranked among themselves and their ranks go on after the existing entries of their
    kind, so no alias changes and none is given twice. Names that are gone by now keep their entry.
    """
    words = alias_words(pool)
    if existing is not None:
        existing = existing.select("kind", "original", "anonymized")
        names = names.join(existing, ["kind", "original"], "left_anti")
    # The pool size is one scalar subquery, projected once and read as a column below.
    ranked = rank_by_hash(names, seed).withColumn("__size", words.select(F.count("*")).scalar())
    if existing is not None:  # one count for each kind
        used = existing.groupBy("kind").agg(F.count("*").alias("__used"))
        ranked = ranked.join(used, "kind", "left").withColumn("rank", F.col("rank") + F.coalesce("__used", F.lit(0)))
    size = F.col("__size")
    slot = F.pmod(F.col("rank") - 1, size) + 1
    lap = F.floor((F.col("rank") - 1) / size) + 1
    suffix = F.when(F.col("kind") == PERSON, F.lit(SUFFIXES[PERSON])).otherwise(F.lit(SUFFIXES[CHAT]))
    with_slot = ranked.withColumn("pos", slot.cast("long")).withColumn("lap", lap.cast("long"))
    fresh = (with_slot.join(words, "pos")
             .select("kind", "original",
                     F.concat_ws(" ", F.col("word"), suffix,
                                 F.when(F.col("lap") >= 2, F.col("lap").cast("string"))).alias("anonymized"), F.lit(True).alias("is_new")))
    return fresh if existing is None else existing.withColumn("is_new", F.lit(False)).unionByName(fresh)


def alias_map(users: DataFrame, chats: DataFrame, pool: DataFrame, seed: str = DEFAULT_SEED,
              existing: DataFrame | None = None) -> DataFrame:
    """``(kind, original, anonymized)`` for every person display name and chat title, and for every entry of an
    ``existing`` map, which stays as it is (see ``extend_aliases``)."""
    return extend_aliases(existing, names_to_alias(users, chats), pool, seed).drop("is_new")


ALIAS_MAP_SQL = """
WITH t AS (SELECT line_no, regexp_replace(word, '^\\s+|\\s+$', '', 'g') AS word FROM alias_words),
f AS (SELECT word, min(line_no) AS first_line FROM t WHERE word <> '' GROUP BY word),
pool AS (SELECT row_number() OVER (ORDER BY first_line) AS slot, word FROM f),
cap AS (SELECT slot, array_to_string(list_transform(string_split(word, ' '),
                     lambda p: upper(p[1]) || lower(p[2:])), ' ') AS word FROM pool),
words AS (SELECT row_number() OVER (ORDER BY min(slot)) AS pos, word FROM cap GROUP BY word),
s AS (SELECT count(*) AS size FROM words),
names AS (SELECT DISTINCT 'person' AS kind,
                 concat_ws(' ', coalesce(first_name, 'NA'), coalesce(last_name, 'NA')) AS original FROM users
          UNION SELECT DISTINCT 'chat', title FROM chats WHERE title IS NOT NULL AND title <> ''),
ranked AS (SELECT kind, original,
                  row_number() OVER (PARTITION BY kind ORDER BY md5({seed} || ':' || original), original) AS rank
           FROM names)
SELECT kind, original,
       w.word || ' ' || CASE WHEN kind = 'person' THEN 'Anonymous' ELSE 'Chat' END
              || CASE WHEN (rank - 1) // s.size + 1 >= 2 THEN ' ' || CAST((rank - 1) // s.size + 1 AS VARCHAR) ELSE '' END
              AS anonymized
FROM ranked, s JOIN words w ON w.pos = (rank - 1) % s.size + 1
"""


EXTEND_ALIAS_MAP_SQL = """
WITH old AS (""" + ALIAS_MAP_SQL + """),
t AS (SELECT line_no, regexp_replace(word, '^\\s+|\\s+$', '', 'g') AS word FROM alias_words),
f AS (SELECT word, min(line_no) AS first_line FROM t WHERE word <> '' GROUP BY word),
cap AS (SELECT first_line, array_to_string(list_transform(string_split(word, ' '), lambda p: upper(p[1]) || lower(p[2:])), ' ') AS word FROM f),
words AS (SELECT row_number() OVER (ORDER BY min(first_line)) AS pos, word FROM cap GROUP BY word),
s AS (SELECT count(*) AS size FROM words),
names AS (SELECT DISTINCT 'person' AS kind, concat_ws(' ', coalesce(first_name, 'NA'), coalesce(last_name, 'NA')) AS original FROM user_profiles
          UNION SELECT DISTINCT 'chat', title FROM chat_profiles WHERE title IS NOT NULL AND title <> ''),
fresh AS (SELECT kind, original, (SELECT count(*) FROM old WHERE old.kind = names.kind)
                 + row_number() OVER (PARTITION BY kind ORDER BY md5({seed} || ':' || original), original) AS rank
          FROM names WHERE NOT EXISTS (SELECT 1 FROM old WHERE old.kind = names.kind AND old.original = names.original))
SELECT *, false AS is_new FROM old
UNION ALL
SELECT kind, original, w.word || ' ' || CASE WHEN kind = 'person' THEN 'Anonymous' ELSE 'Chat' END
              || CASE WHEN (rank - 1) // s.size + 1 >= 2 THEN ' ' || CAST((rank - 1) // s.size + 1 AS VARCHAR) ELSE '' END, true
FROM fresh, s JOIN words w ON w.pos = (rank - 1) % s.size + 1
"""


def depseudonymize(aliases: DataFrame) -> DataFrame:
    """Alias -> ``(anonymized, kind, original)``; a string that is no alias has no row."""
    return aliases.select("anonymized", "kind", "original")


DEPSEUDONYMIZE_SQL = "SELECT anonymized, kind, original FROM (" + ALIAS_MAP_SQL + ")"


def replace_names(df: DataFrame, aliases: DataFrame, column: str, kind: str) -> DataFrame:
    """Replace ``column`` by its alias of ``kind``; names without an alias pass through."""
    lookup = aliases.where(F.col("kind") == kind).select(
        F.col("original").alias("__original"), F.col("anonymized").alias("__alias"))
    return (df.join(lookup, df[column] == lookup["__original"], "left")
            .withColumn(column, F.coalesce(F.col("__alias"), F.col(column)))
            .drop("__original", "__alias"))


def restore_names(df: DataFrame, aliases: DataFrame, column: str, kind: str) -> DataFrame:
    """Inverse of ``replace_names``: aliases of ``kind`` back to the original names."""
    lookup = aliases.where(F.col("kind") == kind).select(
        F.col("anonymized").alias("__alias"), F.col("original").alias("__original"))
    return (df.join(lookup, df[column] == lookup["__alias"], "left")
            .withColumn(column, F.coalesce(F.col("__original"), F.col(column)))
            .drop("__original", "__alias"))


def pseudonymize(cm: DataFrame, chats: DataFrame, aliases: DataFrame) -> DataFrame:
    """One chat's report base with the author name and the chat title replaced by aliases.

    Aliases are looked up once per chat and once per distinct author; messages only meet the
    results, by chat id and by name.
    """
    titles = replace_names(chats.select(F.col("id").alias("chat_id"), F.col("title").alias("chat_title")),
                           aliases, "chat_title", CHAT)
    authors = aliases.join(cm.select(F.col("name").alias("original")).distinct(), "original", "left_semi")
    return (replace_names(cm.select("chat_id", "id", "name"), authors, "name", PERSON)
            .join(titles, "chat_id").select("chat_id", "id", "name", "chat_title"))


PSEUDONYMIZE_SQL = """
WITH amap AS (""" + ALIAS_MAP_SQL + """),
cm AS (SELECT DISTINCT m.chat_id, m.id, c.title,
              concat_ws(' ', coalesce(u.first_name, 'NA'), coalesce(u.last_name, 'NA')) AS name
       FROM messages m JOIN chats c ON c.id = m.chat_id JOIN users u ON u.id = m.sender_user_id
       WHERE c.title = {chat})
SELECT cm.chat_id, cm.id, coalesce(p.anonymized, cm.name) AS name, coalesce(ch.anonymized, cm.title) AS chat_title
FROM cm LEFT JOIN amap p ON p.kind = 'person' AND p.original = cm.name
        LEFT JOIN amap ch ON ch.kind = 'chat' AND ch.original = cm.title
"""


MENTION = "@([A-Za-z0-9_]+)"
UNKNOWN = "Anonymous"


def _account_aliases(chats: DataFrame, users: DataFrame, aliases: DataFrame) -> DataFrame:
    """(id, handle, owner): every user and chat with its user name in lower case; ``owner`` (rank, id, alias) puts users first."""
    people = users.select("id", "username", F.lit(PERSON).alias("kind"), display_name(F.col("first_name"), F.col("last_name")).alias("original"))
    accounts = people.unionAll(chats.select("id", "username", F.lit(CHAT), "title")).join(aliases, ["kind", "original"], "left")
    rank = F.when(F.col("kind") == PERSON, 0).otherwise(1)
    return accounts.select("id", F.translate("username", ascii_uppercase, ascii_lowercase).alias("handle"),
                           F.struct(rank.alias("rank"), "id", F.col("anonymized").alias("alias")).alias("owner"))


def anonymize_archive(messages: DataFrame, chats: DataFrame, users: DataFrame, aliases: DataFrame) -> DataFrame:
    """All messages with people and chats only under their aliases: send_date, chat, author, content_type, message_text.

    An author without a user row is looked up among the chats, as channels post under their own id; who has
    no alias is null. ``@name`` in a text becomes the alias of the user, else the chat, of that name (ASCII
    case doesn't matter, spaces become ``_``), or ``@Anonymous`` if there is none.
    """
    accounts = _account_aliases(chats, users, aliases)
    known = lambda key: accounts.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("owner").alias("owner"))
    authors = known("id").select(F.col("id").alias("sender_user_id"), F.col("owner.alias").alias("author"))
    titles = accounts.where("owner.rank = 1").groupBy("id").agg(F.min("owner").alias("owner")).select(
        F.col("id").alias("chat_id"), F.col("owner.alias").alias("chat"))
    rows = distinct_messages(messages.select("chat_id", "id", "sender_user_id", "send_date", "content_type", "message_text"))

    # Each mention meets its owner on its own; a message gets the aliases back in their order.
    mentions = rows.select("chat_id", "id", F.posexplode(F.regexp_extract_all("message_text", F.lit(MENTION), F.lit(1))).alias("pos", "handle"))
    mentions = join_spread(mentions.withColumn("handle", F.translate("handle", ascii_uppercase, ascii_lowercase)), known("handle"), ["handle"],
                           F.struct("chat_id", "id"), how="left")
    alias = F.concat(F.lit("@"), F.coalesce(F.translate("owner.alias", " ", "_"), F.lit(UNKNOWN)))
    renamed = mentions.groupBy("chat_id", "id").agg(F.array_sort(F.collect_list(F.struct("pos", alias.alias("alias")))).getField("alias").alias("names"))
    between = F.split("message_text", MENTION, -1)
    text = F.array_join(F.zip_with(between, F.concat("names", F.array(F.lit(""))), lambda part, name: F.concat(part, name)), "")
    rows = rows.join(renamed, ["chat_id", "id"], "left").withColumn("message_text", F.when(F.col("names").isNull(), F.col("message_text")).otherwise(text))
    rows = join_spread(rows, titles, ["chat_id"], F.col("id"), how="left")
    return join_spread(rows, authors, ["sender_user_id"], F.struct("chat_id", "id"), how="left").select(
        "send_date", "chat", "author", "content_type", "message_text")
