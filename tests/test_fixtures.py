"""Hand-worked cases: small tables built here, expected values worked out by hand.

All names, titles, texts and URLs below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parley.functions import display_name, file_extension, percent_half_even, percent_half_up
from parley.operators import conversations as C
from parley.operators import ingest, media, pseudonyms, report
from parley.operators.activity import keyword_month_share
from parley.sources.schemas import CHANNEL_POSTS, CHATS, FILES, MESSAGES, TRANSFER_LOG, USERS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def wall(text: str) -> dt.datetime:
    """The UTC wall-clock time as Spark returns it in a UTC session."""
    return dt.datetime.fromisoformat(text)


def msg(spark, rows):
    """Message rows from (id, send_date, chat_id, sender, content_type, text, metadata, uploaded)."""
    return spark.createDataFrame([tuple(r) + (None,) * (8 - len(r)) for r in rows], MESSAGES)


@pytest.fixture()
def conversation_day(spark):
    # One chat in March 2022; ids follow the order of the messages.
    plan = [("2022-03-07 05:30", "C"), ("2022-03-07 06:30", "B"), ("2022-03-07 07:00", "A"),
            ("2022-03-07 07:01", "A"), ("2022-03-07 07:02", "B"), ("2022-03-07 07:03", "A"),
            ("2022-03-08 02:00", "C"), ("2022-03-08 09:00", "B"), ("2022-03-09 10:00", "A"),
            ("2022-03-09 10:05", "A"), ("2022-03-10 08:00", "A"), ("2022-03-10 08:00", "C")]
    senders = {"A": 1, "B": 2, "C": 3}
    messages = msg(spark, [(i + 1, ts(t), -10, senders[a], "messageText", "x") for i, (t, a) in enumerate(plan)])
    chats = spark.createDataFrame([(-10, "Fixture Chat", None)], CHATS)
    users = spark.createDataFrame([(v, k, "", None, None) for k, v in senders.items()], USERS)
    return messages, chats, users


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_conversation_sizes_and_stats(conversation_day):
    m, c, u = conversation_day
    sizes = C.conversation_sizes(m, c, u, "Fixture Chat")
    assert rows(sizes, "date", "n_messages") == [
        (dt.date(2022, 3, 6), 1), (dt.date(2022, 3, 7), 6), (dt.date(2022, 3, 8), 1),
        (dt.date(2022, 3, 9), 2), (dt.date(2022, 3, 10), 2)]
    assert rows(C.conversation_size_histogram(sizes), "n_messages", "n_convos") == [(1, 2), (2, 2), (6, 1)]
    stats = C.conversation_stats(sizes).first()
    assert (stats.total_convos, stats.median_convo_length, stats.mean_convo_length) == (5, 2.0, 2.4)


def test_starters_and_responders(conversation_day):
    m, c, u = conversation_day
    day = C.daytime_messages(m, c, u, "Fixture Chat")
    assert sorted(r.id for r in day.collect()) == [3, 4, 5, 6, 8, 9, 10, 11, 12]
    pairs = C.opening_pairs(m, c, u, "Fixture Chat")
    assert [(r.first, r.second) for r in pairs.orderBy("date").collect()] == [
        ("A ", "A "), ("B ", None), ("A ", "A "), ("A ", "C ")]
    assert rows(C.opening_pair_counts(pairs), "first", "second", "n") == [("A ", "A ", 2), ("A ", "C ", 1)]
    collapsed = C.collapse_starter(m, c, u, "Fixture Chat")
    assert sorted(r.id for r in collapsed.collect()) == [3, 5, 8, 9, 11, 12]
    answered = C.starter_responder(m, c, u, "Fixture Chat")
    assert [(r.first, r.second) for r in answered.orderBy("date").collect()] == [
        ("A ", "B "), ("B ", None), ("A ", None), ("A ", "C ")]
    assert rows(C.starter_responder_counts(answered), "first", "second", "n") == [("A ", "B ", 1), ("A ", "C ", 1)]
    assert rows(C.starter_counts(C.daily_starters(m, c, u, "Fixture Chat")), "first", "n") == [("A ", 3), ("B ", 1)]
    responders = {r.second: r.n for r in C.responder_counts(answered).collect()}
    assert responders == {None: 2, "B ": 1, "C ": 1}
    rate = {r.first: (r.n_single, r.n_total, r.percent) for r in C.unanswered_rate(answered).collect()}
    assert rate == {"A ": (1, 3, 33.33), "B ": (1, 1, 100.0)}


def test_starters_across_chats_match_one_chat(spark, conversation_day):
    m, c, u = conversation_day
    other = msg(spark, [(1, ts("2022-03-07 09:00"), -20, 2, "messageText", "y")])
    both = C.starter_responder_all_chats(m.unionByName(other), u)
    assert rows(both.where("chat_id = -20"), "first", "second") == [("B ", None)]
    assert rows(both.where("chat_id = -10"), "first") == [("A ",), ("A ",), ("A ",), ("B ",)]


MEDIA_CASES = [
    (None, "text", None),
    (("photo", None, None), "photo", "7.jpeg"),
    (("webpage", "https://example.org/page", None), "web", "https://example.org/page"),
    (("webpage", None, None), "web", None),
    (("document", None, [("video", None)]), "video", "7.mp4"),
    (("document", None, [("video", None), ("filename", "a.MOV")]), "video", "7.MOV"),
    (("document", None, [("filename", "a.mov"), ("video", None)]), "text", "7.mov"),
    (("document", None, [("filename", "x.tar.gz")]), "text", "7.gz"),
    (("document", None, [("filename", ".env")]), "text", "7"),
    (("document", None, [("audio", None)]), "text", None),
    (("document", None, [("filename", None)]), "text", "7"),
    (("poll", None, None), "text", None),
]


@pytest.mark.parametrize("media_value,content_type,metadata", MEDIA_CASES)
def test_classification(spark, media_value, content_type, metadata):
    posts = spark.createDataFrame([(ts("2023-06-02 10:00"), 4, 7, ts("2023-06-01 10:00"), "caption", media_value)],
                                  CHANNEL_POSTS)
    from parley.sources.landed import parse_channel_messages
    row = parse_channel_messages(posts).first()
    assert (row.content_type, row.metadata, row.chat_id, row.sender_user_id, row.uploaded) == (
        content_type, metadata, 4, 4, None)


def post(spark, rows_):
    return spark.createDataFrame(rows_, CHANNEL_POSTS)


PHOTO = ("photo", None, None)
VIDEO = ("document", None, [("video", None)])


def test_merge_rules(spark):
    d = ts("2023-06-01 10:00")
    stored = msg(spark, [
        (1, d, 5, 5, "text", "t1", None, None),
        (2, d, 5, 5, "photo", "t2", "2.jpeg", "https://media.example/5/2.jpeg"),
        (3, d, 5, 5, "photo", "t3", "3.jpeg", None),
        (4, d, 5, 5, "photo", "t4", "4.jpeg", None),
        (5, d, 5, 5, None, "t5", None, None),
        (9, d, 6, 6, "photo", "other chat", "9.jpeg", None),
    ])
    f1, f2 = ts("2023-06-02 10:00"), ts("2023-06-03 10:00")
    incoming = post(spark, [
        (f1, 5, 1, d, "edited", VIDEO),
        (f1, 5, 2, d, "edited", VIDEO),
        (f1, 5, 3, d, "edited", VIDEO),
        (f1, 5, 4, d, "t4", None),
        (f1, 5, 5, d, "t5", PHOTO),
        (f1, 5, 6, d, "first", PHOTO),
        (f2, 5, 6, d, "second", VIDEO),
        (f1, 5, 7, d, "plain", None),
        (f2, 5, 7, d, "pic", PHOTO),
        (f1, 5, 8, d, "new", PHOTO),
        (f1, 5, 9, d, "same id, other chat", PHOTO),
    ])
    merged = {(r.chat_id, r.id): r for r in ingest.merge_channel_posts(stored, incoming).collect()}
    assert merged[(5, 1)].content_type == "text" and merged[(5, 1)].message_text == "t1"
    assert merged[(5, 2)].content_type == "photo"
    assert (merged[(5, 3)].content_type, merged[(5, 3)].metadata, merged[(5, 3)].message_text) == ("video", "3.mp4", "t3")
    assert (merged[(5, 4)].content_type, merged[(5, 4)].metadata) == ("text", None)
    assert (merged[(5, 5)].content_type, merged[(5, 5)].metadata) == ("photo", "5.jpeg")
    assert (merged[(5, 6)].content_type, merged[(5, 6)].message_text) == ("video", "first")
    assert merged[(5, 7)].content_type == "text"
    assert (merged[(5, 8)].content_type, merged[(5, 8)].uploaded, merged[(5, 8)].sender_user_id) == ("photo", None, 5)
    assert merged[(6, 9)].message_text == "other chat" and merged[(5, 9)].content_type == "photo"
    assert len(merged) == 10
    again = ingest.merge_channel_posts(ingest.merge_channel_posts(stored, incoming), incoming)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.values()))
    frozen = {(r.chat_id, r.id): r for r in ingest.merge_channel_posts(stored, incoming, update=False).collect()}
    assert frozen[(5, 3)].content_type == "photo" and frozen[(5, 8)].content_type == "photo"


def test_percentages(spark):
    df = spark.createDataFrame([(23, 160), (1, 32), (1, 3), (0, 5)], "n long, t long")
    half_up = [r[0] for r in df.select(percent_half_up(F.col("n"), F.col("t"))).collect()]
    half_even = [r[0] for r in df.select(percent_half_even(F.col("n"), F.col("t"))).collect()]
    assert half_up == [14.38, 3.13, 33.33, 0.0]
    assert half_even[1] == 3.12


def author_rows(spark, counts: dict[str, int], text_lengths: dict[str, list[int]] | None = None):
    users, messages, uid, mid = [], [], 0, 0
    for name, n in counts.items():
        uid += 1
        users.append((uid, name, "Z", None, None))
        lengths = (text_lengths or {}).get(name, [])
        for i in range(n):
            mid += 1
            text = "x" * lengths[i] if i < len(lengths) else None
            kind = "messageText" if i < len(lengths) else "messagePhoto"
            messages.append((mid, ts("2022-05-02 12:00") + dt.timedelta(minutes=mid), -1, uid, kind, text))
    return (msg(spark, messages), spark.createDataFrame([(-1, "T", None)], CHATS),
            spark.createDataFrame(users, USERS))


def test_activity_threshold_is_strict(spark):
    m, c, u = author_rows(spark, {"Hundred": 100, "HundredOne": 101})
    assert [r.name for r in report.active_authors(m, c, u, "T").collect()] == ["HundredOne Z"]


def test_box_plot(spark):
    m, c, u = author_rows(spark, {"Ann": 6}, {"Ann": [1, 2, 3, 4, 5, 100]})
    box = report.text_length_boxplot(m, c, u, "T", threshold=1).first()
    assert (box.q1, box.median, box.q3, box.whisker_low, box.whisker_high) == (2.25, 3.5, 4.75, 1, 5)
    assert box.mean == pytest.approx(115 / 6) and box.message_count == 6


def test_display_name_length_and_keywords(spark):
    df = spark.createDataFrame([("Ann", None), ("Ann", "")], "f string, l string")
    assert [r[0] for r in df.select(display_name(F.col("f"), F.col("l"))).collect()] == ["Ann NA", "Ann "]
    # Cyrillic letter, an emoji and a space: three code points.
    m = msg(spark, [(1, ts("2022-01-05 10:00"), -1, 1, "messageText", "я\U0001F600 "),
                    (2, ts("2022-01-05 10:00"), -1, 1, "messageText", "антивирус"),
                    (3, ts("2022-02-05 10:00"), -1, 1, "messageText", "Вирус"),
                    (4, ts("2022-02-05 10:00"), -1, 1, "messageText", None)])
    assert m.select(F.length("message_text")).first()[0] == 3
    chats = spark.createDataFrame([(-1, "T", None)], CHATS)
    hits = keyword_month_share(m, chats, "T", ["вирус"]).collect()
    assert [(r.month, r.message_count, r.prop) for r in hits] == [("January", 1, 100.0)]


def test_coverage_gap_cutoff_is_strict(spark):
    m = msg(spark, [(1, ts("2022-02-24 00:00:00"), 1, 1, "text"), (1, ts("2022-02-24 00:00:01"), 2, 2, "text")])
    chats = spark.createDataFrame([(1, "a", "a"), (2, "b", "b"), (3, "c", "c")], CHATS)
    gaps = media.coverage_gaps(media.chat_coverage(m, chats))
    assert [r.id for r in gaps.collect()] == [2]


def test_checkpoints(spark):
    m = msg(spark, [(5, ts("2023-05-01 00:00"), 1, 1, "text"), (9, ts("2023-05-02 00:00"), 1, 1, "text")])
    chats = spark.createDataFrame([(1, "a", "a"), (2, "b", "b")], CHATS)
    got = {r.chat_id: (r.last_id, r.lower_bound) for r in ingest.chat_checkpoints(m, chats).collect()}
    assert got[1] == (9, wall("2023-05-02 00:00"))
    assert got[2] == (0, wall("2022-02-24 00:00"))
    again = {r.chat_id: r.lower_bound for r in ingest.chat_checkpoints(m, chats, redownload=True).collect()}
    assert again == {1: wall("2022-02-24 00:00"), 2: wall("2022-02-24 00:00")}


def test_migration_key_and_file_id(spark):
    m = msg(spark, [(7, ts("2022-01-01 00:00"), 4, 4, "photo", None, "a.png",
                     "https://olddrive.example/file/d/ID1/view"),
                    (8, ts("2022-01-01 00:00"), 4, 4, "photo", None, "b", "olddrive.example")])
    plan = {r.id: (r.file_id, r.dest_key) for r in media.migration_plan(m).collect()}
    assert plan == {7: ("ID1", "4/7.png"), 8: (None, "4/8")}


def test_sync_plan(spark):
    src = spark.createDataFrame([("s/f/a", "f", "a", 3), ("s/f/b", "f", "b", 3), ("s/f/c", "f", "c", 3)], FILES)
    dst = spark.createDataFrame([("d/f/a", "f", "a", 3), ("d/f/b", "f", "b", 4), ("d/f/d", "f", "d", 1)], FILES)
    assert rows(media.sync_plan(src, dst), "name", "action") == [("a", "skip"), ("b", "replace"), ("c", "copy")]


def test_record_uploads_uses_latest_success(spark):
    m = msg(spark, [(7, ts("2022-01-01 00:00"), 4, 4, "photo", None, "x.jpeg", None),
                    (8, ts("2022-01-01 00:00"), 4, 4, "text", None, "y.jpeg", None)])
    log = spark.createDataFrame([
        (1, ts("2023-01-01 00:00"), "upload", "download/4/x.jpeg", "4/7.jpeg", "ok", "https://m.example/old"),
        (2, ts("2023-01-02 00:00"), "upload", "download/4/x.jpeg", "4/7.jpeg", "ok", "https://m.example/new"),
        (3, ts("2023-01-03 00:00"), "upload", "download/4/x.jpeg", "4/7.jpeg", "failed", None),
        (4, ts("2023-01-03 00:00"), "upload", "download/4/y.jpeg", "4/8.jpeg", "ok", "https://m.example/y"),
    ], TRANSFER_LOG)
    got = {r.id: r.uploaded for r in media.record_uploads(m, log).collect()}
    assert got == {7: "https://m.example/new", 8: None}


def test_extension_rule(spark):
    cases = ["a.MOV", "x.tar.gz", ".env", "a.", "dir/a.b", "a/.b", "..a.b", "", None, "noext"]
    df = spark.createDataFrame([(c,) for c in cases], "p string")
    assert [r[0] for r in df.select(file_extension(F.col("p"))).collect()] == [
        ".MOV", ".gz", "", ".", ".b", "", ".b", "", "", ""]


def test_aliases_beyond_the_pool_are_distinct_and_reversible(spark):
    users = spark.createDataFrame([(i, f"P{i}", "Q", None, None) for i in range(5)], USERS)
    chats = spark.createDataFrame([(1, "Room", None), (2, "", None), (3, None, None)], CHATS)
    words = spark.createDataFrame([(1, " fox"), (2, "Fox "), (3, "owl"), (4, "")], "line_no int, word string")
    pool = pseudonyms.load_alias_pool(words)
    assert [(r.slot, r.word) for r in pool.orderBy("slot").collect()] == [(1, "fox"), (2, "Fox"), (3, "owl")]
    amap = pseudonyms.alias_map(users, chats, pool, "7").collect()
    people = [r.anonymized for r in amap if r.kind == "person"]
    assert len(people) == 5 and len(set(people)) == 5
    # 'fox' and 'Fox' capitalise alike, so the pool holds two words and five names take three laps.
    assert sorted(people) == sorted(["Fox Anonymous", "Owl Anonymous", "Fox Anonymous 2", "Owl Anonymous 2",
                                     "Fox Anonymous 3"])
    assert [(r.original, r.anonymized.split(" ")[1]) for r in amap if r.kind == "chat"] == [("Room", "Chat")]
    names = spark.createDataFrame([(f"P{i} Q",) for i in range(5)] + [("stranger",)], "name string")
    aliases = spark.createDataFrame(amap)
    back = pseudonyms.restore_names(pseudonyms.replace_names(names, aliases, "name", "person"), aliases, "name",
                                    "person")
    assert sorted(r.name for r in back.collect()) == sorted([f"P{i} Q" for i in range(5)] + ["stranger"])


def test_added_names_leave_earlier_aliases_alone(spark):
    def people(*names):
        return spark.createDataFrame([(i, n, "Q", None, None) for i, n in enumerate(names)], USERS)

    chats = spark.createDataFrame([(1, "Room", None)], CHATS)
    pool = spark.createDataFrame([(1, "fox"), (2, "owl")], "slot int, word string")
    first = pseudonyms.alias_map(people("A", "B", "C"), chats, pool)
    then = pseudonyms.alias_map(people("D", "B", "C", "E", "F"), chats, pool, existing=first)
    before, after = ({(r.kind, r.original): r.anonymized for r in df.collect()} for df in (first, then))
    assert before.items() <= after.items() and len(after) == len(set(after.values())) == 7
    again = pseudonyms.alias_map(people("D", "B"), chats, pool, existing=then)
    assert {(r.kind, r.original): r.anonymized for r in again.collect()} == after
    nothing = first.limit(0)
    assert {(r.kind, r.original): r.anonymized
            for r in pseudonyms.alias_map(people("A", "B", "C"), chats, pool, existing=nothing).collect()} == before


def test_validation_repeats_copies_in_blocks(spark, monkeypatch):
    from parley.operators import validation
    monkeypatch.setattr(validation, "COPY_BLOCK", 3)
    m = msg(spark, [(1, ts("2022-01-01 08:00"), -1, 1, "messageText", "same")] * 7
            + [(2, ts("2022-01-01 08:00"), -1, 1, "messageText", t) for t in ("a", "b")])
    chats = spark.createDataFrame([(-1, "Room", None)], CHATS)
    got = sorted((r.id, r.reason or "") for r in validation.archive_validation(m, chats).collect())
    assert got == [(1, "")] + [(1, "duplicate")] * 6 + [(2, "conflict")] * 2


def test_wide_ids_survive(spark):
    big = 2**40 + 7
    m = msg(spark, [(big, ts("2022-01-01 08:00"), -1001234567890, big, "messageText", "hi")])
    chats = spark.createDataFrame([(-1001234567890, "Wide", None)], CHATS)
    users = spark.createDataFrame([(big, "W", "Id", None, None)], USERS)
    row = report.chat_messages(m, chats, users, "Wide").first()
    assert (row.id, row.chat_id, row.name) == (big, -1001234567890, "W Id")


def test_gap_conversations_chain_across_midnight(spark):
    m = msg(spark, [(1, ts("2022-03-07 22:00"), -1, 1, "messageText"), (2, ts("2022-03-07 23:30"), -1, 2, "messageText"),
                    (3, ts("2022-03-08 01:00"), -1, 1, "messageText"), (4, ts("2022-03-08 04:01"), -1, 3, "messageText"),
                    (5, ts("2022-03-08 04:01"), -1, 1, "messageText"), (5, ts("2022-03-08 04:01"), -1, 1, "messageText"),
                    (1, ts("2022-03-08 04:30"), -2, 9, "text")])
    got = [(r.chat_id, r.conversation, r.n_messages, r.starter_user_id, r.start, r.end)
           for r in C.gap_conversations(m, gap_minutes=120).orderBy("chat_id", "conversation").collect()]
    assert got == [(-2, 1, 1, 9, wall("2022-03-08 04:30"), wall("2022-03-08 04:30")),
                   (-1, 1, 3, 1, wall("2022-03-07 22:00"), wall("2022-03-08 01:00")),
                   (-1, 2, 2, 3, wall("2022-03-08 04:01"), wall("2022-03-08 04:01"))]
