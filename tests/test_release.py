"""Publishing and searching the archive: aliases in texts, the configured report, the word index, alerts, CSV files read back."""

from __future__ import annotations

import os
import re
from datetime import datetime, timedelta, timezone

from oracle import data_dir, duck

from parley.functions.sql_text import render_sql
from parley.operators import backfill, conversations, report, words
from parley.operators.pseudonyms import anonymize_archive
from parley.plans import jobs
from parley.plans.pipelines import CONFIGURED_TABLES
from parley.sources.archive import Archive, table_path
from parley.sources.schemas import CHANNEL_POSTS, CHATS, MESSAGES, USERS
from parley.streaming import keyword_alerts

START = datetime(2023, 5, 1, 12, tzinfo=timezone.utc)


def test_mentions_get_the_alias_of_their_owner(spark):
    users = spark.createDataFrame([(1, "Ann", "Lee", "ann_l", None), (2, "Bo", None, "Twice", None), (3, "Cy", "X", "twice", None)], USERS)
    chats = spark.createDataFrame([(9, "News", "News_1"), (8, "Club", "TWICE"), (7, None, None)], CHATS)
    aliases = spark.createDataFrame([("person", "Ann Lee", "Oak Anonymous"), ("person", "Bo NA", "Elm Anonymous"),
                                     ("chat", "News", "Fir Chat 2")], "kind string, original string, anonymized string")
    texts = {  # made up for the test
        "hi @ANN_L, see @news_1!": "hi @Oak_Anonymous, see @Fir_Chat_2!", "@twice@nobody": "@Elm_Anonymous@Anonymous", "a@é @ ann_l": "a@é @ ann_l",
        "\n@ann_l\n": "\n@Oak_Anonymous\n", "": "", None: None}
    senders = {1: "Oak Anonymous", 3: None, 9: "Fir Chat 2", 8: None, 55: None, None: None}
    rows = [(i, START, 9, s, "text", t, None, None) for i, (t, s) in enumerate(zip(texts, senders))] * 2 + [(1, START, 7, 9, "web", "x", None, None)]
    got = anonymize_archive(spark.createDataFrame(rows, MESSAGES), chats, users, aliases).drop("send_date").collect()
    expected = [("Fir Chat 2", alias, "text", text) for alias, text in zip(senders.values(), texts.values())] + [(None, "Fir Chat 2", "web", "x")]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_release_keeps_every_message_and_no_known_mention(spark, scratch):
    root = data_dir("odd")
    released = jobs.anonymized_archive(spark, root, out=scratch)
    assert released.count() == Archive(spark, root).messages.select("chat_id", "id").distinct().count()
    aliases = {r.anonymized.replace(" ", "_") for r in spark.read.parquet(table_path(f"{scratch}/private", "alias_map")).collect()}
    found = {m for r in released.collect() for m in re.findall("@([A-Za-z0-9_]+)", r.message_text or "")}
    assert found <= aliases | {"Anonymous"}


def test_configured_report_counts_do_not_depend_on_aliases(spark, scratch):
    root = data_dir("odd")
    plain, hidden = (jobs.configured_report(spark, root, "%а%", anonymize, f"{scratch}/{anonymize}").collect() for anonymize in (False, True))
    title = plain[0].chat_title
    assert "а" in title and {r.chat_title for r in plain} == {title} and title not in {r.chat_title for r in hidden}
    counts = {r.report_table: r.row_count for r in plain}
    assert counts == {r.report_table: r.row_count for r in hidden} and set(counts) == set(CONFIGURED_TABLES)
    for table, sql in {"author_counts": report.AUTHOR_COUNTS_SQL, "hour_weekday_grid": report.HOUR_WEEKDAY_GRID_SQL,
                       "unanswered_rate": conversations.UNANSWERED_RATE_SQL}.items():
        assert counts[table] == len(duck(root).execute(render_sql(sql, chat=title, threshold=100)).fetchall())
    titles = {r.title for r in Archive(spark, root).chats.collect()}
    assert not titles & {r.chat_title for r in spark.read.parquet(table_path(f"{scratch}/True/tables", "chat_counts")).collect()}
    assert jobs.configured_report(spark, root, "no such title").count() == 0


def test_look_up_reads_one_part_of_the_index(spark, scratch):
    rows = [(i, START, i % 3, 1, "text", t, None, None) for i, t in enumerate(["Good day, good DAY", "a good word", None, "день и ночь", "День"] * 2)]
    source = os.path.join(scratch, "archive")
    spark.createDataFrame(rows + rows, MESSAGES).write.parquet(f"{source}/messages.parquet")
    jobs.search_index(spark, source, out=f"{scratch}/index")
    found = words.look_up(spark.read.parquet(f"{scratch}/index/search_index.parquet"), "ДЕНЬ")
    assert sorted((r.chat_id, r.n_messages, r.ids) for r in found.collect()) == [(0, 2, [3, 9]), (1, 1, [4]), (2, 1, [8])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*part#\d+ = \d+", plan) and "EqualTo(word,день)" in plan


def test_holes_across_blocks_of_ids(spark, monkeypatch):
    monkeypatch.setattr(backfill, "BLOCK_BITS", 2)
    at = lambda i: START + timedelta(minutes=i)
    have = [1, 2, 3, 4, 8, 9, 30, 31, 33]
    stored = [(i, at(i), 5, 5, "text", None, None, None) for i in have] * 2 + [(6, at(6), 5, 1, "text", None, None, None), (1, at(1), 6, 6, None, None, None, None)]
    posts = [(at(99), 5, 35, at(35), None, None), (at(99), 5, 8, at(7), None, None)]
    got = backfill.backfill_plan(spark.createDataFrame(stored, MESSAGES), spark.createDataFrame(posts, CHANNEL_POSTS))
    naive = lambda i: at(i).replace(tzinfo=None)
    assert sorted(map(tuple, got.collect())) == [(5, 5, 7, 3, naive(4), naive(7)), (5, 10, 29, 20, naive(9), naive(30)),
                                                 (5, 32, 32, 1, naive(31), naive(33)), (5, 34, 34, 1, naive(33), naive(35))]


def test_alerts_resume_and_take_late_posts(spark, scratch):
    landing, out, checkpoint = (os.path.join(scratch, d) for d in ("landing", "mentions", "checkpoint"))
    post = lambda channel, i, minute, fetched, text: (START + timedelta(hours=fetched), channel, i, START + timedelta(minutes=minute), text, None)

    def run(*posts):
        spark.createDataFrame(posts, CHANNEL_POSTS).coalesce(1).write.mode("append").parquet(landing)
        found = keyword_alerts.keyword_alerts(spark, landing, out, checkpoint, ["virus", "flu"])
        return {(r.keyword, r.hour.hour, r.n_channels, r.n_posts, r.raised_at.hour) for r in found.collect()}

    assert run(post(1, 1, 5, 1, "virus"), post(1, 2, 59, 1, "a virus, not flu"), post(2, 1, 60, 1, "virus")) == set()
    assert run(post(2, 7, 0, 3, "viruses"), post(1, 1, 5, 2, "edited"), post(1, 1, 5, 4, "virus again")) == {("virus", 12, 2, 3, 15)}
    assert run(post(3, 1, 1, 2, "flu virus")) == {("virus", 12, 3, 4, 14), ("flu", 12, 2, 2, 14)}
