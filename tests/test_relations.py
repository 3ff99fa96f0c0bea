"""Relations between chats and people where one text, author or chat holds much of the archive."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations
from statistics import median

import numpy as np

from oracle import data_dir, duck

from parley.operators.events import event_timeline
from parley.operators.influence import influence_rank
from parley.operators.relations import chat_overlap, exact_median, repost_flow
from parley.operators.sites import cited_sites
from parley.operators.words import rising_words
from parley.sources.archive import Archive
from parley.sources.schemas import MESSAGES

START = datetime(2023, 1, 31, 23, 59, tzinfo=timezone.utc)


def message(i: int, chat: int, sender: int, text: str | None, seconds: float = 0) -> tuple:
    return (i, START + timedelta(seconds=seconds), chat, sender, "text", text, None, None)


def test_exact_median_of_any_numbers(spark):
    rng = np.random.default_rng(0)
    groups = {1: [5], 2: [0, 0, 0, 9], 3: rng.integers(0, 10**9, 501).tolist(), 4: rng.integers(0, 6, 400).tolist(), 5: [2**40, 2**40 + 1]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k int, v long")
    assert {r.k: (r.n, r.median) for r in exact_median(rows, ["k"], "v").collect()} == {k: (len(v), median(v)) for k, v in groups.items()}


def test_a_greeting_that_every_channel_posts(spark):
    rows = [message(1, c, c, " GOOD\tmorning \n" if c % 2 else "good morning", c + 0.25) for c in range(300)]
    rows += [message(2, 7, 7, "good morning", 900), message(3, 7, 7, None), message(4, 8, 8, " \n")]
    got = {(r.source_id, r.repeater_id): (r.n_texts, r.median_delay) for r in repost_flow(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert got == {(0, c): (1, float(c)) for c in range(1, 300)}


def test_an_author_of_many_chats(spark):
    members = {(c, 1) for c in range(60)} | {(c, c % 7 + 10) for c in range(60)} | {(99, 5)}
    rows = [message(i, c, s, None) for i, (c, s) in enumerate(sorted(members) * 2)]
    people = {c: {s for d, s in members if d == c} for c, _ in members}
    expected = {(a, b): (len(people[a]), len(people[b]), n, n / len(people[a] | people[b]))
                for a, b in combinations(sorted(people), 2) if (n := len(people[a] & people[b]))}
    got = chat_overlap(spark.createDataFrame(rows, MESSAGES), group=8).collect()
    assert {(r.chat_a, r.chat_b): (r.authors_a, r.authors_b, r.shared, r.similarity) for r in got} == expected and len(got) == len(expected)


def test_a_word_in_every_message_and_a_month_without_text(spark):
    day = 86_400
    texts = [("The news", 0), ("the NEWS news", 0), ("the flood", day), ("The Flood é́t", day), ("the end", 95 * day), ("the end", 130 * day)]
    rows = [message(i, 1, 1, t, s) for i, (t, s) in enumerate(texts)] + [message(50, 1, 1, None, 60 * day)]
    got = [(str(r.month), r["rank"], r.word, r.n_messages, r.n_before, r.rise) for r in rising_words(spark.createDataFrame(rows, MESSAGES), 2).collect()]
    assert sorted(got) == [("2023-02-01", 1, "flood", 2, 0, 3.0), ("2023-02-01", 2, "é́t", 1, 0, 2.0),
                           ("2023-06-01", 1, "end", 1, 1, 1.0), ("2023-06-01", 2, "the", 1, 1, 1.0)] and Counter(r[0] for r in got)["2023-05-01"] == 0


def scores_of(given: dict[tuple[int, int], int]) -> dict[int, float]:
    """Scores from the system of equations itself; ``given`` counts answers by (who answers, who is answered)."""
    people = sorted({p for pair in given for p in pair})
    at = {p: i for i, p in enumerate(people)}
    passed = np.zeros((len(people), len(people)))
    for (a, b), n in given.items():
        passed[at[b], at[a]] = n
    total = passed.sum(axis=0)
    passed[:, total == 0] = 1
    passed /= passed.sum(axis=0)
    return dict(zip(people, np.linalg.solve(np.eye(len(people)) - 0.85 * passed, np.full(len(people), 0.15))))


def check_scores(rows, given: dict[tuple[int, int], int]) -> None:
    expected, got = scores_of(given), {r.sender_user_id: r for r in rows}
    assert got.keys() == expected.keys() and len(rows) == len(got)
    for p, r in got.items():
        assert r.n_given == sum(n for (a, _), n in given.items() if a == p) and r.n_received == sum(n for (_, b), n in given.items() if b == p)
        assert abs(r.score / expected[p] - 1) < 0.01, (p, r.score, expected[p])


def test_influence_on_stored_messages(spark):
    for scale in ("sf0.001", "odd"):
        given = duck(data_dir(scale)).execute("""
            WITH m AS (SELECT DISTINCT chat_id, id, send_date, sender_user_id AS a FROM messages),
            p AS (SELECT a, lag(a) OVER (PARTITION BY chat_id ORDER BY send_date, id) AS b FROM m)
            SELECT a, b, count(*) FROM p WHERE a <> b GROUP BY ALL""").fetchall()
        check_scores(influence_rank(Archive(spark, data_dir(scale)).messages).collect(), {(a, b): n for a, b, n in given})


def test_influence_in_a_ring_a_star_and_of_people_who_never_answer(spark):
    ring = [(i, i % 11 + 1) for i in range(1, 12)]
    star = [(100, i) for i in range(101, 160)] + [(i, 100) for i in range(101, 150)]
    pairs = ring + star + [(i, 3) for i in range(200, 240)] + [(5, 300), (300, 301)]
    # Each pair gets a chat of its own, in which the second one writes first.
    rows = [message(i, c, p, None, i) for c, (a, b) in enumerate(pairs) for i, p in enumerate((b, a))]
    check_scores(influence_rank(spark.createDataFrame(rows, MESSAGES)).collect(), dict.fromkeys(pairs, 1))
    assert influence_rank(spark.createDataFrame([message(1, 1, 1, None), message(2, 1, 1, None)], MESSAGES)).collect() == []


def test_sites_in_all_kinds_of_links(spark):
    texts = ["see HTTPS://www.Example.org:80/a and http://example.org.", "http://old.example/http://http://новости.example/x", "https:// www.example.org",
             "http://www.", "http://...", None, "xhttp://www.www.a_b-c.example?q=https://example.org"]
    rows = [message(i, 9 - i, 1, t, i) for i, t in enumerate(texts)] + [message(0, 9, 1, texts[0], 0)]
    rows.append((50, START, 7, 7, "web", "http://example.org", "https://example.org/page", "https://uploaded.example"))
    got = {r.site: (r.n_messages, r.n_chats, r.first_chat_id) for r in cited_sites(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert got == {"example.org": (3, 3, 7), "old.example": (1, 1, 8), "http": (1, 1, 8), "новости.example": (1, 1, 8), "www": (1, 1, 6),
                   "www.a_b-c.example": (1, 1, 3)}


def test_a_busy_day_after_quiet_weeks(spark):
    day = 86_400
    quiet = [("all well", d * day + 60 * n) for d in range(0, 29, 2) for n in range(2)]
    busy = [("Flood all over the bridge", 30 * day + n) for n in range(4)] + [(None, 30 * day + 9), ("flood", 30 * day + 10)]
    rows = [message(i, 1, 1, t, s) for i, (t, s) in enumerate(quiet + busy)]
    rows += [message(i, 2, 2, None, s) for i, s in enumerate([0] + [28 * day] * 5)] + [message(i, 3, 3, None, s) for i, s in enumerate([0] + [27 * day] * 5)]
    got = {(r.chat_id, str(r.date)): (r.n_messages, r.usual, r.words) for r in event_timeline(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert got == {(1, "2023-03-02"): (6, 1.0, ["flood", "bridge", "over", "the", "all"]), (2, "2023-02-28"): (5, 0.0, [])}


def test_influence_sends_no_people_through_the_driver(spark, monkeypatch):
    """No table that the steps store comes from a broadcast join."""
    from parley.operators import influence
    plans, store = [], influence.cut_lineage

    def stored(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, *args)

    monkeypatch.setattr(influence, "cut_lineage", stored)
    assert len(influence_rank(spark.createDataFrame([message(1, 1, 1, None), message(2, 1, 2, None)], MESSAGES)).collect()) == 2
    assert any("SortMergeJoin" in plan for plan in plans) and not any("BroadcastHashJoin" in plan for plan in plans[1:])
