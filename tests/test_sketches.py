"""Approximate queries against brute-force exact answers computed here."""

from __future__ import annotations

import math
from collections import defaultdict

from oracle import data_dir, duck

from parley.plans import jobs


def test_distinct_senders_within_tolerance(spark):
    root = data_dir("sf0.01")
    exact = {(c, m): (n, s) for c, m, n, s in duck(root).execute("""
        SELECT chat_id, CAST(date_trunc('month', send_date AT TIME ZONE 'UTC') AS DATE),
               count(DISTINCT id), count(DISTINCT sender_user_id) FROM messages GROUP BY ALL""").fetchall()}
    got = {(r.chat_id, r.month): (r.n_messages, r.senders) for r in jobs.approx_distinct_senders(spark, root).collect()}
    assert got.keys() == exact.keys()
    for key, (n, s) in exact.items():
        assert got[key][0] == n
        if s <= 100:
            assert got[key][1] == s
        else:
            assert abs(got[key][1] - s) <= 0.05 * s


def _rank_ok(values: list[int], value: int, p: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    slack = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_text_length_quantiles_have_close_ranks(spark):
    root = data_dir("odd")
    lengths = defaultdict(list)
    for c, s, n in duck(root).execute("""
        SELECT chat_id, sender_user_id, length(message_text) FROM (SELECT DISTINCT * FROM messages)
        WHERE content_type IN ('messageText', 'text') AND message_text IS NOT NULL""").fetchall():
        lengths[(c, s)].append(n)
    got = jobs.approx_text_length_quantiles(spark, root).collect()
    assert {(r.chat_id, r.sender_user_id) for r in got} == set(lengths)
    for r in got:
        values = lengths[(r.chat_id, r.sender_user_id)]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9)


def test_upload_lag_against_brute_force(spark):
    root = data_dir("odd")
    rows = duck(root).execute("""
        WITH ok AS (SELECT dest_key, min(attempted_at) AS at FROM transfer_log
                    WHERE kind = 'upload' AND status = 'ok' GROUP BY dest_key),
        m AS (SELECT DISTINCT chat_id, id, send_date, content_type, metadata FROM messages
              WHERE content_type IS NOT NULL AND content_type NOT IN ('text', 'web'))
        SELECT m.chat_id, (epoch_us(ok.at) - epoch_us(m.send_date)) / 3.6e9 FROM m JOIN ok
          ON ok.dest_key = CAST(m.chat_id AS VARCHAR) || '/' || CAST(m.id AS VARCHAR)
             || coalesce(regexp_extract(m.metadata, '(?:^|/)\\.*[^./][^/]*(\\.[^./]*)$', 1), '')""").fetchall()
    lags = defaultdict(list)
    for chat, lag in rows:
        lags[chat].append(lag)
    got = {r.chat_id: r for r in jobs.upload_lag(spark, root).collect()}
    assert set(got) == set(lags)
    for chat, values in lags.items():
        assert got[chat].n_uploaded == len(values)
        ordered = sorted(values)
        for p, value in ((0.5, got[chat].p50_lag_hours), (0.9, got[chat].p90_lag_hours)):
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - value) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, len(values) // 100)
