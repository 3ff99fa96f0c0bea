"""Ranked results come out in their documented order, as collected and not sorted by the test."""

from __future__ import annotations

import pytest
from oracle import data_dir

from parley.plans import jobs

CHAT = "Velmar Open Chat"


def _down(*columns):
    return lambda r: tuple(-r[c] for c in columns)


def _nulls_last(value):
    return value is None, value or ""


ORDERS = {
    jobs.author_counts: lambda r: (-r.message_count, r.name),
    jobs.author_content_types: lambda r: (-r.user_message_count, -r.message_count, r.name, _nulls_last(r.content_type)),
    jobs.avg_text_length: lambda r: (r.av is not None, -(r.av or 0)),
    jobs.content_type_counts: lambda r: (-r.message_count, _nulls_last(r.content_type)),
    jobs.opening_pair_counts: _down("n"),
    jobs.responder_counts: _down("n"),
    jobs.starter_counts: _down("n"),
    jobs.starter_responder_counts: _down("n"),
    jobs.unanswered_rate: _down("n_total"),
    jobs.weekday_counts: lambda r: r.day_index,
}


@pytest.mark.parametrize("job", ORDERS, ids=lambda job: job.__name__)
def test_rows_come_in_order(spark, job):
    keys = [ORDERS[job](r) for r in job(spark, data_dir("sf0.01"), CHAT).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


@pytest.mark.parametrize("job", [jobs.user_month_ranked, jobs.user_content_type_ranked])
def test_users_are_ranked_by_their_total(spark, job):
    who = lambda r: (r.username, r.first_name, r.last_name)
    totals: dict = {}
    for r in jobs.users_by_message_count(spark, data_dir("sf0.01"), CHAT).collect():
        totals.setdefault(who(r), set()).add(r.message_count)
    unique = {w: max(t) for w, t in totals.items() if len(t) == 1}
    rows = [(-unique[who(r)], -r.message_count) for r in job(spark, data_dir("sf0.01"), CHAT).collect() if who(r) in unique]
    assert len(rows) > 1 and rows == sorted(rows)
