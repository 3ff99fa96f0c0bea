"""Calendar fields and percentages: independent of the session time zone, exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from oracle import data_dir, rows_of_spark
from pyspark.sql import functions as F

from parley.functions import (
    percent_half_even,
    percent_half_up,
    utc_date,
    utc_day_index,
    utc_hour,
    utc_instant,
    utc_month_name,
    utc_weekday_name,
)
from parley.plans import jobs

CHAT = "Velmar Open Chat"


def test_results_do_not_depend_on_session_time_zone(spark):
    root = data_dir("sf0.001")
    checks = (jobs.weekday_share, jobs.hour_weekday_grid, jobs.conversation_sizes, jobs.starter_responder,
              jobs.year_month_share)
    expected = [rows_of_spark(job(spark, root, CHAT)) for job in checks]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [rows_of_spark(job(spark, root, CHAT)) for job in checks] == expected
            assert spark.range(1).select(F.unix_micros(utc_instant("2022-02-24"))).first()[0] == 1645660800000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_calendar_fields_at_edges(spark):
    utc = dt.timezone.utc
    times = [dt.datetime(2022, 3, 7, 5, 59, 59, tzinfo=utc), dt.datetime(2022, 3, 7, 6, 0, tzinfo=utc),
             dt.datetime(1969, 12, 31, 23, 30, tzinfo=utc), dt.datetime(2024, 2, 29, 23, 59, 59, 999999, tzinfo=utc)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = df.select(utc_date(F.col("ts")).alias("d"), utc_date(F.col("ts"), 6).alias("d6"),
                    utc_hour(F.col("ts")).alias("h"), utc_day_index(F.col("ts")).alias("i"),
                    utc_weekday_name(F.col("ts")).alias("w"), utc_month_name(F.col("ts")).alias("m")).collect()
    assert [(r.d, r.d6, r.h, r.i, r.w, r.m) for r in got] == [
        (dt.date(2022, 3, 7), dt.date(2022, 3, 6), 5, 1, "Monday", "March"),
        (dt.date(2022, 3, 7), dt.date(2022, 3, 7), 6, 1, "Monday", "March"),
        (dt.date(1969, 12, 31), dt.date(1969, 12, 31), 23, 3, "Wednesday", "December"),
        (dt.date(2024, 2, 29), dt.date(2024, 2, 29), 23, 4, "Thursday", "February")]


pairs = st.integers(min_value=1, max_value=10**9).flatmap(
    lambda total: st.tuples(st.integers(min_value=0, max_value=total), st.just(total)))


@settings(max_examples=60, deadline=None)
@given(st.lists(pairs, min_size=1, max_size=40))
def test_percentages_round_like_decimal(spark, values):
    df = spark.createDataFrame(values, "n long, t long")
    got = df.select(percent_half_up(F.col("n"), F.col("t")), percent_half_even(F.col("n"), F.col("t"))).collect()
    for (n, t), (up, even) in zip(values, got):
        exact = Decimal(100 * n) / Decimal(t)
        assert up == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        as_double = Decimal(repr(100.0 * n / t))
        assert even == float(as_double.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
