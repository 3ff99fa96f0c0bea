"""Plan shape: no Python in query plans, the chat filter reaches the scan, partial aggregation
before shuffles, and results that do not depend on partitioning or reruns."""

from __future__ import annotations

import pytest
from oracle import data_dir, rows_of_spark
from test_against_sql import CASES

from parley.operators import ingest, pseudonyms
from parley.operators.activity import chat_share
from parley.plans import jobs
from parley.sources.archive import Archive

CHAT = "Velmar Open Chat"


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_python_evaluation(spark, name):
    job, _, kwargs = CASES[name]
    plan = physical_plan(job(spark, data_dir("sf0.001"), **kwargs))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_chats_are_chosen_by_a_semi_join(spark):
    plan = physical_plan(jobs.weekday_share(spark, data_dir("sf0.001"), CHAT))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "message_text" in line]
    assert "LeftSemi" in plan and not scan


@pytest.mark.parametrize("job", [jobs.keyword_month_share, jobs.text_lengths, jobs.avg_text_length, jobs.author_text_lengths,
                                 jobs.text_length_boxplot, jobs.keyword_trend_by_chat, jobs.approx_text_length_quantiles,
                                 jobs.chat_coverage, jobs.coverage_gaps])
def test_texts_are_not_shuffled(spark, job):
    df = job(spark, data_dir("sf0.001"), **({"chat": CHAT} if "chat" in job.__code__.co_varnames else {}))
    exchanges = df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(chat_id")[1:]
    assert exchanges
    for below in exchanges:
        keys = below.split("Scan parquet")[0].split("Project [")[0]
        assert "message_text" not in keys and "first(metadata" not in keys


@pytest.mark.parametrize("job", [jobs.chat_share, jobs.users_by_message_count, jobs.user_weekday_share, jobs.user_month_ranked])
def test_totals_need_no_window_over_everything(spark, job):
    df = job(spark, data_dir("sf0.001"), **({"chat": CHAT} if job is not jobs.chat_share else {}))
    assert "Window [" not in physical_plan(df)


def test_counts_are_partial_before_the_shuffle(spark):
    plan = jobs.weekday_share(spark, data_dir("sf0.001"), CHAT)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "partial_count" in text


def test_results_do_not_depend_on_partitioning(spark):
    a = Archive(spark, data_dir("odd"))
    one = chat_share(a.messages.repartition(1), a.chats)
    many = chat_share(a.messages.repartition(23, "id"), a.chats)
    assert rows_of_spark(one) == rows_of_spark(many)


def test_group_counts_sum_to_selection(spark):
    root = data_dir("odd")
    a = Archive(spark, root)
    known = a.messages.dropDuplicates(["chat_id", "id"]).join(a.chats.select("id").withColumnRenamed("id", "chat_id"),
                                                              "chat_id", "left_semi").count()
    assert jobs.chat_share(spark, root).agg({"message_count": "sum"}).first()[0] == known
    weekday = jobs.weekday_share(spark, root, CHAT)
    total = weekday.agg({"message_count": "sum"}).first()[0]
    assert total == jobs.chat_counts(spark, root).where(f"chat_title = '{CHAT}'").first().message_count
    assert abs(weekday.agg({"prop": "sum"}).first()[0] - 100.0) < 0.05


def test_loads_are_idempotent(spark):
    a = Archive(spark, data_dir("odd"))
    once = ingest.merge_channel_posts(a.messages, a.channel_posts).cache()
    assert rows_of_spark(ingest.merge_channel_posts(once, a.channel_posts)) == rows_of_spark(once)
    loaded = ingest.group_history_ingest(a.messages, a.group_pages).cache()
    assert rows_of_spark(ingest.group_history_ingest(loaded, a.group_pages)) == rows_of_spark(loaded)
    channel = ingest.channel_history_ingest(a.messages, a.channel_posts).cache()
    assert rows_of_spark(ingest.channel_history_ingest(channel, a.channel_posts)) == rows_of_spark(channel)


def test_aliases_one_to_one_and_reversible(spark):
    a = Archive(spark, data_dir("odd"))
    amap = pseudonyms.alias_map(a.users, a.chats, pseudonyms.load_alias_pool(a.alias_words)).cache()
    assert amap.count() == amap.select("anonymized").distinct().count() == amap.select("kind", "original").distinct().count()
    back = pseudonyms.depseudonymize(amap)
    assert back.count() == amap.count()


def test_default_chat_is_the_busiest(spark):
    root = data_dir("odd")
    busiest = jobs.top_chats(spark, root, k=1).first().chat_title
    for job in (jobs.weekday_share, jobs.author_counts, jobs.starter_responder):
        assert rows_of_spark(job(spark, root)) == rows_of_spark(job(spark, root, busiest))


def _window_partitions(plan_text: str) -> list[list[str]]:
    """The partition columns of every Window node in a physical plan's text."""
    import re
    specs = []
    for line in plan_text.splitlines():
        if "Window [" not in line:
            continue
        parts = re.findall(r"\], \[([^\]]*)\], \[", line)
        if parts:
            specs.append([re.sub(r"#\d+L?", "", c).strip() for c in parts[0].split(",") if c.strip()])
    return specs


@pytest.mark.parametrize("job", [jobs.daytime_messages, jobs.collapse_starter, jobs.starter_responder,
                                 jobs.gap_conversations, jobs.starter_responder_all_chats])
def test_no_window_over_a_whole_chat(spark, job):
    df = job(spark, data_dir("sf0.001"))
    specs = _window_partitions(physical_plan(df))
    assert specs, "expected a window in this plan"
    if job is jobs.gap_conversations:
        # Messages are windowed per (chat, hour); only one row per hour is chained per chat.
        assert ["chat_id", "hour"] in specs
        assert specs.count(["chat_id"]) == len(specs) - specs.count(["chat_id", "hour"])
    else:
        assert ["chat_id"] not in specs
    if job in (jobs.daytime_messages, jobs.collapse_starter):
        assert ["date", "hour"] in specs
