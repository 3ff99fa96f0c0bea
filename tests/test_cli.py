"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import os

from oracle import data_dir, rows_of_spark

from parley.__main__ import _value, job_names, main
from parley.plans import jobs


def test_cli_writes_the_job_result(spark, scratch):
    out = os.path.join(scratch, "ws")
    root = data_dir("sf0.001")
    assert main(["weekday_share", root, "chat=Velmar Open Chat", "--out", out]) == 0
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(jobs.weekday_share(spark, root, "Velmar Open Chat"))


def test_cli_parameters_and_job_list():
    assert _value("true") is True and _value("12") == 12 and _value("a,b") == ["a", "b"] and _value("x") == "x"
    assert {"weekday_share", "report_tables", "stream_ingest"} <= set(job_names())
    assert "_chat" not in job_names()


def test_recommended_settings_are_spark_settings():
    from parley.plans.session import recommended_settings
    conf = recommended_settings(4000, "hdfs:///shared/checkpoints", ui=False)
    assert conf["spark.sql.shuffle.partitions"] == "12000"
    assert conf["spark.checkpoint.dir"] == "hdfs:///shared/checkpoints"
    assert all(k.startswith("spark.") and isinstance(v, str) for k, v in conf.items())
