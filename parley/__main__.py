"""Run one job from the command line.

    python -m parley JOB ROOT [--out PATH] [--format parquet|csv|json] [--show N] [name=value ...]
    spark-submit --py-files parley.zip -m parley JOB ROOT ...

``JOB`` is any function of ``parley.plans.jobs`` (``weekday_share``, ``report_tables``...),
``ROOT`` the archive root. Extra ``name=value`` pairs become keyword arguments (numbers and
``true``/``false`` are converted, commas make lists). The result is written to ``--out`` or, with
``--show``, printed. Spark's web UI stays off unless ``--ui`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from parley.plans import jobs


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return int(text)
    except ValueError:
        pass
    if "," in text:
        return [part for part in text.split(",") if part]
    return text


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parley", description="Run one archive job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="archive root holding <table>.parquet datasets")
    parser.add_argument("params", nargs="*", help="job parameters as name=value")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from parley.plans.storage import remove_run_folder

    spark = (SparkSession.builder.appName(f"parley-{args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    kwargs = dict(p.split("=", 1) for p in args.params)
    result = getattr(jobs, args.job)(spark, args.root, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    remove_run_folder(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
