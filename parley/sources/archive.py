"""Typed scans of an archive root.

An archive root is a directory (local, HDFS or object store) holding one Parquet dataset per
table, named ``<table>.parquet``. Each dataset may be a single file or a directory of part
files, partitioned or not; the reader is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.sources.schemas import TABLES


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one archive table with its declared schema (never inferred)."""
    return spark.read.schema(TABLES[table]).parquet(table_path(root, table))


class Archive:
    """Lazy handles on the tables under one root; each attribute is a fresh typed scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, table: str) -> DataFrame:
        if table in TABLES:
            return read_table(self.spark, self.root, table)
        raise AttributeError(table)
