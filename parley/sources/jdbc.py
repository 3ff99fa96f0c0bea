"""Archive tables in a relational database, read and appended over JDBC.

Reads are split into parallel range scans on a numeric column (``partition_column``) between
its bounds, with an optional predicate pushed into the database; appends first drop rows whose
key is already stored, so a rerun adds nothing. The JDBC driver jar of the target database must
be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_source(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                predicate: str | None = None, partition_column: str | None = None,
                num_partitions: int = 64) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read runs as ``num_partitions`` range scans."""
    props = dict(properties or {})
    where = f" WHERE {predicate}" if predicate else ""
    source = f"(SELECT * FROM {table}{where}) AS t"
    if partition_column is None:
        return spark.read.jdbc(url, source, properties=props)
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}{where}) AS b"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, source, properties=props)
    return spark.read.jdbc(url, source, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)


def jdbc_sink(rows: DataFrame, stored: DataFrame, url: str, table: str, key: list[str],
              properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append the rows of ``rows`` whose ``key`` is not in ``stored`` (a rerun appends nothing)."""
    new = rows.join(stored.select(*key).distinct(), key, "left_anti")
    (new.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))


def read_archive_tables(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The three archive tables; messages are read in parallel ranges of ``id``."""
    return {
        "messages": jdbc_source(spark, url, "messages", properties, partition_column="id"),
        "chats": jdbc_source(spark, url, "chats", properties),
        "users": jdbc_source(spark, url, "users", properties),
    }
