"""Where jobs write: shared scratch space and publish-after-success table writes.

Scratch space lives under the cluster's ``spark.checkpoint.dir`` (a shared folder every executor
can reach), never on a machine-local disk. Only when that setting is missing and the session runs
in local mode does a job pick its own temporary folder and register it as the checkpoint folder.

Tables are written to a fresh location first and only then moved to their published path with
the Hadoop FileSystem API, so readers never see half a table and a failed job leaves the old one
in place. A table that is being read is never overwritten: the previous version is moved aside.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session (set up in local mode if missing)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="parley-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def run_folder(spark: SparkSession) -> str:
    """The folder that holds all intermediate tables of this application."""
    return f"{checkpoint_root(spark)}/parley-{spark.sparkContext.applicationId}"


def remove_run_folder(spark: SparkSession) -> None:
    """Delete this application's intermediate tables, once no result that reads them is needed any more."""
    remove_scratch(spark, run_folder(spark))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def stream_source(spark: SparkSession, table: str) -> tuple[str, str | None]:
    """Folder and file-name filter for reading a table as a file stream.

    A table stored as a folder is that folder; one stored as a single file is found by its name.
    """
    fs, path = _hadoop_fs(spark, table)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return table.rpartition("/")[0], table.rpartition("/")[2]
    return table, None


def _move_into_place(spark: SparkSession, staging: str, target: str, tag: str) -> None:
    """Make ``staging`` the new ``target``; what was there is moved to ``<target>.previous-<tag>``."""
    fs, target_path = _hadoop_fs(spark, target)
    _, staging_path = _hadoop_fs(spark, staging)
    if fs.exists(target_path):
        _, previous = _hadoop_fs(spark, f"{target.rstrip('/')}.previous-{tag}")
        if not fs.rename(target_path, previous):
            raise RuntimeError(f"could not move {target} aside")
    if not fs.rename(staging_path, target_path):
        raise RuntimeError(f"could not publish {staging} as {target}")


@contextmanager
def published_together(spark: SparkSession, target: str) -> Iterator[str]:
    """A folder for several tables that replaces the folder ``target`` once all of them are written.

    If the block fails, the new folder is removed and ``target`` stays as it was, with all its tables.
    """
    tag = uuid.uuid4().hex
    staging = f"{target.rstrip('/')}.staging-{tag}"
    try:
        yield staging
    except BaseException:
        remove_scratch(spark, staging)
        raise
    _move_into_place(spark, staging, target, tag)


def publish_table(df: DataFrame, target: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", sort_by: list[str] | None = None) -> str:
    """Write ``df`` next to ``target``, then move it into place; returns ``target``.

    With ``sort_by`` each file holds a narrow range of these columns, so that readers who look for a
    value can skip the others.

    An existing table at ``target`` is moved to ``<target>.previous-<id>`` first, so the job
    never overwrites data it may still be reading.
    """
    spark = df.sparkSession
    tag = uuid.uuid4().hex
    staging = f"{target.rstrip('/')}.staging-{tag}"
    if sort_by:
        order = [*(partition_by or []), *sort_by]
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    elif partition_by:  # about one file for a small partition, several for a large one
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    _move_into_place(spark, staging, target, tag)
    return target


def write_and_read(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as the table at ``target`` and return that table, with the same columns."""
    path = publish_table(df, target, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def cut_lineage(df: DataFrame, spark: SparkSession, purpose: str) -> tuple[DataFrame, str]:
    """Materialise ``df`` as a table in shared scratch space and read it back.

    Returns the re-read DataFrame and the folder, which the caller can remove with
    ``remove_scratch`` once nothing reads it any more; ``remove_run_folder`` removes what is left.
    """
    path = f"{run_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that this job created in the same run."""
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


def publish_partitions(df: DataFrame, target: str, column: str) -> list[str]:
    """Replace only the ``column=<value>`` partitions of the table at ``target`` that ``df`` holds.

    ``df`` is written, partitioned by ``column``, to a staging folder first; then each written
    partition is moved into the table, the partition it replaces being moved into a hidden
    ``_previous-<id>`` folder of the table (Spark's file sources skip names starting with ``_``).
    Untouched partitions are not rewritten. Returns the published partition folder names.
    """
    spark = df.sparkSession
    tag = uuid.uuid4().hex
    base = target.rstrip("/")
    staging = f"{base}/_staging-{tag}"
    df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(staging)
    fs, staging_path = _hadoop_fs(spark, staging)
    jvm = spark.sparkContext._jvm
    published = []
    for status in fs.listStatus(staging_path):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(f"{column}="):
            continue
        live = jvm.org.apache.hadoop.fs.Path(f"{base}/{name}")
        if fs.exists(live):
            aside = jvm.org.apache.hadoop.fs.Path(f"{base}/_previous-{tag}/{name}")
            fs.mkdirs(aside.getParent())
            if not fs.rename(live, aside):
                raise RuntimeError(f"could not move {base}/{name} aside")
        if not fs.rename(status.getPath(), live):
            raise RuntimeError(f"could not publish partition {name}")
        published.append(name)
    fs.delete(staging_path, True)
    return published
