"""Session settings that suit large archives.

``recommended_settings`` returns Spark settings as a dict, to pass to ``SparkSession.builder``
(``.config(map=...)``) or ``spark-submit --conf``. They keep AQE on with skew-join splitting and
partition coalescing, size shuffle partitions by bytes rather than by count, pin the session time
zone, name a shared checkpoint folder and keep streaming state in RocksDB, whose state lives on
local disk instead of the executor heap.
"""

from __future__ import annotations

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_settings(total_cores: int, checkpoint_dir: str, shuffle_partition_bytes: str = "256m",
                         ui: bool = True) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores.

    The initial shuffle partition count is generous (three per core) and AQE coalesces it down
    to ``shuffle_partition_bytes`` per partition, so both the busiest chat and a small report
    get sensible task sizes; skewed partitions (one hot chat or key) are split at run time.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_partition_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.ui.enabled": "true" if ui else "false",
    }
