"""A SparkSession with the settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillcast",
                  shuffle_partitions: int | None = None, max_partition_bytes: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (about 128-256 MB of shuffle data per partition); AQE coalesces small
    ones at run time. ``max_partition_bytes`` sets the input split size
    (``spark.sql.files.maxPartitionBytes``, 128 MB by default): lower it when
    wide rows or heavy per-row parsing make scan tasks slow.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if max_partition_bytes:
        conf["spark.sql.files.maxPartitionBytes"] = str(max_partition_bytes)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
