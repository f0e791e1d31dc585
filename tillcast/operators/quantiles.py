"""Exact per-group median without gathering a group in one task.

Values are range-partitioned on (group, value) and sorted inside each
partition, so a hot group is spread over many partitions in value order.
Counting rows per (partition, group) gives a small table of offsets from
which every row's rank inside its group follows; only the one or two middle
ranks per group are kept. The sorted values are checkpointed once, so both
uses see the same partitioning, even after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import checkpoint_dir
from tillcast.operators.joins import bounded


def group_median(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """(group, median) for non-null values; an even count averages the two
    middle values. ``group`` may be null (its own group)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(
        F.col("v").isNotNull())
    ranged = (vals.repartitionByRange(parts, "g", "v").sortWithinPartitions("g", "v")
              .select("g", "v", F.spark_partition_id().alias("pid"),
                      F.monotonically_increasing_id().alias("rid"))
              .checkpoint(eager=True))
    runs = ranged.groupBy("pid", "g").agg(F.count(F.lit(1)).alias("c"), F.min("rid").alias("rid0"))
    before = Window.partitionBy("g").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "pid", "g", "rid0",
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("start"),
        F.sum("c").over(Window.partitionBy("g")).alias("n"))
    o = bounded(offsets).alias("o")
    ranked = ranged.alias("r").join(
        o, (F.col("r.pid") == F.col("o.pid")) & F.col("r.g").eqNullSafe(F.col("o.g"))
    ).select("r.g", "r.v", "r.rid", "o.rid0", "o.start", "o.n")
    rank = F.col("start") + (F.col("rid") - F.col("rid0")) + 1
    middle = (rank == F.floor((F.col("n") + 1) / 2)) | (rank == F.floor(F.col("n") / 2) + 1)
    return (ranked.where(middle).groupBy("g").agg(F.avg("v").alias("median"))
            .withColumnRenamed("g", group))
