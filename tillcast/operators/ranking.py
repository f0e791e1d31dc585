"""Numbering the rows of each group without gathering a group in one task.

Rows are range-partitioned and sorted by group and order, so a large group is spread
over many partitions in order. The counts of each partition and group, a small table,
tell where its rows start. The sorted rows are checkpointed once, so both uses see the
same partitioning, even after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import checkpoint_dir
from tillcast.operators.joins import bounded


def numbered(df: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with the place of each row in its group from 0 on, as ``name``. ``group``
    must not be null; rows that tie in ``order`` are numbered in any order."""
    checkpoint_dir(df.sparkSession)
    sorted_rows = (df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__row"))
                   .checkpoint())
    runs = sorted_rows.groupBy(group, "__part").agg(F.count("*").alias("n"), F.min("__row").alias("first"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(group, "__part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("__shift"))
    return (sorted_rows.join(bounded(starts), [group, "__part"])
            .select(*df.columns, (F.col("__row") + F.col("__shift")).cast("int").alias(name)))
