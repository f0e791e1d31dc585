"""Hourly units per store from the till stream, counting lines that land
within a lateness limit of their sale.

A line's event time is its sale date at its clock; it is late when it lands
more than ``max_lateness`` after that. Lateness is judged per line from its
own timestamps, so the answer equals a batch computation over the same lines
whatever the arrival order. Each micro-batch is reduced to per-store hourly
partial sums (late lines counted apart) and written under its batch id with
a partition overwrite, so a replayed batch replaces its own partials and
never doubles them. The result sums the partials.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.config import output_path
from tillcast.functions.calendar import add_calendar, event_time
from tillcast.operators.cleaning import require
from tillcast.specs import POS
from tillcast.streaming.sources import landing_pattern, read_stream

log = logging.getLogger(__name__)


def hourly_partials(lines: DataFrame, max_lateness_hours: float = 48.0) -> DataFrame:
    """(StoreID, window_start, late, lines, units) for dated lines."""
    dated = add_calendar(require(lines, POS.required)).where(
        F.col("dateInFormat").isNotNull() & F.col("T").isNotNull())
    ts = event_time(F.col("dateInFormat"), F.col("T"))
    limit = F.make_dt_interval(secs=F.lit(round(max_lateness_hours * 3600, 6)).cast("decimal(18,6)"))
    late = F.col("LoadedAt") > ts + limit
    return (dated.select("StoreID", "Quantity", F.window(ts, "1 hour").start.alias("window_start"),
                         late.alias("late"))
            .groupBy("StoreID", "window_start", "late")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").cast("bigint").alias("units")))


def start_windowed_units(lines: DataFrame, partials_path: str, checkpoint_path: str,
                         max_lateness_hours: float = 48.0, available_now: bool = True) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (hourly_partials(batch, max_lateness_hours).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(partials_path))

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_windowed_units(spark: SparkSession, partials_path: str) -> tuple[DataFrame, DataFrame]:
    """(hourly units of counted lines, number of late lines dropped)."""
    partials = spark.read.parquet(partials_path)
    counted = (partials.where(~F.col("late")).groupBy("StoreID", "window_start")
               .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("units").cast("bigint").alias("units")))
    late = partials.where(F.col("late")).agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("late_lines"))
    return counted, late


def windowed_units_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly units per store from the till stream, lines landing within 48
    hours of their sale. The late lines dropped are counted and logged."""
    base = output_path(spark, source_dir, "stream/windowed_units")
    query = start_windowed_units(read_stream(spark, landing_pattern(source_dir, "pos"), "pos"),
                                 f"{base}/partials", f"{base}/checkpoint")
    query.awaitTermination()
    counted, late = read_windowed_units(spark, f"{base}/partials")
    log.info("late lines dropped: %s", late.first()["late_lines"])
    return counted.select("StoreID", F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                          "lines", "units")


WINDOWED_UNITS_STREAM_SQL = r"""
WITH parsed AS (
  SELECT StoreID, Quantity, LoadedAt,
    CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
           THEN substr(Time, 12, 8)
         WHEN regexp_full_match(Time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN Time
         WHEN regexp_full_match(Time, '[0-9]{2}:[0-9]{2}') THEN Time || ':00' END AS raw_clock
  FROM pos
  WHERE StoreID IS NOT NULL AND SKU IS NOT NULL AND Quantity IS NOT NULL AND Date IS NOT NULL
    AND Time IS NOT NULL),
timed AS (
  SELECT StoreID, Quantity, LoadedAt,
         strptime(strftime(d, '%Y-%m-%d') || ' ' || raw_clock, '%Y-%m-%d %H:%M:%S') AS ev
  FROM parsed
  WHERE d IS NOT NULL AND CAST(substr(raw_clock, 1, 2) AS INTEGER) < 24
    AND CAST(substr(raw_clock, 4, 2) AS INTEGER) < 60 AND CAST(substr(raw_clock, 7, 2) AS INTEGER) < 60)
SELECT StoreID, date_trunc('hour', ev) AS window_start, count(*) AS lines,
       CAST(sum(Quantity) AS BIGINT) AS units
FROM timed WHERE LoadedAt <= ev + INTERVAL 48 HOURS
GROUP BY StoreID, date_trunc('hour', ev)
"""
