"""Continuous ingest of till lines with exactly-once deduplication.

Each micro-batch drops lines missing a required value, keeps one line per
sale key inside the batch (the smallest LoadedAt, ties by Category with
nulls last, chosen by a map-side-combined minimum), and appends only lines
that come before what the sink table holds for their key. Reading the table
takes the first line of each key. The sink is the dedup state: a batch that
is replayed after a failure finds its lines already present and appends
nothing, so any batch sizes and any stop and restart points give the same
table. Progress is kept in the query's checkpoint.

The sale date text is part of the key, so a batch is checked only against
sink rows with the same dates (a short list: the days a batch's lines were
sold on). Appended files are sorted by date, so Parquet statistics let the
lookup skip row groups of other days and its cost follows the batch, not
the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.config import output_path
from tillcast.operators.cleaning import keep_first, require
from tillcast.sources.tables import read_parquet_if_present
from tillcast.specs import POS
from tillcast.streaming.sources import landing_pattern, read_stream


def _sink_keys(spark: SparkSession, sink_path: str) -> DataFrame | None:
    sink = read_parquet_if_present(spark, sink_path)
    return sink.select(*POS.key, "LoadedAt", "Category") if sink is not None else None


def on_same_dates(known: DataFrame, fresh: DataFrame, most: int = 1000) -> DataFrame:
    """``known`` cut to the date texts of ``fresh``, so that the scan can skip other
    days. Beyond ``most`` texts the filter would not help and is left out."""
    dates = [r["Date"] for r in fresh.select("Date").distinct().limit(most + 1).collect()]
    return known.where(F.col("Date").isin(dates)) if len(dates) <= most else known


def read_ingested(spark: SparkSession, sink_path: str) -> DataFrame:
    """The ingested sales: the first line of each key."""
    return keep_first(spark.read.parquet(sink_path), POS.key, ("LoadedAt", "Category"))


def first_arrivals(batch: DataFrame) -> DataFrame:
    """One row per sale key of a batch: the earliest LoadedAt, then Category."""
    return keep_first(require(batch, POS.required), POS.key, ("LoadedAt", "Category"))


def start_pos_ingest(lines: DataFrame, sink_path: str, checkpoint_path: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest of the till-line stream ``lines`` into ``sink_path``."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = first_arrivals(batch)
        known = _sink_keys(spark, sink_path)
        if known is not None:
            f, k = fresh.alias("f"), on_same_dates(known, fresh).alias("k")
            same_key = [F.col(f"f.{c}") == F.col(f"k.{c}") for c in POS.key]
            not_after = (F.col("k.LoadedAt") < F.col("f.LoadedAt")) | (
                (F.col("k.LoadedAt") == F.col("f.LoadedAt"))
                & (F.col("f.Category").isNull() | (F.col("k.Category") <= F.col("f.Category"))))
            fresh = f.join(k, [*same_key, not_after], "left_anti")
        fresh.sortWithinPartitions("Date").write.mode("append").parquet(sink_path)

    writer = lines.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def pos_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the ingest stream over the landed till lines until caught up, then
    once more from its checkpoint (a restart that finds nothing new), and
    return the sink table."""
    base = output_path(spark, source_dir, "stream/pos_ingest")
    for _ in range(2):
        query = start_pos_ingest(read_stream(spark, landing_pattern(source_dir, "pos"), "pos"),
                                 f"{base}/table", f"{base}/checkpoint")
        query.awaitTermination()
    return read_ingested(spark, f"{base}/table").select(*POS.columns)


POS_STREAM_INGEST_SQL = """
SELECT StoreID, SKU, Category, Quantity, Date, Time, LoadedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY StoreID, SKU, Quantity, Date, Time
                               ORDER BY LoadedAt ASC, Category ASC NULLS LAST) AS rn
  FROM pos
  WHERE StoreID IS NOT NULL AND SKU IS NOT NULL AND Quantity IS NOT NULL AND Date IS NOT NULL
    AND Time IS NOT NULL)
WHERE rn = 1
"""
