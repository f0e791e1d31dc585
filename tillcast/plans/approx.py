"""Cheap estimates for large sales tables: distinct products per store,
quantity percentiles per category and the most frequent products.

Each is a single aggregation with bounded per-group state (HyperLogLog++
registers, quantile summaries, or one counter per product), merged partially
on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.plans.prepare import cleaned, enriched_sales

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_skus_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct SKUs sold per store (HyperLogLog++, 1% standard error)."""
    return (cleaned(spark, source_dir, "pos").groupBy("StoreID")
            .agg(F.approx_count_distinct("SKU", rsd=DISTINCT_RSD).cast("bigint").alias("est_skus")))


def approx_quantity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line quantity per
    receipt category (rank error at most n / 10000)."""
    q = F.percentile_approx("Quantity", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (enriched_sales(spark, source_dir).groupBy("Category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("Category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_skus(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with most sales lines.

    Counts are combined inside every input task before one small shuffle of
    per-product counters, so the hot product costs one counter per task;
    only the top ``k`` reach the driver.
    """
    counts = (cleaned(spark, source_dir, "pos").groupBy("SKU")
              .agg(F.count(F.lit(1)).alias("est_lines")))
    return counts.orderBy(F.col("est_lines").desc(), F.col("SKU").asc()).limit(k)
