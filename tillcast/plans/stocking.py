"""Stocking reports: what stores stock against what they sell.

Both sides are reduced to distinct (StoreID, SKU) pairs with partial
aggregation before any join, so the hot SKU never meets its sales in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.plans.prepare import cleaned, with_prepared


def stocked_unsold_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products a store stocks but never sold, with their supplier count."""
    stocked = (cleaned(spark, source_dir, "inventory").groupBy("StoreID", "SKU")
               .agg(F.count_distinct("SupplierID").alias("suppliers")))
    sold = cleaned(spark, source_dir, "pos").select("StoreID", "SKU").distinct()
    return stocked.join(sold, ["StoreID", "SKU"], "left_anti")


def sold_unstocked_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products a store sold without a stocking record, with lines and units."""
    sold = (cleaned(spark, source_dir, "pos").groupBy("StoreID", "SKU")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").cast("bigint").alias("units")))
    stocked = cleaned(spark, source_dir, "inventory").select("StoreID", "SKU").distinct()
    return sold.join(stocked, ["StoreID", "SKU"], "left_anti")


def multi_supplier_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products stocked from two or more suppliers."""
    return (cleaned(spark, source_dir, "inventory").groupBy("SKU")
            .agg(F.count_distinct("SupplierID").alias("suppliers"),
                 F.count_distinct("StoreID").alias("stores"),
                 F.count_distinct("ProductName").alias("names"))
            .where(F.col("suppliers") >= 2))


def store_assortment_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store: products stocked, sold, and both."""
    inv = cleaned(spark, source_dir, "inventory").select(
        "StoreID", "SKU", F.lit(True).alias("inv"), F.lit(False).alias("pos"))
    pos = cleaned(spark, source_dir, "pos").select(
        "StoreID", "SKU", F.lit(False).alias("inv"), F.lit(True).alias("pos"))
    pairs = (inv.unionByName(pos).where(F.col("StoreID").isNotNull() & F.col("SKU").isNotNull())
             .groupBy("StoreID", "SKU").agg(F.max("inv").alias("inv"), F.max("pos").alias("pos")))
    return pairs.groupBy("StoreID").agg(
        F.count_if("inv").alias("stocked"), F.count_if("pos").alias("sold"),
        F.count_if(F.col("inv") & F.col("pos")).alias("both"))


STOCKED_UNSOLD_SKUS_SQL = with_prepared("""
SELECT StoreID, SKU, count(DISTINCT SupplierID) AS suppliers FROM clean_inventory i
WHERE NOT EXISTS (SELECT 1 FROM clean_pos p WHERE p.StoreID = i.StoreID AND p.SKU = i.SKU)
GROUP BY StoreID, SKU
""")

SOLD_UNSTOCKED_SKUS_SQL = with_prepared("""
SELECT StoreID, SKU, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units FROM clean_pos p
WHERE NOT EXISTS (SELECT 1 FROM clean_inventory i WHERE p.StoreID = i.StoreID AND p.SKU = i.SKU)
GROUP BY StoreID, SKU
""")

MULTI_SUPPLIER_SKUS_SQL = with_prepared("""
SELECT SKU, count(DISTINCT SupplierID) AS suppliers, count(DISTINCT StoreID) AS stores,
       count(DISTINCT ProductName) AS names
FROM clean_inventory GROUP BY SKU HAVING count(DISTINCT SupplierID) >= 2
""")

STORE_ASSORTMENT_SIZE_SQL = with_prepared("""
SELECT StoreID, count(*) FILTER (WHERE inv) AS stocked, count(*) FILTER (WHERE pos) AS sold,
       count(*) FILTER (WHERE inv AND pos) AS both
FROM (SELECT StoreID, SKU, bool_or(inv) AS inv, bool_or(pos) AS pos FROM (
        SELECT StoreID, SKU, true AS inv, false AS pos FROM clean_inventory
        UNION ALL SELECT StoreID, SKU, false, true FROM clean_pos)
      GROUP BY StoreID, SKU)
GROUP BY StoreID
""")
