"""Data-quality reports: dangling references, conflicting dimension rows and
receipt categories that disagree with the catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.cleaning import require
from tillcast.plans.prepare import cleaned, raw, with_prepared
from tillcast.specs import LOCATIONS

# (check name, fact table, dimension table, key column), in report order.
ORPHAN_CHECKS = (
    ("pos_store", "pos", "store", "StoreID"),
    ("inventory_store", "inventory", "store", "StoreID"),
    ("inventory_product", "inventory", "product", "SKU"),
    ("store_location", "store", "locations", "LocationID"),
    ("supply_location", "supply_chain", "locations", "LocationID"),
    ("supply_product", "supply_chain", "product", "SKU"),
)


def orphan_fact_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows whose store, place or product key has no match.

    Facts are first reduced to (key, rows) with partial aggregation, so only
    distinct keys reach the anti-join.
    """
    parts = []
    for name, fact, dim, key in ORPHAN_CHECKS:
        per_key = cleaned(spark, source_dir, fact).groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        keys = cleaned(spark, source_dir, dim).select(key).where(F.col(key).isNotNull()).distinct()
        unmatched = per_key.join(keys, key, "left_anti")
        parts.append(unmatched.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rows"),
                                   F.count(F.lit(1)).alias("keys"))
                     .select(F.lit(name).alias("check_name"), "rows", "keys"))
    return reduce(DataFrame.unionByName, parts)


def conflicting_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores with several cleaned rows, SKUs with several cleaned rows, and
    places listed under several ids."""
    store = (cleaned(spark, source_dir, "store").groupBy("StoreID").agg(F.count(F.lit(1)).alias("variants"))
             .where(F.col("variants") > 1)
             .select(F.lit("store").alias("dimension"), F.col("StoreID").cast("string").alias("key_value"),
                     "variants"))
    product = (cleaned(spark, source_dir, "product").groupBy("SKU").agg(F.count(F.lit(1)).alias("variants"))
               .where(F.col("variants") > 1)
               .select(F.lit("product").alias("dimension"), F.col("SKU").alias("key_value"), "variants"))
    place_cols = list(LOCATIONS.key)
    places = (require(raw(spark, source_dir, "locations"), place_cols).groupBy(*place_cols)
              .agg(F.count_distinct("LocationID").alias("variants")).where(F.col("variants") > 1)
              .select(F.lit("location").alias("dimension"),
                      F.concat_ws("|", *place_cols).alias("key_value"), "variants"))
    return store.unionByName(product).unionByName(places)


def category_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt category against catalogue category, for pairs that differ.

    Sales are reduced to (SKU, receipt category) first, so the join sees one
    row per pair however hot a SKU is.
    """
    sales = (cleaned(spark, source_dir, "pos").groupBy("SKU", "Category")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("units"))
             .withColumnRenamed("Category", "pos_category"))
    catalogue = (cleaned(spark, source_dir, "product").select("SKU", F.col("Category").alias("product_category"))
                 .distinct())
    paired = sales.join(catalogue, "SKU").where(~F.col("pos_category").eqNullSafe(F.col("product_category")))
    return paired.groupBy("pos_category", "product_category").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("units").cast("bigint").alias("units"))


ORPHAN_FACT_REPORT_SQL = with_prepared("""
SELECT 'pos_store' AS check_name, count(*) AS rows, count(DISTINCT StoreID) AS keys FROM clean_pos
  WHERE StoreID NOT IN (SELECT StoreID FROM clean_store)
UNION ALL SELECT 'inventory_store', count(*), count(DISTINCT StoreID) FROM clean_inventory
  WHERE StoreID NOT IN (SELECT StoreID FROM clean_store)
UNION ALL SELECT 'inventory_product', count(*), count(DISTINCT SKU) FROM clean_inventory
  WHERE SKU NOT IN (SELECT SKU FROM clean_product)
UNION ALL SELECT 'store_location', count(*), count(DISTINCT LocationID) FROM clean_store
  WHERE LocationID NOT IN (SELECT LocationID FROM clean_locations WHERE LocationID IS NOT NULL)
UNION ALL SELECT 'supply_location', count(*), count(DISTINCT LocationID) FROM clean_supply_chain
  WHERE LocationID NOT IN (SELECT LocationID FROM clean_locations WHERE LocationID IS NOT NULL)
UNION ALL SELECT 'supply_product', count(*), count(DISTINCT SKU) FROM clean_supply_chain
  WHERE SKU NOT IN (SELECT SKU FROM clean_product)
""")

CONFLICTING_DIMENSION_KEYS_SQL = with_prepared("""
SELECT 'store' AS dimension, CAST(StoreID AS VARCHAR) AS key_value, count(*) AS variants
FROM clean_store GROUP BY StoreID HAVING count(*) > 1
UNION ALL
SELECT 'product', SKU, count(*) FROM clean_product GROUP BY SKU HAVING count(*) > 1
UNION ALL
SELECT 'location', concat_ws('|', Location, Region, State, Zip, Country), count(DISTINCT LocationID)
FROM locations
WHERE Location IS NOT NULL AND Region IS NOT NULL AND State IS NOT NULL AND Zip IS NOT NULL
  AND Country IS NOT NULL
GROUP BY Location, Region, State, Zip, Country HAVING count(DISTINCT LocationID) > 1
""")

CATEGORY_MISMATCH_SQL = with_prepared("""
SELECT p.Category AS pos_category, c.Category AS product_category, count(*) AS lines,
       CAST(sum(p.Quantity) AS BIGINT) AS units
FROM clean_pos p JOIN (SELECT DISTINCT SKU, Category FROM clean_product) c ON p.SKU = c.SKU
WHERE p.Category IS DISTINCT FROM c.Category
GROUP BY p.Category, c.Category
""")
