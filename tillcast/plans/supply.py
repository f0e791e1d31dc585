"""Supply-chain reports over cleaned and enriched supply records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.cleaning import require
from tillcast.operators.joins import bounded
from tillcast.operators.quantiles import group_median
from tillcast.plans.prepare import cleaned, enriched_supply, raw, with_prepared
from tillcast.specs import SUPPLY_CHAIN


def supplier_supply_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier: records, products, stores, total cost, volume and units sold."""
    return (cleaned(spark, source_dir, "supply_chain").groupBy("SupplierID")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("SKU").alias("skus"),
                 F.count_distinct("StoreID").alias("stores"), F.sum("Costs").alias("total_costs"),
                 F.sum("ProductionVolumes").cast("bigint").alias("volume"),
                 F.sum("NumberOfProductsSold").cast("bigint").alias("sold")))


def sell_through_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of produced units that sold, per supply category."""
    rows = require(enriched_supply(spark, source_dir), ["ProductionVolumes", "NumberOfProductsSold"])
    agg = rows.groupBy("Category").agg(
        F.count(F.lit(1)).alias("records"), F.sum("ProductionVolumes").cast("bigint").alias("volume"),
        F.sum("NumberOfProductsSold").cast("bigint").alias("sold"))
    return agg.withColumn("sell_through", F.when(F.col("volume") != 0, F.col("sold") / F.col("volume")))


def cost_per_unit_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supply cost per produced unit in each region."""
    rows = require(enriched_supply(spark, source_dir), ["Costs", "ProductionVolumes"])
    agg = rows.groupBy("Region").agg(
        F.count(F.lit(1)).alias("records"), F.sum("Costs").alias("total_costs"),
        F.sum("ProductionVolumes").cast("bigint").alias("volume"))
    return agg.withColumn("cost_per_unit",
                          F.when(F.col("volume") != 0, F.col("total_costs") / F.col("volume")))


def supply_outliers(spark: SparkSession, source_dir: str, factor: float = 20.0) -> DataFrame:
    """Records whose cost per produced unit exceeds ``factor`` times their
    category's median unit cost."""
    rows = (require(cleaned(spark, source_dir, "supply_chain"), ["Category", "Costs"])
            .where(F.col("ProductionVolumes") > 0)
            .withColumn("unit_cost", F.col("Costs") / F.col("ProductionVolumes")))
    medians = group_median(rows, "Category", "unit_cost").withColumnRenamed("median", "category_median")
    return (rows.join(bounded(medians), "Category")
            .where(F.col("unit_cost") > factor * F.col("category_median"))
            .select("SKU", "StoreID", "SupplierID", "LocationID", "Category", "unit_cost",
                    "category_median"))


def units_sold_linear_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of units sold on production volume, in closed form
    from one pass of sums (repeated rows all count)."""
    rows = require(require(raw(spark, source_dir, "supply_chain"), SUPPLY_CHAIN.required),
                   ["ProductionVolumes", "NumberOfProductsSold"])
    x = F.col("ProductionVolumes").cast("double")
    y = F.col("NumberOfProductsSold").cast("double")
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
                     F.regr_intercept(y, x).alias("intercept"), F.corr(y, x).alias("r"),
                     F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    constant = (F.col("vx") == 0) | (F.col("vy") == 0) | F.col("vx").isNull()
    return stats.select("n", "slope", "intercept",
                        F.when(~constant, F.col("r") * F.col("r")).alias("r2"))


SUPPLIER_SUPPLY_SUMMARY_SQL = with_prepared("""
SELECT SupplierID, count(*) AS records, count(DISTINCT SKU) AS skus, count(DISTINCT StoreID) AS stores,
       sum(Costs) AS total_costs, CAST(sum(ProductionVolumes) AS BIGINT) AS volume,
       CAST(sum(NumberOfProductsSold) AS BIGINT) AS sold
FROM clean_supply_chain GROUP BY SupplierID
""")

SELL_THROUGH_BY_CATEGORY_SQL = with_prepared("""
SELECT Category, count(*) AS records, CAST(sum(ProductionVolumes) AS BIGINT) AS volume,
       CAST(sum(NumberOfProductsSold) AS BIGINT) AS sold,
       CASE WHEN sum(ProductionVolumes) <> 0 THEN sum(NumberOfProductsSold) / sum(ProductionVolumes) END
         AS sell_through
FROM enriched_supply WHERE ProductionVolumes IS NOT NULL AND NumberOfProductsSold IS NOT NULL
GROUP BY Category
""")

COST_PER_UNIT_BY_REGION_SQL = with_prepared("""
SELECT Region, count(*) AS records, sum(Costs) AS total_costs,
       CAST(sum(ProductionVolumes) AS BIGINT) AS volume,
       CASE WHEN sum(ProductionVolumes) <> 0 THEN sum(Costs) / sum(ProductionVolumes) END AS cost_per_unit
FROM enriched_supply WHERE Costs IS NOT NULL AND NOT isnan(Costs) AND ProductionVolumes IS NOT NULL
GROUP BY Region
""")

SUPPLY_OUTLIERS_SQL = with_prepared("""
SELECT SKU, StoreID, SupplierID, LocationID, Category, unit_cost, category_median FROM (
  SELECT *, median(unit_cost) OVER (PARTITION BY Category) AS category_median FROM (
    SELECT *, Costs / ProductionVolumes AS unit_cost FROM clean_supply_chain
    WHERE Category IS NOT NULL AND Costs IS NOT NULL AND NOT isnan(Costs) AND ProductionVolumes > 0))
WHERE unit_cost > 20 * category_median
""")

UNITS_SOLD_LINEAR_FIT_SQL = with_prepared("""
SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN power(corr(y, x), 2) END AS r2
FROM (SELECT CAST(ProductionVolumes AS DOUBLE) AS x, CAST(NumberOfProductsSold AS DOUBLE) AS y
      FROM supply_chain
      WHERE SKU IS NOT NULL AND StoreID IS NOT NULL AND SupplierID IS NOT NULL AND LocationID IS NOT NULL
        AND ProductionVolumes IS NOT NULL AND NumberOfProductsSold IS NOT NULL)
""")
