"""Sales that the ordinary cleaning loses to how a till writes them, recovered.

Cleaning keeps only lines with an ISO date, and enrichment only those whose store and
place are known under their first id. This job also reads month-first dates and dates
inside the time, strips padded product codes, and keeps sales of unknown places. What
still has no date or clock is set aside as it came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import output_path
from tillcast.functions.calendar import clock_text, sale_date
from tillcast.operators.joins import bounded
from tillcast.plans.prepare import raw
from tillcast.sources.copies import Copies

SALE = ("StoreID", "SKU", "Quantity", "sale_date", "T")


def any_sale_date(date_text: Column, time_text: Column) -> Column:
    """The date of ``yyyy-MM-dd`` or ``M/d/yyyy`` text, else the date that starts the time."""
    month_first = F.when(date_text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(date_text, "M/d/yyyy"))
    return F.coalesce(sale_date(date_text), month_first, sale_date(F.substring(time_text, 1, 10)))


def repairable() -> Column:
    """Whether a till line has a store, product and quantity, and its date and clock can be read."""
    return (F.col("StoreID").isNotNull() & F.col("SKU").isNotNull() & F.col("Quantity").isNotNull()
            & any_sale_date(F.col("Date"), F.col("Time")).isNotNull() & clock_text(F.col("Time")).isNotNull())


def first_places_by_id(locations: DataFrame) -> DataFrame:
    """One row per LocationID, second ids included: the first by Location, then Region, nulls last."""
    order = F.struct(F.col("Location").isNull().alias("a"), "Location", F.col("Region").isNull().alias("b"), "Region")
    return (locations.where(F.col("LocationID").isNotNull()).groupBy("LocationID").agg(F.min(order).alias("p"))
            .select("LocationID", "p.Location", "p.Region"))


def repaired(pos: DataFrame, store: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per sale among the repairable lines of ``pos``, with the number of its lines.

    Stores and places are reduced to one row per id before they are joined, so they
    neither lose nor double a sale.
    """
    lines = pos.where(repairable()).select(
        "StoreID", F.trim("SKU").alias("SKU"), "Category", "Quantity",
        any_sale_date(F.col("Date"), F.col("Time")).alias("sale_date"), clock_text(F.col("Time")).alias("T"))
    sales = lines.groupBy(*SALE).agg(F.min("Category").alias("Category"), F.count("*").alias("lines"))
    homes = store.where(F.col("StoreID").isNotNull()).groupBy("StoreID").agg(F.min("LocationID").alias("LocationID"))
    places = homes.join(first_places_by_id(locations), "LocationID", "left")
    return sales.join(bounded(places), "StoreID", "left").select(
        "StoreID", "SKU", "Category", "Quantity", "sale_date", "T", "lines", "LocationID", "Location", "Region")


def repair_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the repaired sales, and all lines that cannot be repaired in a table of
    their own; both replace those of the last run."""
    pos = raw(spark, source_dir, "pos")
    Copies(spark, output_path(spark, source_dir, "tables/unrepaired_lines")).replace_table(pos.where(~repairable()))
    return Copies(spark, output_path(spark, source_dir, "tables/repaired_sales")).replace_table(
        repaired(pos, raw(spark, source_dir, "store"), raw(spark, source_dir, "locations")))


REPAIR_SALES_SQL = r"""
WITH dated AS (
  SELECT StoreID, trim(SKU, ' ') AS SKU, Category, Quantity,
    coalesce(
      CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} .*')
           THEN CAST(try_strptime(substr(Time, 1, 10), '%Y-%m-%d') AS DATE) END) AS sale_date,
    CASE WHEN regexp_full_match(Time, '([0-9]{4}-[0-9]{2}-[0-9]{2} )?[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN right(Time, 8)
         WHEN regexp_full_match(Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+') THEN substr(Time, 12, 8)
         WHEN regexp_full_match(Time, '[0-9]{2}:[0-9]{2}') THEN Time || ':00' END AS clock
  FROM pos WHERE StoreID IS NOT NULL AND SKU IS NOT NULL AND Quantity IS NOT NULL),
sales AS (
  SELECT StoreID, SKU, min(Category) AS Category, Quantity, sale_date, clock AS T, count(*) AS lines
  FROM dated WHERE sale_date IS NOT NULL AND try_strptime(clock, '%H:%M:%S') IS NOT NULL
  GROUP BY StoreID, SKU, Quantity, sale_date, clock),
homes AS (SELECT StoreID, min(LocationID) AS LocationID FROM store GROUP BY StoreID),
places AS (
  SELECT LocationID, Location, Region FROM locations
  QUALIFY row_number() OVER (PARTITION BY LocationID ORDER BY Location NULLS LAST, Region NULLS LAST) = 1)
SELECT StoreID, SKU, Category, Quantity, sale_date, T, lines, LocationID, Location, Region
FROM sales LEFT JOIN homes USING (StoreID) LEFT JOIN places USING (LocationID)
"""
