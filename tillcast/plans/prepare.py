"""Shared preparation: cleaned inputs, dated sales and enriched tables.

Every job starts from the raw input folder and builds its plan lazily, so
Catalyst prunes columns and pushes the required-value filters into the scans
of whatever the job actually reads.

The SQL constants state the same preparation for DuckDB over tables
registered under their input names; reports append their own final SELECT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.calendar import add_calendar
from tillcast.operators.cleaning import clean
from tillcast.operators.enrich import enrich_sales, enrich_supply
from tillcast.operators.joins import fits_broadcast
from tillcast.sources.tables import read_input
from tillcast.specs import ALL_TABLES


def input_format(spark: SparkSession) -> str:
    """Format of the input files, from ``spark.tillcast.inputFormat``
    (``parquet`` by default; ``csv`` reads text by header with the declared
    types applied by name)."""
    return spark.conf.get("spark.tillcast.inputFormat", None) or "parquet"


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_input(spark, source_dir, name, input_format(spark))


def cleaned(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return clean(raw(spark, source_dir, name), ALL_TABLES[name])


def dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A cleaned dimension, marked for broadcast when the raw table's row
    count is within ``spark.tillcast.broadcastMaxRows``. Cleaning only
    removes rows, so the raw count (read from Parquet footers, no data scan)
    bounds the cleaned size; a larger dimension is joined by shuffle."""
    source = raw(spark, source_dir, name)
    dim = clean(source, ALL_TABLES[name])
    return F.broadcast(dim) if fits_broadcast(source) else dim


def dated_sales(spark: SparkSession, source_dir: str, table: str = "pos") -> DataFrame:
    """Cleaned till lines with the ten calendar columns."""
    return add_calendar(cleaned(spark, source_dir, table))


def enriched_sales(spark: SparkSession, source_dir: str, table: str = "pos") -> DataFrame:
    return enrich_sales(dated_sales(spark, source_dir, table), dimension(spark, source_dir, "store"),
                        dimension(spark, source_dir, "locations"), dims_sized=True)


def enriched_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich_supply(cleaned(spark, source_dir, "supply_chain"),
                         dimension(spark, source_dir, "locations"),
                         dimension(spark, source_dir, "product"), dims_sized=True)


# Cleaned inputs, dated sales and the two enriched tables, as DuckDB CTEs.
PREPARED_SQL = r"""
clean_pos AS (
  SELECT StoreID, SKU, Category, Quantity, Date, Time, LoadedAt FROM (
    SELECT *, row_number() OVER (PARTITION BY StoreID, SKU, Quantity, Date, Time
                                 ORDER BY Category ASC NULLS LAST, LoadedAt ASC NULLS LAST) AS rn
    FROM pos
    WHERE StoreID IS NOT NULL AND SKU IS NOT NULL AND Quantity IS NOT NULL
      AND Date IS NOT NULL AND Time IS NOT NULL)
  WHERE rn = 1),
clean_inventory AS (
  SELECT DISTINCT SKU, ProductName, StoreID, SupplierID FROM inventory
  WHERE SKU IS NOT NULL AND StoreID IS NOT NULL AND SupplierID IS NOT NULL),
clean_supply_chain AS (
  SELECT SKU, StoreID, SupplierID, LocationID, Category, Costs, ProductionVolumes,
         NumberOfProductsSold FROM (
    SELECT *, row_number() OVER (PARTITION BY SKU, StoreID, SupplierID, LocationID
                                 ORDER BY Category ASC NULLS LAST, Costs ASC NULLS LAST,
                                          ProductionVolumes ASC NULLS LAST,
                                          NumberOfProductsSold ASC NULLS LAST) AS rn
    FROM supply_chain
    WHERE SKU IS NOT NULL AND StoreID IS NOT NULL AND SupplierID IS NOT NULL
      AND LocationID IS NOT NULL)
  WHERE rn = 1),
clean_product AS (
  SELECT DISTINCT SKU, ProductName, Category FROM product
  WHERE SKU IS NOT NULL AND ProductName IS NOT NULL AND Category IS NOT NULL),
clean_store AS (
  SELECT DISTINCT StoreID, LocationID, Address FROM store
  WHERE StoreID IS NOT NULL AND LocationID IS NOT NULL AND Address IS NOT NULL),
clean_locations AS (
  SELECT min(LocationID) AS LocationID, Location, Region, State, Zip, Country FROM locations
  WHERE Location IS NOT NULL AND Region IS NOT NULL AND State IS NOT NULL
    AND Zip IS NOT NULL AND Country IS NOT NULL
  GROUP BY Location, Region, State, Zip, Country),
parsed_pos AS (
  SELECT *,
    CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
           THEN substr(Time, 12, 8)
         WHEN regexp_full_match(Time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN Time
         WHEN regexp_full_match(Time, '[0-9]{2}:[0-9]{2}') THEN Time || ':00' END AS raw_clock
  FROM clean_pos),
clocked_pos AS (
  SELECT * EXCLUDE (raw_clock),
    CASE WHEN CAST(substr(raw_clock, 1, 2) AS INTEGER) < 24
          AND CAST(substr(raw_clock, 4, 2) AS INTEGER) < 60
          AND CAST(substr(raw_clock, 7, 2) AS INTEGER) < 60 THEN raw_clock END AS clock
  FROM parsed_pos),
calendar_pos AS (
  SELECT * EXCLUDE (d, clock),
    strftime(d, '%Y-%m-%d') AS dateInFormat,
    CAST(day(d) AS INTEGER) AS Day,
    strftime(d, '%Y') AS Year,
    strftime(d, '%m') AS Month,
    CASE WHEN d IS NOT NULL THEN 'Q' || CAST(quarter(d) AS VARCHAR) END AS Qtr,
    (['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sept','Oct','Nov','Dec'])[month(d)] AS Mon,
    clock AS T,
    CAST(substr(clock, 1, 2) AS INTEGER) AS H,
    CASE WHEN CAST(substr(clock, 1, 2) AS INTEGER) BETWEEN 6 AND 10 THEN 'Morning'
         WHEN CAST(substr(clock, 1, 2) AS INTEGER) BETWEEN 11 AND 13 THEN 'Mid Day'
         WHEN CAST(substr(clock, 1, 2) AS INTEGER) BETWEEN 14 AND 18 THEN 'Afternoon'
         WHEN CAST(substr(clock, 1, 2) AS INTEGER) BETWEEN 19 AND 22 THEN 'Evening'
         WHEN clock IS NOT NULL THEN 'Night' END AS HourOfDay,
    strftime(d, '%a') AS DayOfWeek
  FROM clocked_pos),
enriched_pos AS (
  SELECT l.LocationID, c.StoreID, c.SKU, c.Category, c.Quantity, c.Date, c.Time, c.LoadedAt,
         c.dateInFormat, c.Day, c.Year, c.Month, c.Qtr, c.Mon, c.T, c.H, c.HourOfDay, c.DayOfWeek,
         s.Address, l.Location, l.Region, l.State, l.Zip, l.Country
  FROM calendar_pos c JOIN clean_store s ON c.StoreID = s.StoreID
  JOIN clean_locations l ON s.LocationID = l.LocationID),
enriched_supply AS (
  SELECT sc.SKU, sc.LocationID, sc.StoreID, sc.SupplierID, sc.Category, sc.Costs,
         sc.ProductionVolumes, sc.NumberOfProductsSold, l.Location, l.Region, l.State, l.Zip,
         l.Country, p.ProductName
  FROM clean_supply_chain sc JOIN clean_locations l ON sc.LocationID = l.LocationID
  JOIN clean_product p ON sc.SKU = p.SKU)
"""


def with_prepared(select_sql: str, more_ctes: str = "") -> str:
    """A full DuckDB query: the prepared CTEs, optional extra CTEs, then ``select_sql``."""
    extra = f",\n{more_ctes.strip().rstrip(',')}" if more_ctes.strip() else ""
    return f"WITH {PREPARED_SQL.strip()}{extra}\n{select_sql.strip()}"
