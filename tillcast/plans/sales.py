"""Dated and enriched sales, and the sales reports built on them.

Reports aggregate with partial (map-side) aggregation before any shuffle, so
a hot product or store is reduced inside each input task. Ranking and
year-over-year steps run only on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.config import output_path
from tillcast.functions.calendar import event_time
from tillcast.operators.enrich import enrich_requests
from tillcast.plans.prepare import cleaned, dated_sales, enriched_sales, enriched_supply, raw, with_prepared
from tillcast.sources.sinks import write_parquet


def _units() -> F.Column:
    return F.sum("Quantity").cast("bigint").alias("units")


def _lines() -> F.Column:
    return F.count(F.lit(1)).alias("lines")


def normalize_pos_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales with calendar and time-of-day fields, published as the
    calendar table."""
    return write_parquet(dated_sales(spark, source_dir),
                         output_path(spark, source_dir, "calendar/pos"))


def enrich_pos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated sales with store address and geography: the enriched sales table."""
    return write_parquet(enriched_sales(spark, source_dir),
                         output_path(spark, source_dir, "enriched/pos"))


def enrich_supply_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned supply records with geography and product name."""
    return write_parquet(enriched_supply(spark, source_dir),
                         output_path(spark, source_dir, "enriched/supply_chain"))


def enrich_forecast_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each forecast request once, with its calendar fields and its store's place."""
    out = enrich_requests(raw(spark, source_dir, "forecast_requests"),
                          cleaned(spark, source_dir, "store"), cleaned(spark, source_dir, "locations"))
    return out.drop("Date", "Time")


def preview_enriched_sales(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """A quick look at up to ``n`` enriched sales rows, in no set order."""
    return enriched_sales(spark, source_dir).limit(n)


def units_by_region_period_daypart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and units per Region, Year, Qtr and HourOfDay."""
    return (enriched_sales(spark, source_dir)
            .groupBy("Region", "Year", "Qtr", "HourOfDay").agg(_lines(), _units()))


def units_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and distinct SKUs per store and month."""
    return (enriched_sales(spark, source_dir).where(F.col("Year").isNotNull())
            .groupBy("StoreID", "Year", "Month")
            .agg(_lines(), _units(), F.count_distinct("SKU").alias("skus")))


def units_by_category_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and mean line size per receipt category and weekday."""
    return (enriched_sales(spark, source_dir).groupBy("Category", "DayOfWeek")
            .agg(_lines(), _units())
            .withColumn("avg_quantity", F.col("units") / F.col("lines")))


def top_per_group(df: DataFrame, group: str, order: list, k: int, buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each ``group`` in ``order`` (a total order),
    ranked 1..k.

    Rows are first ranked within (group, bucket), the bucket a hash of the
    row, so a large group is split over ``buckets`` tasks; only each bucket's
    first ``k`` rows go on to the final ranking. The overall first ``k`` are
    always among them, so the answer is exact.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    first = Window.partitionBy(group, "__b").orderBy(*order)
    candidates = (df.withColumn("__b", bucket).withColumn("__r", F.row_number().over(first))
                  .where(F.col("__r") <= k).drop("__b", "__r"))
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def top_skus_per_region(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling SKUs of each region by units; ties by SKU."""
    per_sku = enriched_sales(spark, source_dir).groupBy("Region", "SKU").agg(_units())
    top = top_per_group(per_sku, "Region", [F.col("units").desc(), F.col("SKU").asc()], k)
    return top.select("Region", "rank", "SKU", "units")


def daypart_share_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's units per part of day and that part's share of the store."""
    per_part = (enriched_sales(spark, source_dir).where(F.col("HourOfDay").isNotNull())
                .groupBy("StoreID", "HourOfDay").agg(_units()))
    total = F.sum("units").over(Window.partitionBy("StoreID"))
    return per_part.withColumn("share", F.try_divide(F.col("units").cast("double"),
                                                     F.when(total != 0, total)))


def hourly_units_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and mean line size per hour of the day."""
    return (enriched_sales(spark, source_dir).where(F.col("H").isNotNull()).groupBy("H")
            .agg(_lines(), _units()).withColumn("avg_quantity", F.col("units") / F.col("lines")))


def daily_rollup(dated: DataFrame) -> DataFrame:
    """Lines and units per StoreID, SKU and sale day, for dated rows."""
    return (dated.where(F.col("dateInFormat").isNotNull())
            .groupBy("StoreID", "SKU", "dateInFormat").agg(_lines(), _units()))


def pos_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units per store and product (unknown stores included)."""
    return daily_rollup(dated_sales(spark, source_dir))


def units_region_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and lines by Region, State and Location with subtotals and a grand
    total; ``level`` counts the rolled-up columns (0 = finest, 3 = total)."""
    return (enriched_sales(spark, source_dir).rollup("Region", "State", "Location")
            .agg(_lines(), _units(), F.grouping_id().alias("gid"))
            .select(F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
                    .when(F.col("gid") == 3, 2).otherwise(3).alias("level"),
                    "Region", "State", "Location", "lines", "units"))


def units_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units per region beside the same month a year earlier."""
    monthly = (enriched_sales(spark, source_dir).where(F.col("Year").isNotNull())
               .groupBy("Region", "Year", "Month").agg(_units()))
    prev = monthly.select("Region", "Month",
                          (F.col("Year").cast("int") + 1).cast("string").alias("Year"),
                          F.col("units").alias("prev_units"))
    out = monthly.join(prev, ["Region", "Year", "Month"], "left")
    growth = F.when(F.col("prev_units") != 0,
                    (F.col("units") - F.col("prev_units")) / F.col("prev_units"))
    return out.select("Region", "Year", "Month", "units", "prev_units", growth.alias("growth"))


def rolling_store_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units per store with the trailing seven calendar days' total."""
    daily = (dated_sales(spark, source_dir).where(F.col("dateInFormat").isNotNull())
             .groupBy("StoreID", "dateInFormat").agg(_units())
             .withColumn("__day", F.unix_date(F.to_date("dateInFormat"))))
    w = Window.partitionBy("StoreID").orderBy("__day").rangeBetween(-6, 0)
    return daily.select("StoreID", "dateInFormat", "units",
                        F.sum("units").over(w).cast("bigint").alias("units_7d"))


def sku_first_last_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per SKU: first and last sale date, active days, lines and units."""
    return (dated_sales(spark, source_dir).where(F.col("dateInFormat").isNotNull())
            .groupBy("SKU")
            .agg(F.min("dateInFormat").alias("first_date"), F.max("dateInFormat").alias("last_date"),
                 F.count_distinct("dateInFormat").alias("days"), _lines(), _units()))


LATE_BUCKETS = (("early", None, 0.0), ("under_1h", 0.0, 1.0), ("1h_6h", 1.0, 6.0),
                ("6h_24h", 6.0, 24.0), ("1d_7d", 24.0, 168.0), ("over_7d", 168.0, None))


def _lag_hours() -> Column:
    """Hours from the sale to its landing, on clocks without a time zone."""
    lag = F.col("LoadedAt").cast("timestamp_ntz") - event_time(F.col("dateInFormat"), F.col("T"))
    return lag.cast("interval second").cast("decimal(18,6)").cast("double") / 3600.0


def late_pos_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late dated till lines land after the sale, in lag buckets."""
    dated = dated_sales(spark, source_dir).where(
        F.col("dateInFormat").isNotNull() & F.col("T").isNotNull())
    lag_h = _lag_hours()
    bucket = None
    for name, lo, hi in LATE_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag_h >= lo)
        if hi is not None:
            cond = cond & (lag_h < hi)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    per = (dated.select(bucket.alias("bucket"), lag_h.alias("lag_h")).groupBy("bucket")
           .agg(_lines(), F.max("lag_h").alias("max_lag_hours")))
    return per.select("bucket", "lines",
                      (F.col("lines") / F.sum("lines").over(Window.partitionBy())).alias("share"),
                      "max_lag_hours")


def late_lines_by_store(spark: SparkSession, source_dir: str, limit_hours: float = 48.0) -> DataFrame:
    """Per store: dated lines, lines landing more than ``limit_hours`` after
    the sale (the ones an hourly stream with that lateness limit drops), their
    share, and the largest lag in hours, to see whose uploads need a longer
    limit or a fix at the till."""
    dated = dated_sales(spark, source_dir).where(
        F.col("dateInFormat").isNotNull() & F.col("T").isNotNull())
    lag_h = _lag_hours()
    late = lag_h > F.lit(limit_hours)
    return (dated.select("StoreID", lag_h.alias("lag_h"), late.alias("late")).groupBy("StoreID")
            .agg(_lines(), F.count_if("late").alias("late_lines"), F.max("lag_h").alias("max_lag_hours"))
            .select("StoreID", "lines", "late_lines", (F.col("late_lines") / F.col("lines")).alias("late_share"),
                    "max_lag_hours"))


NORMALIZE_POS_DATETIME_SQL = with_prepared("SELECT * FROM calendar_pos")
ENRICH_POS_SQL = with_prepared("SELECT * FROM enriched_pos")
ENRICH_SUPPLY_CHAIN_SQL = with_prepared("SELECT * FROM enriched_supply")
ENRICH_FORECAST_REQUESTS_SQL = with_prepared("""
SELECT r.RequestID, r.StoreID, r.SKU, r.Category, c.Year, c.Mon, c.Qtr, c.DayOfWeek, c.H, c.HourOfDay,
       sp.LocationID, lp.Location, lp.Region, lp.State, lp.Zip
FROM forecast_requests r
LEFT JOIN (SELECT DISTINCT Date, Time, Year, Mon, Qtr, DayOfWeek, H, HourOfDay FROM calendar_req) c
  ON r.Date IS NOT DISTINCT FROM c.Date AND r.Time IS NOT DISTINCT FROM c.Time
LEFT JOIN (SELECT StoreID, arg_min(LocationID, (LocationID, Address)) AS LocationID
           FROM clean_store GROUP BY StoreID) sp ON r.StoreID = sp.StoreID
LEFT JOIN (SELECT LocationID, arg_min(Location, (Location, Region, State, Zip)) AS Location,
                  arg_min(Region, (Location, Region, State, Zip)) AS Region,
                  arg_min(State, (Location, Region, State, Zip)) AS State,
                  arg_min(Zip, (Location, Region, State, Zip)) AS Zip
           FROM clean_locations WHERE LocationID IS NOT NULL GROUP BY LocationID) lp
  ON sp.LocationID = lp.LocationID
""", more_ctes="""
req_parsed AS (
  SELECT DISTINCT Date, Time,
    CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
           THEN substr(Time, 12, 8)
         WHEN regexp_full_match(Time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN Time
         WHEN regexp_full_match(Time, '[0-9]{2}:[0-9]{2}') THEN Time || ':00' END AS raw_clock
  FROM forecast_requests),
req_clock AS (
  SELECT *, CASE WHEN CAST(substr(raw_clock, 1, 2) AS INTEGER) < 24
                  AND CAST(substr(raw_clock, 4, 2) AS INTEGER) < 60
                  AND CAST(substr(raw_clock, 7, 2) AS INTEGER) < 60 THEN raw_clock END AS clock
  FROM req_parsed),
calendar_req AS (
  SELECT Date, Time, strftime(d, '%Y') AS Year,
    (['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sept','Oct','Nov','Dec'])[month(d)] AS Mon,
    CASE WHEN d IS NOT NULL THEN 'Q' || CAST(quarter(d) AS VARCHAR) END AS Qtr,
    strftime(d, '%a') AS DayOfWeek,
    CAST(substr(clock, 1, 2) AS INTEGER) AS H,
    CASE WHEN CAST(substr(clock, 1, 2) AS INTEGER) BETWEEN 6 AND 10 THEN 'Morning'
         WHEN CAST(substr(clock, 1, 2) AS INTEGER) BETWEEN 11 AND 13 THEN 'Mid Day'
         WHEN CAST(substr(clock, 1, 2) AS INTEGER) BETWEEN 14 AND 18 THEN 'Afternoon'
         WHEN CAST(substr(clock, 1, 2) AS INTEGER) BETWEEN 19 AND 22 THEN 'Evening'
         WHEN clock IS NOT NULL THEN 'Night' END AS HourOfDay
  FROM req_clock)
""")

UNITS_BY_REGION_PERIOD_DAYPART_SQL = with_prepared("""
SELECT Region, Year, Qtr, HourOfDay, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units
FROM enriched_pos GROUP BY Region, Year, Qtr, HourOfDay
""")

UNITS_BY_STORE_MONTH_SQL = with_prepared("""
SELECT StoreID, Year, Month, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       count(DISTINCT SKU) AS skus
FROM enriched_pos WHERE Year IS NOT NULL GROUP BY StoreID, Year, Month
""")

UNITS_BY_CATEGORY_WEEKDAY_SQL = with_prepared("""
SELECT Category, DayOfWeek, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       sum(Quantity) / count(*) AS avg_quantity
FROM enriched_pos GROUP BY Category, DayOfWeek
""")

TOP_SKUS_PER_REGION_SQL = with_prepared("""
SELECT Region, rank, SKU, units FROM (
  SELECT Region, SKU, units,
         CAST(row_number() OVER (PARTITION BY Region ORDER BY units DESC, SKU ASC) AS INTEGER) AS rank
  FROM (SELECT Region, SKU, CAST(sum(Quantity) AS BIGINT) AS units FROM enriched_pos
        GROUP BY Region, SKU))
WHERE rank <= 10
""")

DAYPART_SHARE_BY_STORE_SQL = with_prepared("""
SELECT StoreID, HourOfDay, units,
       CASE WHEN sum(units) OVER (PARTITION BY StoreID) <> 0
            THEN units / sum(units) OVER (PARTITION BY StoreID) END AS share
FROM (SELECT StoreID, HourOfDay, CAST(sum(Quantity) AS BIGINT) AS units FROM enriched_pos
      WHERE HourOfDay IS NOT NULL GROUP BY StoreID, HourOfDay)
""")

HOURLY_UNITS_PROFILE_SQL = with_prepared("""
SELECT H, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units, sum(Quantity) / count(*) AS avg_quantity
FROM enriched_pos WHERE H IS NOT NULL GROUP BY H
""")

POS_DAILY_ROLLUP_SQL = with_prepared("""
SELECT StoreID, SKU, dateInFormat, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units
FROM calendar_pos WHERE dateInFormat IS NOT NULL GROUP BY StoreID, SKU, dateInFormat
""")

UNITS_REGION_ROLLUP_SQL = with_prepared("""
SELECT CAST(CASE grouping(Region, State, Location) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       Region, State, Location, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units
FROM enriched_pos GROUP BY ROLLUP (Region, State, Location)
""")

UNITS_YEAR_OVER_YEAR_SQL = with_prepared("""
SELECT m.Region, m.Year, m.Month, m.units, p.units AS prev_units,
       CASE WHEN p.units <> 0 THEN (m.units - p.units) / p.units END AS growth
FROM monthly m LEFT JOIN monthly p
  ON m.Region = p.Region AND m.Month = p.Month AND CAST(m.Year AS INTEGER) = CAST(p.Year AS INTEGER) + 1
""", more_ctes="""
monthly AS (SELECT Region, Year, Month, CAST(sum(Quantity) AS BIGINT) AS units FROM enriched_pos
            WHERE Year IS NOT NULL GROUP BY Region, Year, Month)
""")

ROLLING_STORE_UNITS_SQL = with_prepared("""
SELECT StoreID, dateInFormat, units,
       CAST(sum(units) OVER (PARTITION BY StoreID ORDER BY CAST(dateInFormat AS DATE)
                             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS units_7d
FROM (SELECT StoreID, dateInFormat, CAST(sum(Quantity) AS BIGINT) AS units FROM calendar_pos
      WHERE dateInFormat IS NOT NULL GROUP BY StoreID, dateInFormat)
""")

SKU_FIRST_LAST_SALE_SQL = with_prepared("""
SELECT SKU, min(dateInFormat) AS first_date, max(dateInFormat) AS last_date,
       count(DISTINCT dateInFormat) AS days, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units
FROM calendar_pos WHERE dateInFormat IS NOT NULL GROUP BY SKU
""")

LATE_POS_ROWS_SQL = with_prepared("""
SELECT bucket, count(*) AS lines, count(*) / sum(count(*)) OVER () AS share,
       max(lag_h) AS max_lag_hours
FROM (
  SELECT lag_h, CASE WHEN lag_h < 0 THEN 'early' WHEN lag_h < 1 THEN 'under_1h'
                     WHEN lag_h < 6 THEN '1h_6h' WHEN lag_h < 24 THEN '6h_24h'
                     WHEN lag_h < 168 THEN '1d_7d' ELSE 'over_7d' END AS bucket
  FROM (SELECT (epoch_us(LoadedAt) - epoch_us(strptime(dateInFormat || ' ' || T, '%Y-%m-%d %H:%M:%S')))
               / 1e6 / 3600.0 AS lag_h
        FROM calendar_pos WHERE dateInFormat IS NOT NULL AND T IS NOT NULL))
GROUP BY bucket
""")

LATE_LINES_BY_STORE_SQL = with_prepared("""
SELECT StoreID, count(*) AS lines, count(*) FILTER (WHERE lag_h > 48) AS late_lines,
       (count(*) FILTER (WHERE lag_h > 48)) / count(*) AS late_share, max(lag_h) AS max_lag_hours
FROM (SELECT StoreID,
             (epoch_us(LoadedAt) - epoch_us(strptime(dateInFormat || ' ' || T, '%Y-%m-%d %H:%M:%S')))
               / 3.6e9 AS lag_h
      FROM calendar_pos WHERE dateInFormat IS NOT NULL AND T IS NOT NULL)
GROUP BY StoreID
""")
