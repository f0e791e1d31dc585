"""What was known about a product's sales when a forecast was asked for.

A sale counts for a request only if it had landed by then, so a model that learns
from these columns never sees the future.

Each sale enters the total at one moment and leaves it 28 days after its date. A
request's total is then the sum of all changes up to its own time. Sales and requests
are dealt together by product and store, which gives the store's totals, and then by
product and day. Only requests and the totals of whole days go on from there, so no task
gets all sales of a popular product. Most of a long history is older than 28 days before
the first request: it can only tell a store's last sale, so it stays with its store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import sale_date
from tillcast.operators.cleaning import require
from tillcast.plans.prepare import raw

SALE = ("StoreID", "SKU", "Quantity", "Date", "Time")
DAYS = 28


def sales_and_requests(requests: DataFrame, lines: DataFrame, days: int = DAYS) -> DataFrame:
    """How the units of the last ``days`` days change over time, and when requests come:
    StoreID, SKU, ``at`` and either ``units`` with the ``sold`` date, if a sale becomes
    known, or the id that ``asked``. Sales that no request can see are left out, and of
    those that were old news before the first request, each store's last one stands for all."""
    first, last = requests.agg(F.min(F.to_date("RequestedAt")), F.max(F.to_date("RequestedAt"))).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    opens, closes = first.cast("timestamp_ntz"), F.date_add(last, 1).cast("timestamp_ntz")
    sales = (require(lines.select(*SALE, "LoadedAt"), SALE).withColumn("sold", sale_date(F.col("Date")))
             .where((F.col("sold") < last) & (F.col("LoadedAt") < closes)))
    # Too old to be recent for any request, and known to all of them.
    settled = (F.date_add("sold", days) < first) & (F.col("LoadedAt") < opens)
    sales = sales.select("StoreID", "SKU", *[F.when(~settled, F.col(c)).alias(c) for c in ("Quantity", "sold", "Time")],
                         F.when(settled, F.col("sold")).alias("settled"),
                         F.when(settled, opens).otherwise(F.col("LoadedAt")).alias("LoadedAt"))
    asked = requests.select("StoreID", "SKU", F.col("RequestedAt").alias("LoadedAt"), F.struct("RequestID", "RequestedAt").alias("asked"))
    # Rows of one product in one store stay together from here to the store's totals.
    known = (sales.unionByName(asked, allowMissingColumns=True).repartition("SKU", "StoreID")
             .groupBy("StoreID", "SKU", "Quantity", "sold", "Time", "asked")
             .agg(F.min("LoadedAt").alias("known"), F.max("settled").alias("settled"), F.count("*").alias("copies"))
             .withColumn("sold", F.coalesce("sold", "settled")))
    start = F.greatest("known", F.date_add("sold", 1).cast("timestamp_ntz"))
    end = F.date_add("sold", days + 1).cast("timestamp_ntz")
    # A sale that lands too late never counts as recent, but is still the store's last sale.
    units = F.when(start < end, F.col("Quantity").cast("bigint")).otherwise(F.lit(0).cast("bigint"))

    def moment(at, change, day, who):
        return F.struct(at.alias("at"), change.cast("bigint").alias("units"), day.cast("date").alias("sold"), who.alias("asked"))

    nobody = F.when(F.lit(False), F.col("asked"))
    moments = F.when(F.col("asked").isNull(), F.array(moment(start, units, F.col("sold"), nobody),
                                                      moment(end, -units, F.lit(None), nobody))).otherwise(
        F.array_repeat(moment(F.col("known"), F.lit(None), F.lit(None), F.col("asked")), F.col("copies").cast("int")))
    return (known.select("StoreID", "SKU", F.explode(moments).alias("m")).select("StoreID", "SKU", "m.*")
            .where((F.col("at") < closes) & ((F.col("units") != 0) | F.col("sold").isNotNull()) | F.col("asked").isNotNull()))


def history_of(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Per request: its product's units of the last 28 days in its store and in all
    stores, and the store's last sale of it, as known when the request came."""
    def up_to_now(*key: str):
        return Window.partitionBy(*key).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    store = up_to_now("SKU", "StoreID")
    found = F.when(F.col("asked").isNotNull(), F.struct(
        "asked.RequestID", F.coalesce(F.sum("units").over(store), F.lit(0)).alias("store_units"),
        F.max("sold").over(store).alias("last_sale")))
    rows = sales_and_requests(requests, lines).select(
        "SKU", "at", F.unix_date(F.col("at").cast("date")).alias("day"), "units", found.alias("found")).where(
        "found IS NOT NULL OR units <> 0")
    next_at = F.lead("at").over(Window.partitionBy("SKU", "day").orderBy("at"))
    by_day = (rows.repartition("SKU", "day")
              .select("SKU", "day", "found", F.sum("units").over(up_to_now("SKU", "day")).alias("today"), next_at.isNull().alias("ends"))
              .where("found IS NOT NULL OR ends"))
    earlier = Window.partitionBy("SKU").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    before = F.sum(F.when(F.col("ends"), F.col("today"))).over(earlier)
    return (by_day.select("found", (F.coalesce(before, F.lit(0)) + F.coalesce("today", F.lit(0))).alias("all_units"))
            .where("found IS NOT NULL").select("found.RequestID", "found.store_units", "all_units", "found.last_sale"))


def request_sales_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent sales of each requested product, as known when the request came."""
    lines = raw(spark, source_dir, "pos").unionByName(raw(spark, source_dir, "later_pos"), allowMissingColumns=True)
    return history_of(raw(spark, source_dir, "forecast_requests"), lines)


REQUEST_SALES_HISTORY_SQL = r"""
WITH sales AS (
  SELECT StoreID, SKU, Quantity, CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) AS sold, min(LoadedAt) AS known
  FROM (SELECT StoreID, SKU, Quantity, Date, Time, LoadedAt FROM pos
        UNION ALL SELECT StoreID, SKU, Quantity, Date, Time, LoadedAt FROM later_pos)
  WHERE StoreID IS NOT NULL AND SKU IS NOT NULL AND Quantity IS NOT NULL AND Time IS NOT NULL
    AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  GROUP BY StoreID, SKU, Quantity, Date, Time),
seen AS (
  SELECT r.RequestID, s.Quantity, s.sold, s.StoreID = r.StoreID AS here,
         s.sold >= CAST(r.RequestedAt AS DATE) - 28 AS recent
  FROM forecast_requests r JOIN sales s
    ON s.SKU = r.SKU AND s.sold < CAST(r.RequestedAt AS DATE) AND s.known <= r.RequestedAt)
SELECT r.RequestID, CAST(coalesce(sum(Quantity) FILTER (here AND recent), 0) AS BIGINT) AS store_units,
       CAST(coalesce(sum(Quantity) FILTER (recent), 0) AS BIGINT) AS all_units, max(sold) FILTER (here) AS last_sale
FROM forecast_requests r LEFT JOIN seen USING (RequestID)
GROUP BY r.RequestID
"""
