"""Forecasts for stores and buyers: laws on the given tables, and small tables worked by hand."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tillcast.plans import demand
from tillcast.plans.prepare import cleaned, dated_sales


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_store_demand_covers_every_day_and_beats_the_mean(spark, data_root, size):
    folder = f"{data_root}/{size}"
    got = demand.store_demand_forecast(spark, folder)
    stores = cleaned(spark, folder, "store").select("StoreID").distinct()
    days = got.groupBy("StoreID").agg(F.countDistinct("dateInFormat").alias("d"), F.count("*").alias("n"),
                                      F.min("dateInFormat").alias("a"), F.max("dateInFormat").alias("b"), F.sum("forecast").alias("f"))
    assert days.count() == stores.count()
    assert {tuple(r) for r in days.select("d", "n", "a", "b").collect()} == {(91, 91, "2024-01-01", "2024-03-31")}
    assert got.where("forecast is null or forecast < 0").count() == 0
    quarter = (dated_sales(spark, folder).where(F.col("dateInFormat").between("2023-01-01", "2023-03-31"))
               .join(stores, "StoreID").agg(F.sum("Quantity")).first()[0])
    later = dated_sales(spark, folder, "later_pos").where("dateInFormat is not null").groupBy("StoreID").agg(F.sum("Quantity").alias("a"))
    rows = days.select("StoreID", "f").join(later, "StoreID", "left").fillna(0).collect()
    assert quarter / 2 <= sum(r["f"] for r in rows) <= 2 * quarter
    mean = sum(r["f"] for r in rows) / len(rows)
    assert sum((r["f"] - r["a"]) ** 2 for r in rows) < sum((mean - r["a"]) ** 2 for r in rows)


def test_store_demand_follows_weekdays_and_leaves_idle_stores_at_zero(spark):
    units = spark.range(364).select(
        F.lit(1).cast("bigint").alias("StoreID"), F.date_format(F.date_add(F.lit("2023-01-02").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("dateInFormat"),
        F.when(F.col("id") % 7 == 5, 14).otherwise(7).alias("units"))
    stores = spark.createDataFrame([(1,), (2,)], "StoreID bigint")
    got = demand.forecast_days(units, stores, ("2023-01-02", "2023-12-31"), ("2024-01-01", "2024-01-07")).collect()
    one = [r["forecast"] for r in sorted(got, key=lambda r: r["dateInFormat"]) if r["StoreID"] == 1]
    assert max(one) == one[5] and one[5] > 1.4 * one[0] and 50 < sum(one) < 62
    assert {r["forecast"] for r in got if r["StoreID"] == 2} == {0.0}


def test_forecasts_meet_the_sales_of_their_slot(spark):
    key = "RequestID bigint, StoreID bigint, SKU string, "
    asked = [(1, 1, "A", "x", "2024-01-05", "08:00"), (2, 1, "A", "x", "2024-01-05", "09:30:00"), (3, 1, "A", None, "N/A", "08:00"),
             (4, 1, "B ", "x", "2024-01-05", "08:00"), (5, 1, "A", None, "2024-01-05", None)]
    requests = spark.createDataFrame(asked, key + "Category string, Date string, Time string")
    forecasts = spark.createDataFrame([(r[0], r[1], r[2], r[4], r[5], float(r[0])) for r in asked],
                                      key + "Date string, Time string, prediction double")
    sales = spark.createDataFrame([(1, "A", "2024-01-05", "Morning", 4), (1, "A", "2024-01-05", "Morning", -1),
                                   (1, "A", "2024-01-05", "Night", 9), (1, "B", "2024-01-05", "Morning", 9), (1, "A", None, "Morning", 9)],
                                  "StoreID bigint, SKU string, dateInFormat string, HourOfDay string, Quantity int")
    got = {r["Category"]: tuple(r)[2:] for r in demand.compare_with_sales(forecasts, requests, sales).collect()}
    assert got["x"] == (3, 3, 2, 7.0, 6, pytest.approx(7 / 3), pytest.approx(1 / 3))
    assert got[None] == (2, 0, 0, None, None, None, None)


def test_replenishment_by_hand(spark):
    forecasts = spark.createDataFrame([(1, "A", 5.0), (1, "A", 2.5), (1, "B", 1.0), (2, "A", 3.0), (2, "C", 1.0)],
                                      "StoreID bigint, SKU string, prediction double")
    supply = spark.createDataFrame([(1, "A", 10, 6), (1, "A", 5, 7), (1, "A", None, 1), (2, "A", 9, 1), (2, "C", 1, 4)],
                                   "StoreID bigint, SKU string, ProductionVolumes int, NumberOfProductsSold int")
    inventory = spark.createDataFrame([(1, "A", 9), (1, "A", 3), (1, "A", 9), (1, "B ", 4)], "StoreID bigint, SKU string, SupplierID bigint")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in demand.plan_replenishment(forecasts, supply, inventory).collect()}
    assert got == {(1, "A"): (2, 7.5, 2, 5.5, [3, 9]), (1, "B"): (1, 1.0, 0, 1.0, []), (2, "A"): (1, 3.0, 8, 0.0, []),
                   (2, "C"): (1, 1.0, 0, 1.0, [])}


def test_transfers_meet_all_needs_that_can_be_met(spark):
    rng = random.Random(13)
    rows = [(s, k, rng.choice([0.0, rng.random() * 30]), rng.choice([0, rng.randrange(40)])) for k in "abcdefgh" for s in range(rng.randint(1, 12))]
    got = demand.plan_transfers(spark.createDataFrame(rows, "StoreID bigint, SKU string, forecast_units double, unsold_units bigint")).collect()
    assert got and all(r["units"] >= 1 and r["from_store"] != r["to_store"] for r in got)
    for sku in "abcdefgh":
        spare = {s: min(max(math.floor(u - f), 0), u) for s, k, f, u in rows if k == sku}
        missing = {s: max(math.ceil(f - u), 0) for s, k, f, u in rows if k == sku}
        moves = [r for r in got if r["SKU"] == sku]
        for store in spare:
            assert sum(r["units"] for r in moves if r["from_store"] == store) <= spare[store]
            assert sum(r["units"] for r in moves if r["to_store"] == store) <= missing[store]
        assert sum(r["units"] for r in moves) == min(sum(spare.values()), sum(missing.values()))
        assert not moves or len(moves) < len({r["from_store"] for r in moves} | {r["to_store"] for r in moves})
        assert len({(r["from_store"], r["to_store"]) for r in moves}) == len(moves)


def test_outage_impact_by_hand(spark):
    inventory = spark.createDataFrame([(1, "A", 7), (1, "A", 7), (2, "A", 7), (2, "A", 8), (1, "B", 8), (2, "C", 9), (3, "C", 9), (2, "A", 6)],
                                      "StoreID bigint, SKU string, SupplierID bigint")
    forecasts = spark.createDataFrame([(1, "A", 2.0), (1, "A", 1.5), (2, "A", 9.0), (3, "C", 4.0), (5, "Z", 1.0)],
                                      "StoreID bigint, SKU string, prediction double")
    got = {tuple(r) for r in demand.outage_impact(forecasts, inventory).collect()}
    assert got == {(6, 1, 0, 0, 0, 0, 0.0), (7, 2, 1, 1, 0, 2, 3.5), (8, 2, 1, 1, 1, 0, 0.0), (9, 2, 2, 2, 2, 1, 4.0)}


def test_saved_forecasts_feed_the_reports(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/forecast_requests.parquet")
    assert demand.forecast_vs_actual(spark, sf001).agg(F.sum("requests")).first()[0] == requests.count()
    plan = demand.replenishment_plan(spark, sf001)
    assert plan.agg(F.sum("requests")).first()[0] == requests.count()
    assert plan.count() == requests.select("StoreID", "SKU").distinct().count()
    assert demand.stock_transfer_plan(spark, sf001).where("units < 1").count() == 0
    assert demand.supplier_outage_impact(spark, sf001).count() == cleaned(spark, sf001, "inventory").select("SupplierID").distinct().count()
