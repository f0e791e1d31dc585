"""Repaired sales, sales known to requests, drift and forecast ranges: small tables
made up for the tests, and laws on the given ones."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tillcast.functions.calendar import add_calendar
from tillcast.plans import drift, history, ranges, repair
from tillcast.plans.prepare import cleaned, dated_sales, enriched_sales, raw
from tillcast.specs import ALL_TABLES

POS = ALL_TABLES["pos"].schema


def test_repair_by_hand(spark):
    at = datetime(2023, 1, 6)
    pos = spark.createDataFrame([
        (1, "A", "x", 2, "2023-01-05", "2023-01-05 08:00:00", at), (1, " A ", None, 2, "1/5/2023", "08:00", at),
        (1, "A", "b", 2, "N/A", "2023-01-05 08:00:00.123", at), (1, "A", "b", 2, "2/30/2023", "08:00", at),
        (1, "A", "b", 2, "2023-01-05", "--:--:--", at), (9, "B", None, -1, "2023-01-05", "23:59:59", at),
        (2, "A", "x", 2, None, "2023-01-05 24:00:00", at), (None, "A", "x", 2, "2023-01-05", "08:00", at)], POS)
    store = spark.createDataFrame([(1, 7, "a"), (1, 5, None), (1, None, "b")], "StoreID bigint, LocationID int, Address string")
    places = spark.createDataFrame([(5, None, "A"), (5, "P", None), (5, "P", "Z"), (7, "Q", "R")],
                                   "LocationID int, Location string, Region string")
    got = {tuple(r) for r in repair.repaired(pos, store, places).collect()}
    assert got == {(1, "A", "b", 2, date(2023, 1, 5), "08:00:00", 3, 5, "P", "Z"),
                   (9, "B", None, -1, date(2023, 1, 5), "23:59:59", 1, None, None, None)}
    assert pos.where(~repair.repairable()).count() == 4


def test_every_line_is_repaired_or_set_aside(spark, odd):
    got = repair.repair_sales(spark, odd)
    pos = raw(spark, odd, "pos")
    assert got.agg(F.sum("lines")).first()[0] + pos.where(~repair.repairable()).count() == pos.count()


def test_requests_see_only_sales_that_had_landed(spark):
    lines = spark.createDataFrame([
        (1, "A", "x", 3, "2023-03-01", "08:00", datetime(2023, 3, 1, 9)),
        (1, "A", "y", 3, "2023-03-01", "08:00", datetime(2023, 3, 2, 9)),     # sent again
        (1, "A", "x", 5, "2023-03-09", "08:00", datetime(2023, 3, 10, 12)),   # lands as the second request comes
        (2, "A", "x", 7, "2023-03-09", "08:00", datetime(2023, 3, 9, 12)),
        (1, "A", "x", 11, "2023-01-01", "08:00", datetime(2023, 3, 1, 12)),   # lands when no longer recent
        (1, "A ", "x", 13, "2023-03-09", "08:00", datetime(2023, 3, 9, 12))], POS)
    requests = spark.createDataFrame([
        (1, 1, "A", datetime(2023, 3, 10, 11, 59)), (2, 1, "A", datetime(2023, 3, 10, 12)),
        (3, 1, "A", datetime(2023, 3, 1, 23)), (4, 1, "A", datetime(2023, 3, 29, 23)), (5, 1, "A", datetime(2023, 3, 30)),
        (6, 3, "A", datetime(2023, 3, 10, 12)), (7, 1, "Z", datetime(2023, 3, 10, 12)), (8, None, None, datetime(2023, 3, 10))],
        "RequestID bigint, StoreID bigint, SKU string, RequestedAt timestamp_ntz")
    got = {r[0]: tuple(r)[1:] for r in history.history_of(requests, lines).collect()}
    assert got == {1: (3, 10, date(2023, 3, 1)), 2: (8, 15, date(2023, 3, 9)), 3: (0, 0, date(2023, 1, 1)),
                   4: (8, 15, date(2023, 3, 9)), 5: (5, 12, date(2023, 3, 9)), 6: (0, 15, None), 7: (0, 0, None), 8: (0, 0, None)}


def test_sales_history_moves_each_sale_twice(spark, sf001):
    plan = history.request_sales_history(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # By product and store, by product and day; then day totals and requests by product.
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan


def test_old_sales_only_tell_the_last_one(spark):
    # Sales of a hundred days, all known long before the first request, and one of an old day that lands late.
    days = [date(2022, 1, 1) + timedelta(i) for i in range(100)]
    rows = [(1, "A", "x", 1, str(d), "08:00", datetime(2022, 6, 1)) for d in days]
    rows += [(1, "A", "x", 1, "2022-05-01", "08:00", datetime(2023, 3, 5)),
             (1, "A", "x", 2, "2023-02-01", "08:00", datetime(2023, 2, 1, 9)),    # recent on the first day only
             (1, "A", "x", 4, "2023-03-09", "08:00", datetime(2023, 3, 9, 9)),    # on the day of the last request
             (1, "A", "x", 8, "2023-03-08", "08:00", datetime(2023, 3, 10))]      # lands after it
    lines = spark.createDataFrame(rows, POS)
    schema = "RequestID bigint, StoreID bigint, SKU string, RequestedAt timestamp_ntz"
    requests = spark.createDataFrame([(1, 1, "A", datetime(2023, 3, 1)), (2, 1, "A", datetime(2023, 3, 9, 23)), (3, 2, "A", datetime(2023, 3, 1, 1)),
                                      (4, 1, "A", None)], schema)
    assert history.sales_and_requests(requests, lines).where("asked IS NULL").count() == 4
    got = {r[0]: tuple(r)[1:] for r in history.history_of(requests, lines).collect()}
    assert got == {1: (2, 2, date(2023, 2, 1)), 2: (0, 0, date(2023, 2, 1)), 3: (0, 2, None), 4: (0, 0, None)}
    early = spark.createDataFrame([(1, 1, "A", datetime(2022, 6, 2)), (2, 1, "A", datetime(2022, 5, 31))], schema)
    assert {r[0]: r[3] for r in history.history_of(early, lines).collect()} == {1: days[-1], 2: None}
    assert history.history_of(requests.limit(0), lines).count() == 0
    assert [tuple(r) for r in history.history_of(requests.where("RequestID = 4"), lines).collect()] == [(4, 0, 0, None)]


def test_requests_with_one_id_keep_their_own_times(spark):
    lines = spark.createDataFrame([(1, "A", "x", 3, "2023-03-01", "08:00", datetime(2023, 3, 1, 9))], POS)
    requests = spark.createDataFrame(
        [(1, 1, "A", datetime(2023, 3, 1, 10)), (1, 1, "A", datetime(2023, 3, 5)), (1, 1, "A", datetime(2023, 3, 5))],
        "RequestID bigint, StoreID bigint, SKU string, RequestedAt timestamp_ntz")
    got = Counter(tuple(r) for r in history.history_of(requests, lines).collect())
    assert got == {(1, 0, 0, None): 1, (1, 3, 3, date(2023, 3, 1)): 2}


def test_drift_by_hand(spark):
    old = spark.createDataFrame([("a", 1), ("a", None), ("b", 1), ("b", 1)], "x string, y int")
    new = spark.createDataFrame([("a", None), ("c", None)], "x string, y int")
    got = {r[0]: tuple(r)[1:] for r in drift.drift(old, new, ["x", "y"]).collect()}
    assert got == {"x": (2, 1, 0.5, 0.5), "y": (1, 0, 0.0, 0.75)}
    assert [tuple(r)[1:] for r in drift.drift(old.limit(0), new, ["x"]).collect()] == [(2, 2, None, None)]
    assert [tuple(r)[1:] for r in drift.drift(old, new.limit(0), ["x"]).collect()] == [(0, 0, None, None)]
    assert [tuple(r)[1:] for r in drift.drift(old.limit(0), new.limit(0), ["x"]).collect()] == [(0, 0, None, None)]


def test_drift_matches_counts_of_the_tables(spark, sf001):
    got = {r["feature"]: r for r in drift.feature_drift(spark, sf001).collect()}
    assert len(got) == 13 and all(0 <= r["unseen_share"] <= r["distance"] <= 1 for r in got.values())
    for feature in ("SKU", "Quantity"):
        old, new = (Counter(r[0] for r in enriched_sales(spark, sf001, t).select(feature).collect()) for t in ("pos", "later_pos"))
        n, o = new.total(), old.total()
        assert got[feature]["levels"] == len(new) and got[feature]["unseen_levels"] == len(new.keys() - old.keys())
        assert got[feature]["distance"] == pytest.approx(sum(abs(new[k] / n - old[k] / o) for k in new.keys() | old.keys()) / 2)


def test_the_narrowest_range_that_holds_nine_in_ten(spark):
    quantities = [1] * 50 + [2] * 30 + [3] * 12 + [40] * 8
    scored = spark.createDataFrame([(1.5, q) for q in quantities] + [(9.0, 10)] * 20, "prediction double, Quantity int")
    asked = spark.createDataFrame([(1, 0.5), (2, 1.6), (3, 9.5)], "RequestID bigint, prediction double")
    assert {tuple(r) for r in ranges.add_ranges(asked, scored).collect()} == {
        (1, 0.5, 0.5, 3.0), (2, 1.6, 1.0, 3.0), (3, 9.5, 9.5, 10.0)}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_later_sales_stay_in_the_ranges(spark, data_root, size):
    folder = f"{data_root}/{size}"
    got = ranges.forecast_ranges(spark, folder).cache()
    requests = raw(spark, folder, "forecast_requests")
    assert got.count() == requests.count()
    assert got.where("NOT coalesce(low <= prediction AND prediction <= high, false)").count() == 0
    slot = ["StoreID", "SKU", "dateInFormat", "HourOfDay"]
    pairs = (add_calendar(requests).select("RequestID", *slot).join(got, "RequestID")
             .join(dated_sales(spark, folder, "later_pos").select(*slot, "Quantity"), slot))
    assert pairs.agg(F.avg(F.expr("Quantity BETWEEN low AND high").cast("int"))).first()[0] >= 0.8
    width = got.agg(F.avg(F.col("high") - F.col("low"))).first()[0]
    low, high = cleaned(spark, folder, "pos").agg(F.percentile("Quantity", [0.05, 0.95])).first()[0]
    assert width < high - low
