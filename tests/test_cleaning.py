import datetime as dt

from pyspark.sql import functions as F

from tillcast.operators.cleaning import clean, keep_first
from tillcast.specs import INVENTORY, LOCATIONS, POS, SUPPLY_CHAIN


def test_required_filter_keeps_optional_nulls(spark):
    rows = [(1, "A", None, 1, "2023-01-01", "10:00", dt.datetime(2023, 1, 1)),
            (None, "A", "X", 1, "2023-01-01", "10:00", dt.datetime(2023, 1, 1)),
            (1, "B", "X", None, "2023-01-01", "10:00", dt.datetime(2023, 1, 1))]
    df = spark.createDataFrame(rows, POS.schema)
    out = clean(df, POS).collect()
    assert len(out) == 1 and out[0]["Category"] is None


def test_pos_keeps_first_by_category_then_loaded_at(spark):
    t = dt.datetime(2023, 1, 1, 12)
    rows = [(1, "A", None, 2, "d", "t", t), (1, "A", "b", 2, "d", "t", t + dt.timedelta(days=1)),
            (1, "A", "b", 2, "d", "t", t), (1, "A", "a", 2, "d", "t", None)]
    df = spark.createDataFrame(rows, POS.schema)
    for parts in (1, 3, 7):
        out = clean(df.repartition(parts), POS).collect()
        assert [(r["Category"], r["LoadedAt"]) for r in out] == [("a", None)]


def test_inventory_null_names_are_one_group(spark):
    rows = [("S", None, 1, 7), ("S", None, 1, 7), ("S", "n", 1, 7), ("S", "N", 1, 7)]
    out = clean(spark.createDataFrame(rows, INVENTORY.schema), INVENTORY).collect()
    assert sorted((r["ProductName"] or "") for r in out) == ["", "N", "n"]


def test_supply_keeps_lowest_costs_not_sum(spark):
    rows = [("S", 1, 2, 3, "Dairy", 9.0, 10, 5), ("S", 1, 2, 3, "Dairy", 5.0, 20, 6)]
    df = spark.createDataFrame(rows, SUPPLY_CHAIN.schema)
    for parts in (1, 2, 5):
        out = clean(df.repartition(parts), SUPPLY_CHAIN).collect()
        assert [(r["Costs"], r["ProductionVolumes"]) for r in out] == [(5.0, 20)]


def test_location_keeps_smallest_id_and_null_only_when_all_null(spark):
    rows = [(82, "P", "R", "S", "01234", "US"), (2, "P", "R", "S", "01234", "US"),
            (None, "P", "R", "S", "01234", "US"), (None, "Q", "R", "S", "00001", "US"),
            (5, "Q", "R", None, "00001", "US")]
    out = sorted((tuple(r) for r in clean(spark.createDataFrame(rows, LOCATIONS.schema), LOCATIONS).collect()),
                 key=lambda r: r[1])
    assert out == [(2, "P", "R", "S", "01234", "US"), (None, "Q", "R", "S", "00001", "US")]


def test_keep_first_with_extra_columns(spark):
    df = spark.createDataFrame([(1, "b", "x"), (1, "a", "y"), (2, "c", "z")], "k int, o string, extra string")
    out = sorted(tuple(r) for r in keep_first(df, ["k"], ["o"]).collect())
    assert out == [(1, "a", "y"), (2, "c", "z")]


def test_null_filter_reaches_parquet_scan(spark, sf001):
    from tillcast.plans.prepare import cleaned
    plan = cleaned(spark, sf001, "pos")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(StoreID), IsNotNull(SKU)" in plan
