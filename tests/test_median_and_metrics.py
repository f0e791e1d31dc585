import random
import statistics

import pytest
from pyspark.sql import functions as F

from tillcast.functions.splits import split_label
from tillcast.operators.metrics import regression_metrics
from tillcast.operators.quantiles import group_median
from tillcast.plans import features


def test_metrics_example(spark):
    df = spark.createDataFrame([("t", 1.0, 1.0), ("t", 2.0, 2.0), ("t", 3.0, 3.0), ("t", 4.0, 6.0)],
                               "split string, y double, prediction double")
    r = regression_metrics(df, "y").first()
    assert r["n"] == 4 and r["r2"] == pytest.approx(0.2) and r["mae"] == pytest.approx(0.5)
    assert r["rmse"] == pytest.approx(1.0)


def test_constant_label_has_null_r2(spark):
    df = spark.createDataFrame([("t", 2.0, 1.0), ("t", 2.0, 3.0)], "split string, y double, prediction double")
    assert regression_metrics(df, "y").first()["r2"] is None


def test_group_median_matches_brute_force_with_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", rng.choice([1.0, 2.5, rng.random() * 100])) for _ in range(5000)]
    rows += [("even", v) for v in (4.0, 1.0, 3.0, 2.0)] + [("one", 9.0), ("nulls", None), ("nulls", 5.0)]
    rows += [(None, 3.0), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in group_median(df, "g", "v", partitions=6).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g] == pytest.approx(statistics.median(vals)), g


def test_rows_are_numbered_across_partitions(spark):
    from tillcast.operators.ranking import numbered
    rows = [("a" if i % 5 else "b", i * 7919 % 1000) for i in range(1000)]
    got = numbered(spark.createDataFrame(rows, "g string, v int").repartition(9), "g", [F.col("v").desc()], "at").collect()
    for group in "ab":
        values = sorted((v for g, v in rows if g == group), reverse=True)
        assert [r["v"] for r in sorted((r for r in got if r["g"] == group), key=lambda r: r["at"])] == values
        assert sorted(r["at"] for r in got if r["g"] == group) == list(range(len(values)))


def test_naive_forecast_prepares_the_sales_once(spark, scratch_dir, monkeypatch):
    # Made-up sales; one category has a single line, one is missing.
    rows = [(i, "S1", [None, "a", "b"][i % 3], i % 7 * (i % 3 + 1), "2023-03-01", "08:00") for i in range(200)]
    rows += [(200, "S1", "rare", 5, "2023-03-01", "08:00"), (201, "S1", "a", None, "2023-03-01", "08:00")]
    sales = spark.createDataFrame(rows, "StoreID bigint, SKU string, Category string, Quantity int, Date string, Time string")
    label = split_label(*features.FOREST_SPLIT, features.POS_KEY).alias("split")
    split = {r["StoreID"]: r["split"] for r in sales.select("StoreID", label).collect()}
    read = spark.sparkContext.accumulator(0)

    def counted(sku):
        read.add(1)
        return sku

    once = sales.withColumn("SKU", F.udf(counted, "string").asNondeterministic()("SKU"))
    monkeypatch.setattr(features, "enriched_sales", lambda *_: once)
    got = {r["split"]: r for r in features.naive_forecast_metrics(spark, scratch_dir).collect()}
    assert read.value == len(rows)

    usable = [r for r in rows if r[3] is not None]
    train = [r for r in usable if split[r[0]] == "train"]
    mean = {c: statistics.fmean(r[3] for r in train if r[2] == c) for c in {r[2] for r in train}}
    overall = statistics.fmean(r[3] for r in train)
    for name in ("train", "test"):
        errors = [abs(r[3] - mean.get(r[2], overall)) for r in usable if split[r[0]] == name]
        assert got[name]["n"] == len(errors) and got[name]["mae"] == pytest.approx(statistics.fmean(errors))
