"""Forests over columns with many levels."""

import re

import pytest
from pyspark.sql import functions as F

from tillcast.operators.forest import fit_one_hot_forest
from tillcast.plans import models


def test_a_column_of_many_levels_is_split_in_order_of_its_means(spark):
    rows = spark.range(60_000).select(
        F.concat(F.lit("p"), F.col("id") % 1_500).alias("product"), (F.col("id") % 7).alias("day"),
        F.when(F.col("id") % 1_500 % 2 == 0, 10).otherwise(2).alias("units"))
    model = models.categorical_forest_pipeline(rows, ["product", "day"], "units", True)
    assert model.stages[-1].getMaxBins() == models.FOREST_PARAMS["maxBins"]
    new = spark.createDataFrame([("p0", 1), ("p1", 1), ("p1498", 2), ("p1499", 2), ("other", 3), (None, 3)], "product string, day long")
    got = {r["product"]: r["prediction"] for r in model.transform(new).collect()}
    assert min(got["p0"], got["p1498"]) > 7 and max(got["p1"], got["p1499"]) < 5
    assert 2 <= got["other"] == got[None] <= 10


def test_one_hot_forest_needs_no_column_for_each_level(spark):
    # Odd characters are made up for the test: none may change a split's meaning.
    names = F.when(F.col("id") % 3 == 0, F.lit("it's \\ ${x} \"é\"")).otherwise(F.concat(F.lit("n"), F.col("id") % 40_000))
    rows = spark.range(120_000).select(names.alias("name"), (F.col("id") % 10).cast("double").alias("cost"),
                                       (F.when(F.col("id") % 3 == 0, 50).otherwise(0) + F.col("id") % 10).alias("units"))
    forest = fit_one_hot_forest(rows, ["name"], ["cost"], "units", trees=20, depth=4, seed=1)
    scores = dict(zip(forest.layout.names, forest.importances()))
    assert len(scores) == rows.select("name").distinct().count() and sum(scores.values()) == pytest.approx(1)
    assert set(sorted(scores, key=scores.get)[-2:]) == {"cost", "name_vec_it's \\ ${x} \"é\""}
    error, spread = forest.model(4).transform(rows).agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("units")) ** 2)), F.stddev_pop("units")).first()
    assert error < spread


def test_a_forest_is_not_compiled_into_one_long_method(spark):
    rows = spark.range(20_000).select((F.col("id") % 97).alias("shop"), F.sqrt("id").alias("cost"), (F.col("id") % 89).alias("units"))
    model = fit_one_hot_forest(rows, ["shop"], ["cost"], "units", trees=20, depth=5, seed=1).model(5)
    plan = model.transform(rows)._jdf.queryExecution().executedPlan()
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8_000  # the JVM interprets longer ones


def test_one_hot_forest_cut_off_is_the_forest_grown_to_that_depth(spark):
    rows = spark.range(5_000).select((F.col("id") % 30).alias("shop"), F.sqrt("id").alias("cost"),
                                     (F.col("id") % 30 * 3 + F.sqrt("id").cast("int")).alias("units"))
    fit = [fit_one_hot_forest(rows.repartition(n), ["shop"], ["cost"], "units", trees=3, depth=d, seed=7) for n, d in ((2, 2), (5, 4))]
    low, deep = ([r["prediction"] for r in f.model(2).transform(rows).orderBy("cost").collect()] for f in fit)
    assert low == pytest.approx(deep)


def test_a_split_is_the_best_of_its_slots(spark):
    rows = [("a", 9.0), ("a", 7.0), ("b", 1.0), ("b", 2.0), ("c", 1.0), ("c", 3.0)] * 50
    table = spark.createDataFrame([(i, s, y) for i, (s, y) in enumerate(rows)], "id long, shop string, y double")
    forest = fit_one_hot_forest(table, ["shop"], [], "y", trees=30, depth=1, seed=3, unknown_level=True)
    for tree in forest.trees:
        root, left, right = tree[1], tree[2], tree[3]
        assert left.n + right.n == root.n and left.total + right.total == pytest.approx(root.total)
        gain = left.total ** 2 / left.n + right.total ** 2 / right.n - root.total ** 2 / root.n
        assert root.gain == pytest.approx(gain) and gain > 0
    assert {forest.layout.labels[0][t[1].cut] for t in forest.trees} == {"a", "b", "c"}
