"""Laws of the four demand models and the reports drawn from them."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tillcast.operators.encoding import fit_layout, level_counts, slot_layout, sparse_entries, vector_pipeline
from tillcast.plans import features, models, supply
from tillcast.plans.features import SUPPLY_CATEGORICALS, SUPPLY_NUMERICS


@pytest.fixture(scope="module")
def inventory_forest_run(spark, sf01):
    return models.fit_inventory_forest(spark, sf01)


@pytest.fixture(scope="module")
def inventory_linear_run(spark, sf01):
    return models.fit_inventory_linear(spark, sf01)


def _train_mean_rmse(run):
    mean = run.scored.where(F.col("split") == "train").agg(F.avg(run.label)).first()[0]
    test = run.test_rows()
    return test.agg(F.sqrt(F.avg((F.col(run.label) - F.lit(mean)) ** 2))).first()[0]


def test_forest_laws(inventory_forest_run):
    run = inventory_forest_run
    m = {r["split"]: r for r in run.metrics().collect()}
    assert m["train"]["n"] + m["test"]["n"] == run.usable_rows
    assert 0.75 <= m["train"]["n"] / run.usable_rows <= 0.85
    assert m["test"]["rmse"] < _train_mean_rmse(run)
    lo, hi = run.scored.where(F.col("split") == "train").agg(F.min(run.label), F.max(run.label)).first()
    plo, phi = run.scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= plo and phi <= hi


def test_importances_sum_to_one_and_volume_ranks_high(inventory_forest_run):
    imp = models.importances(inventory_forest_run).orderBy(F.col("score").desc()).collect()
    assert sum(r["score"] for r in imp) == pytest.approx(1.0)
    assert "ProductionVolumes" in [r["name"] for r in imp[:3]]


def test_slot_names_match_dictionary_on_training_rows(spark, inventory_forest_run):
    train = inventory_forest_run.scored.where(F.col("split") == "train")
    layout = slot_layout(level_counts(train, SUPPLY_CATEGORICALS), SUPPLY_CATEGORICALS, SUPPLY_NUMERICS)
    names = [r["name"] for r in layout.orderBy("idx").collect()]
    assert names == inventory_forest_run.names


def test_sparse_entries_equal_model_vectors(spark, sf001):
    rows = features.supply_feature_rows(spark, sf001).withColumn("rid", F.monotonically_increasing_id()).cache()
    layout = fit_layout(rows, SUPPLY_CATEGORICALS, SUPPLY_NUMERICS)
    vec = vector_pipeline(layout, rows).transform(rows).select("rid", vector_to_array("features").alias("a"))
    dense = {r["rid"]: np.array(r["a"]) for r in vec.collect()}
    slots = slot_layout(level_counts(rows, SUPPLY_CATEGORICALS), SUPPLY_CATEGORICALS, SUPPLY_NUMERICS)
    sparse = sparse_entries(rows, slots, SUPPLY_CATEGORICALS, SUPPLY_NUMERICS, ["rid"]).collect()
    built = {rid: np.zeros(layout.size) for rid in dense}
    for r in sparse:
        built[r["rid"]][r["idx"]] = r["value"]
    assert all(np.allclose(built[k], dense[k]) for k in dense)
    rows.unpersist()


def test_linear_weights_reproduce_predictions(spark, inventory_linear_run):
    run = inventory_linear_run
    model = run.extras["linear"]
    coef, b = model.coefficients.toArray(), model.intercept
    sample = run.scored.select(vector_to_array("scaled_features").alias("x"), "prediction").limit(200).collect()
    for r in sample:
        assert b + float(np.dot(coef, r["x"])) == pytest.approx(r["prediction"], rel=1e-6, abs=1e-6)
    w = {r["name"]: r for r in models.weights(run).collect()}
    assert w["ProductionVolumes"]["weight"] > 0
    ranks = sorted(w.values(), key=lambda r: r["rank"])
    assert all(a["weight"] >= c["weight"] for a, c in zip(ranks, ranks[1:]))
    assert len(models.parameters(run).first()["coefficients"]) == len(run.names)


def test_inventory_linear_beats_one_variable_fit(spark, sf01, inventory_linear_run):
    m = {r["split"]: r for r in inventory_linear_run.metrics().collect()}
    r2_line = supply.units_sold_linear_fit(spark, sf01).first()["r2"]
    assert m["train"]["r2"] >= r2_line - 0.01


def test_pos_linear_with_label_is_near_perfect(spark, sf001):
    m = {r["split"]: r for r in models.pos_linear(spark, sf001).collect()}
    assert m["test"]["r2"] >= 0.99 and m["train"]["r2"] >= 0.99


def test_narrow_fit_matches_least_squares(spark, sf001):
    got = {r["term"]: r["coefficient"] for r in features.narrow_supply_linear_fit(spark, sf001).collect()}
    rows = features.enriched_supply(spark, sf001).dropna(
        subset=["Category", "Costs", "ProductionVolumes", "NumberOfProductsSold"]).collect()
    cats = [t[len("Category_vec_"):] for t in got if t.startswith("Category_vec_")]
    x = np.array([[1.0, r["ProductionVolumes"], r["Costs"]] + [1.0 if r["Category"] == c else 0.0 for c in cats]
                  for r in rows])
    y = np.array([r["NumberOfProductsSold"] for r in rows], dtype=float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    names = ["intercept", "ProductionVolumes", "Costs"] + [f"Category_vec_{c}" for c in cats]
    for n, v in zip(names, beta):
        assert got[n] == pytest.approx(v, rel=1e-6, abs=1e-8), n


def test_only_test_rows_are_scored_for_the_predictions(spark, sf001):
    test = models.fit_pos_forest(spark, sf001, name="pos_forest_test_rows").test_rows()
    plan = test._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(split,test)" in plan
    assert {r["split"] for r in test.select("split").distinct().collect()} == {"test"}


def test_one_hot_arrays_have_one_slot_per_level_but_the_last(spark, sf001):
    out = features.one_hot_encode(spark, sf001).collect()
    levels = {r["Category"] for r in out}
    sizes = {len(r["Category_vec"]) for r in out}
    assert sizes == {len(levels) - 1}
    zero = {r["Category"] for r in out if sum(r["Category_vec"]) == 0}
    assert all(sum(r["Category_vec"]) in (0.0, 1.0) for r in out) and len(zero) == 1


def test_index_example_ties_sort_as_text(spark):
    df = spark.createDataFrame([(10,), (2,), (7,), (7,)], "c int")
    got = {r["level"]: r["idx"] for r in level_counts(df, ["c"]).collect()}
    assert got == {"7": 0, "10": 1, "2": 2}


def test_supply_error_by_category_adds_up(spark, sf01, inventory_forest_run):
    per = models.supply_error_by_category(spark, sf01).collect()
    test = {r["split"]: r for r in inventory_forest_run.metrics().collect()}["test"]
    assert sum(r["n"] for r in per) == test["n"]
    assert sum(r["n"] * r["mae"] for r in per) / test["n"] == pytest.approx(test["mae"])


def test_supply_forest_ranks_every_encoded_slot(spark, inventory_forest_run):
    run = inventory_forest_run
    names = [r["name"] for r in models.importances(run).collect()]
    assert sorted(names) == sorted(run.names) and len(names) == run.extras["layout"].size


def test_pos_forest_beats_training_mean_on_small_tables(spark, sf001):
    run = models.fit_pos_forest(spark, sf001)
    test = {r["split"]: r for r in run.metrics().collect()}["test"]
    assert test["rmse"] < _train_mean_rmse(run)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_pos_linear_without_label_beats_category_means(spark, data_root, size):
    import os
    folder = os.path.join(data_root, size)
    lin = {r["split"]: r for r in models.pos_linear_no_label(spark, folder).collect()}
    naive = {r["split"]: r for r in features.naive_forecast_metrics(spark, folder).collect()}
    with_label = {r["split"]: r for r in models.pos_linear(spark, folder).collect()}
    assert lin["train"]["r2"] >= naive["train"]["r2"] - 0.01
    assert lin["test"]["r2"] < with_label["test"]["r2"]
