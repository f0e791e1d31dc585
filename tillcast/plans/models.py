"""The four demand models and the reports drawn from them.

* Supply forest and supply linear model: predict units sold per supply
  record from eight categories plus costs and volumes.
* POS forest and POS linear model: predict units per till line from twelve
  calendar, store, product and place categories (the linear model, as the
  project defines it, also sees Quantity itself; a variant leaves it out).

Rows are split by a content hash (``tillcast.functions.splits``), so the
split does not depend on partitioning. The columns that a model needs are
written once as Parquet; fitting, scoring and writing then read that copy
instead of recomputing cleaning and joins, and survive a lost executor.

Each job publishes its scored test rows, metrics and feature reports. The
report queries read what was published last, and train a model only if there
is none yet or the input files have changed since.
One-hot layouts are fitted on training rows; an unseen level encodes like
its column's last level (all zeros).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import output_path
from tillcast.functions.splits import split_label
from tillcast.operators.cleaning import all_present
from tillcast.operators.encoding import coded_rows, vector_pipeline
from tillcast.operators.forest import OneHotForest, fit_one_hot_forest
from tillcast.operators.least_squares import fit_least_squares, narrow_levels
from tillcast.operators.metrics import regression_metrics
from tillcast.plans.features import (FOREST_SPLIT, LINEAR_SPLIT, POS_CATEGORICALS, POS_KEY, POS_LABEL,
                                     SUPPLY_CATEGORICALS, SUPPLY_KEY, SUPPLY_LABEL, SUPPLY_NUMERICS)
from tillcast.plans.prepare import enriched_sales, enriched_supply, input_format
from tillcast.sources.copies import Copies, input_state
from tillcast.sources.sinks import read_report_csv, write_csv, write_parquet, write_report_csv

log = logging.getLogger(__name__)

FOREST_PARAMS = dict(numTrees=20, maxDepth=5, maxBins=32, impurity="variance",
                     featureSubsetStrategy="auto", seed=12345)
# Splits on sets of categories can isolate a few bulk lines of one product in
# a leaf; leaves of at least 30 training rows keep such forests from scoring
# worse than the training mean on small tables.
CATEGORICAL_MIN_LEAF = 30
MOST_SET_LEVELS = 1_000
# Above so many slots MLlib no longer solves a linear model in one pass. The widest category
# is then solved apart, if the others have few enough levels for one matrix.
MOST_SLOTS = 4_096
MOST_NARROW_LEVELS = 2_000
TOP_FEATURES = 20

POS_TABLES = ("pos", "store", "locations")
SUPPLY_TABLES = ("supply_chain", "locations", "product")


@dataclass
class ModelRun:
    """A fitted model with its slot names and the rows that it was fitted and tested on."""
    name: str
    label: str
    model: object
    names: list[str]
    usable: DataFrame
    usable_rows: int
    dropped_rows: int
    extras: dict = field(default_factory=dict)

    def _score(self, rows: DataFrame) -> DataFrame:
        scored = self.model.transform(rows)
        return scored.drop(*_internal(scored))

    @property
    def scored(self) -> DataFrame:
        return self._score(self.usable)

    def metrics(self, rmse: bool = True) -> DataFrame:
        return regression_metrics(self.scored, self.label, rmse=rmse)

    def test_rows(self) -> DataFrame:
        """Scored test rows. Spark does not move a filter below the stages that look up
        levels, so the rows are chosen before they are scored."""
        return self._score(self.usable.where(F.col("split") == "test"))


def split_usable(rows: DataFrame, required, key, seed: int, share: float, base: str,
                 inputs: str = "") -> tuple[DataFrame, int, int]:
    """Flag usable rows, assign the split and write the needed columns below
    ``base``, replacing the copy of an earlier run; return the usable rows and
    the usable and dropped counts. ``inputs`` tells which state of the input
    files the rows come from."""
    needed = list(dict.fromkeys([*key, *required]))
    flagged = Copies(rows.sparkSession, f"{base}/rows").replace_table(
        rows.select(*needed, all_present(rows, required).alias("__ok"), split_label(seed, share, key).alias("split")),
        inputs)
    by = {r["__ok"]: r["count"] for r in flagged.groupBy("__ok").count().collect()}
    usable, dropped = by.get(True, 0), by.get(False, 0)
    log.info("usable rows %d, dropped for a missing feature or label %d", usable, dropped)
    return flagged.where(F.col("__ok")).drop("__ok"), usable, dropped


def _internal(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("__")]


def fit_on(estimator, rows: DataFrame, features: str, label: str):
    """Fit ``estimator`` on the training rows' feature vectors and labels.

    Iterative fitters pass over their input many times, so the encoded
    training matrix is persisted (memory, spilling to disk) for the fit and
    released after it; a lost block is recomputed from the checkpointed
    usable rows.
    """
    fit_rows = rows.where(F.col("split") == "train").select(features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(fit_rows)
    finally:
        fit_rows.unpersist()


def fit_onehot_forest(name, rows, cats, nums, label, key, base, split=FOREST_SPLIT) -> ModelRun:
    """A forest over one-hot slots, with importances per level."""
    seed, share = split
    usable, n_ok, n_bad = split_usable(rows, list(cats) + list(nums) + [label], key, seed, share, base)
    train = usable.where(F.col("split") == "train")
    forest = fit_one_hot_forest(train, cats, nums, label, FOREST_PARAMS["numTrees"], FOREST_PARAMS["maxDepth"],
                                FOREST_PARAMS["seed"])
    model = PipelineModel([forest.model(FOREST_PARAMS["maxDepth"])])
    return ModelRun(name, label, model, forest.layout.names, usable, n_ok, n_bad,
                    {"forest": forest, "layout": forest.layout})


def mean_order(indexed: DataFrame, index: str, levels: int, label: str) -> str:
    """SQL for the place of a row's level among all ``levels`` by their mean label. A level
    without rows takes the place of the overall mean.

    The places stand in one binary constant, three bytes for each index, so a row finds
    its own at once, however many levels there are."""
    sums = indexed.groupBy(F.col(index).cast("int").alias("i")).agg(
        F.sum(label).cast("double").alias("total"), F.count("*").alias("n")).toArrow()
    i, total, n = (sums[c].to_numpy() for c in ("i", "total", "n"))
    means = np.full(levels + 1, total.sum() / max(n.sum(), 1))
    means[i] = total / n
    places = np.unique(means, return_inverse=True)[1].astype(">u4")
    table = places.view(np.uint8).reshape(-1, 4)[:, 1:].tobytes().hex()
    return f"CAST(conv(hex(substring(X'{table}', CAST(`{index}` AS INT) * 3 + 1, 3)), 16, 10) AS DOUBLE)"


def category_features(known: DataFrame, train: DataFrame, cats, label: str, unknown_level: bool,
                      nums=()) -> tuple[PipelineModel, int]:
    """Stages that give each row one number per category in ``features``, and the most
    levels that a column split on sets of levels has.

    Levels are counted on ``known``. Splitting on sets keeps sums for every level in
    every node, so a column of over ``MOST_SET_LEVELS`` levels is put in the order of its
    levels' mean label in ``train`` and split like a number.
    """
    as_text = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"CAST(`{c}` AS STRING) AS `__txt_{c}`" for c in cats) + " FROM __THIS__")
    indexer = StringIndexer(inputCols=[f"__txt_{c}" for c in cats], outputCols=[f"__idx_{c}" for c in cats],
                            stringOrderType="frequencyDesc",
                            handleInvalid="keep" if unknown_level else "error").fit(as_text.transform(known))
    levels = {c: len(lv) + (1 if unknown_level else 0) for c, lv in zip(cats, indexer.labelsArray)}
    wide = [c for c in cats if levels[c] > MOST_SET_LEVELS]
    stages = [as_text, indexer]
    if wide:
        indexed = indexer.transform(as_text.transform(train))
        stages.append(SQLTransformer(statement="SELECT *, " + ", ".join(
            f"{mean_order(indexed, f'__idx_{c}', levels[c], label)} AS `__place_{c}`" for c in wide) + " FROM __THIS__"))
    stages.append(VectorAssembler(inputCols=[f"__place_{c}" if c in wide else f"__idx_{c}" for c in cats] + list(nums),
                                  outputCol="features"))
    return PipelineModel(stages), max((levels[c] for c in cats if c not in wide), default=0)


def categorical_forest_pipeline(train: DataFrame, cats, label: str, unknown_level: bool,
                                nums=(), known: DataFrame | None = None) -> PipelineModel:
    """Index each categorical as text and let the forest split on category
    sets directly (one number per feature per row, whatever the number of
    levels); numeric columns follow as continuous features. With
    ``unknown_level`` any unseen or null level shares one extra index. The
    vocabulary is counted on ``known``, by default the training rows."""
    features, widest = category_features(known if known is not None else train, train, cats, label, unknown_level, nums)
    params = dict(FOREST_PARAMS, maxBins=max(FOREST_PARAMS["maxBins"], widest),
                  minInstancesPerNode=CATEGORICAL_MIN_LEAF)
    forest = RandomForestRegressor(featuresCol="features", labelCol=label, **params)
    model = fit_on(forest, features.transform(train).withColumn("split", F.lit("train")), "features", label)
    return PipelineModel([*features.stages, model])


def fit_pos_forest(spark: SparkSession, source_dir: str, unknown_level: bool = False,
                   rows: DataFrame | None = None, name: str = "pos_forest", inputs: str = "") -> ModelRun:
    seed, share = FOREST_SPLIT
    rows = rows if rows is not None else enriched_sales(spark, source_dir)
    usable, n_ok, n_bad = split_usable(rows,
                                       list(POS_CATEGORICALS) + [POS_LABEL], POS_KEY, seed, share,
                                       output_path(spark, source_dir, f"models/{name}"), inputs)
    train = usable.where(F.col("split") == "train")
    # Without an unknown level the vocabulary needs the levels of every usable row.
    pipeline = categorical_forest_pipeline(train, POS_CATEGORICALS, POS_LABEL, unknown_level,
                                           known=train if unknown_level else usable)
    return ModelRun(name, POS_LABEL, pipeline, list(POS_CATEGORICALS), usable, n_ok, n_bad,
                    {"forest": pipeline.stages[-1]})


def fit_linear(name, rows, cats, nums, label, key, base, split=LINEAR_SPLIT) -> ModelRun:
    seed, share = split
    required = list(dict.fromkeys(list(cats) + list(nums) + [label]))
    usable, n_ok, n_bad = split_usable(rows, required, key, seed, share, base)
    train = usable.where(F.col("split") == "train")
    coded, layout = coded_rows(train, cats, nums, label)
    if layout.size > MOST_SLOTS and narrow_levels(layout) <= MOST_NARROW_LEVELS:
        fit = fit_least_squares(coded, layout)
        return ModelRun(name, label, fit, layout.names, usable, n_ok, n_bad, {"linear": fit, "layout": layout})
    vectors = vector_pipeline(layout, train)
    data = vectors.transform(usable)
    train_data = data.where(F.col("split") == "train")
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False,
                            withStd=True).fit(train_data)
    scaled = scaler.transform(data)
    lr = LinearRegression(featuresCol="scaled_features", labelCol=label, regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, maxIter=200)
    model = fit_on(lr, scaled, "scaled_features", label)
    if model.summary.totalIterations >= lr.getMaxIter():
        raise RuntimeError(f"{name}: the linear fit did not converge in {lr.getMaxIter()} iterations")
    return ModelRun(name, label, PipelineModel([vectors, scaler, model]), layout.names, usable, n_ok, n_bad,
                    {"linear": model, "layout": layout})


def fit_inventory_forest(spark, source_dir, rows: DataFrame | None = None) -> ModelRun:
    rows = rows if rows is not None else enriched_supply(spark, source_dir)
    return fit_onehot_forest("inventory_forest", rows, SUPPLY_CATEGORICALS, SUPPLY_NUMERICS,
                             SUPPLY_LABEL, SUPPLY_KEY, output_path(spark, source_dir, "models/inventory_forest"))


def fit_inventory_linear(spark, source_dir, rows: DataFrame | None = None) -> ModelRun:
    rows = rows if rows is not None else enriched_supply(spark, source_dir)
    return fit_linear("inventory_linear", rows, SUPPLY_CATEGORICALS, SUPPLY_NUMERICS, SUPPLY_LABEL,
                      SUPPLY_KEY, output_path(spark, source_dir, "models/inventory_linear"))


def fit_pos_linear(spark, source_dir, label_as_feature: bool = True, rows: DataFrame | None = None) -> ModelRun:
    nums = [POS_LABEL] if label_as_feature else []
    name = "pos_linear" if label_as_feature else "pos_linear_no_label"
    rows = rows if rows is not None else enriched_sales(spark, source_dir)
    return fit_linear(name, rows, POS_CATEGORICALS, nums, POS_LABEL, POS_KEY,
                      output_path(spark, source_dir, f"models/{name}"))


# Reports drawn from a fitted model. Their size is the number of slots, which
# is model state held by the driver anyway.

def importances(run: ModelRun) -> DataFrame:
    spark = run.usable.sparkSession
    forest = run.extras["forest"]
    scores = forest.importances() if isinstance(forest, OneHotForest) else forest.featureImportances.toArray()
    return spark.createDataFrame([(i, n, float(s)) for i, (n, s) in enumerate(zip(run.names, scores))],
                                 "idx int, name string, score double")


def top_importances(run: ModelRun, k: int = TOP_FEATURES) -> DataFrame:
    return importances(run).orderBy(F.col("score").desc(), F.col("idx").asc()).limit(k)


def weights(run: ModelRun) -> DataFrame:
    spark = run.usable.sparkSession
    coef = run.extras["linear"].coefficients.toArray()
    ranked = sorted(range(len(coef)), key=lambda i: (-coef[i], i))
    rank = {i: r + 1 for r, i in enumerate(ranked)}
    return spark.createDataFrame([(i, run.names[i], float(coef[i]), rank[i]) for i in range(len(coef))],
                                 "idx int, name string, weight double, rank int")


def parameters(run: ModelRun) -> DataFrame:
    model = run.extras["linear"]
    return run.usable.sparkSession.createDataFrame(
        [(float(model.intercept), [float(v) for v in model.coefficients.toArray()])],
        "intercept double, coefficients array<double>")


def publish(run: ModelRun, spark: SparkSession, source_dir: str, inputs: str = "") -> str:
    """Write the run's outputs and return their folder: forests write scored test
    rows, all importances and their top features (one CSV); linear models write
    their parameters and all weights (one CSV); all write their metrics.
    ``inputs`` tells which state of the input files the run has seen."""
    def write(folder: str) -> None:
        if "forest" in run.extras:
            write_parquet(run.test_rows().drop("features"), f"{folder}/test_predictions")
            write_parquet(importances(run), f"{folder}/importances")
            write_report_csv(top_importances(run), f"{folder}/top_features_csv", [F.col("score").desc(), "idx"])
        if "linear" in run.extras:
            write_parquet(parameters(run), f"{folder}/parameters")
            write_report_csv(weights(run), f"{folder}/weights_csv", ["rank"])
        write_parquet(run.metrics().withColumn("dropped_rows", F.lit(run.dropped_rows).cast("bigint")),
                      f"{folder}/metrics")

    return Copies(spark, output_path(spark, source_dir, f"models/{run.name}/reports")).replace(write, inputs)


def train(spark: SparkSession, source_dir: str, name: str) -> str:
    """Fit the named model and publish its outputs; their folder."""
    tables, fit = TRAINED[name]
    inputs = input_state(spark, source_dir, tables, input_format(spark))
    return publish(fit(spark, source_dir), spark, source_dir, inputs)


def reports(spark: SparkSession, source_dir: str, name: str) -> str:
    """Folder of the named model's published outputs. A model is trained only if
    none has been published from the input files as they are."""
    copies = Copies(spark, output_path(spark, source_dir, f"models/{name}/reports"))
    inputs = input_state(spark, source_dir, TRAINED[name][0], input_format(spark))
    return copies.current(inputs) or train(spark, source_dir, name)


#: Each model's input tables and how it is fitted.
TRAINED = {
    "pos_forest": (POS_TABLES, fit_pos_forest),
    "inventory_forest": (SUPPLY_TABLES, fit_inventory_forest),
    "pos_linear": (POS_TABLES, fit_pos_linear),
    "pos_linear_no_label": (POS_TABLES, lambda spark, source_dir: fit_pos_linear(spark, source_dir, False)),
    "inventory_linear": (SUPPLY_TABLES, fit_inventory_linear),
}


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/metrics").select("split", "n", "r2", "mae", "rmse")


def pos_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per till line from twelve categories with a regression forest:
    errors per split; scored test rows and top features are written."""
    return _metrics(spark, train(spark, source_dir, "pos_forest"))


def inventory_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per supply record with a regression forest: errors per split;
    scored test rows and top features are written."""
    return _metrics(spark, train(spark, source_dir, "inventory_forest"))


def pos_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least squares of units per line on the POS categories and Quantity:
    R2 and MAE per split; all weights are written."""
    return _metrics(spark, train(spark, source_dir, "pos_linear")).drop("rmse")


def pos_linear_no_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """The POS least-squares model without Quantity among its features."""
    return _metrics(spark, train(spark, source_dir, "pos_linear_no_label"))


def inventory_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least squares of units sold on supply categories, costs and volumes."""
    return _metrics(spark, train(spark, source_dir, "inventory_linear"))


def forest_feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every slot of the supply forest with its share of impurity reduction."""
    return spark.read.parquet(f"{reports(spark, source_dir, 'inventory_forest')}/importances")


def linear_feature_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every slot of the supply linear model with its weight and rank."""
    return read_report_csv(spark, f"{reports(spark, source_dir, 'inventory_linear')}/weights_csv", WEIGHT_REPORT_SCHEMA)


def linear_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intercept and coefficient vector of the supply linear model."""
    return spark.read.parquet(f"{reports(spark, source_dir, 'inventory_linear')}/parameters")


def forecast_error_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """The POS forest's test error per region."""
    test = read_predictions(spark, source_dir)
    e = F.col("prediction") - F.col(POS_LABEL)
    return test.groupBy("Region").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                                      F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e).alias("bias"))


def supply_error_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supply forest's test error per supply category: where units-sold
    forecasts along the supply chain are weakest."""
    test = spark.read.parquet(f"{reports(spark, source_dir, 'inventory_forest')}/test_predictions")
    e = F.col("prediction") - F.col(SUPPLY_LABEL)
    return test.groupBy("Category").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                                        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e).alias("bias"))


EXPORT_COLUMNS = ["Category", "StoreID", "SupplierID", "LocationID", "Region", "State", "Zip",
                  "ProductName", "prediction"]


def export_predictions_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supply forest's test predictions with identifying columns, as CSV."""
    test = spark.read.parquet(f"{reports(spark, source_dir, 'inventory_forest')}/test_predictions")
    path = output_path(spark, source_dir, "models/inventory_forest/test_predictions_csv")
    return write_csv(test.select(*EXPORT_COLUMNS), path)


def read_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved POS forest test predictions, read back for review."""
    return spark.read.parquet(f"{reports(spark, source_dir, 'pos_forest')}/test_predictions")


WEIGHT_REPORT_SCHEMA = "idx int, name string, weight double, rank int"
IMPORTANCE_REPORT_SCHEMA = "idx int, name string, score double"


def chart_series(spark: SparkSession, report_path: str, schema: str, value: str,
                 exclude: tuple[str, ...] = ()) -> DataFrame:
    """(name, value) pairs behind a bar chart of a saved weight or importance
    report, highest value first, leaving out the slots named in ``exclude``."""
    saved = read_report_csv(spark, report_path, schema)
    if exclude:
        saved = saved.where(~F.col("name").isin(list(exclude)))
    return saved.orderBy(F.col(value).desc(), "idx").select("name", value)


def weight_chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """(name, weight) pairs behind the POS linear weight chart, re-read from
    the saved report, without the label's own weight."""
    saved = reports(spark, source_dir, "pos_linear")
    return chart_series(spark, f"{saved}/weights_csv", WEIGHT_REPORT_SCHEMA, "weight", exclude=(POS_LABEL,))


def importance_chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """(name, score) pairs behind the supply forest importance chart, re-read
    from the saved top-20 report."""
    saved = reports(spark, source_dir, "inventory_forest")
    return chart_series(spark, f"{saved}/top_features_csv", IMPORTANCE_REPORT_SCHEMA, "score")
