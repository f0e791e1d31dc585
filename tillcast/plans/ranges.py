"""Ranges around request forecasts that the units sold rarely leave.

The served model forecasts sales that it was not trained on. Sales with like forecasts
form a group, and each group gets the narrowest range that holds nine in ten of its
quantities. A request takes the range of the group that its own forecast falls in, so
requests for unknown stores or products get one too.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import output_path
from tillcast.plans.features import POS_LABEL
from tillcast.plans.prepare import raw
from tillcast.plans.serving import forecaster_sales, request_features, saved_forecaster, score_requests
from tillcast.sources.copies import Copies

GROUPS = 10
COVERED = 90


def forecast_group(edges: list[float], prediction: Column) -> Column:
    """Number of the last of the rising ``edges`` that ``prediction`` reaches, the first at least."""
    return F.greatest(F.lit(1), sum((F.when(prediction >= e, 1).otherwise(0) for e in edges), F.lit(0)))


def quantity_ranges(scored: DataFrame, edges: list[float], covered: int = COVERED) -> DataFrame:
    """``low`` and ``high`` per group of forecasts: of the ranges between two percentiles that
    hold ``covered`` percent of the quantities, the narrowest."""
    starts = range(0, 100 - covered + 1)
    counts = scored.groupBy(forecast_group(edges, F.col("prediction")).alias("group"), POS_LABEL).agg(F.count("*").alias("n"))
    ends = counts.groupBy("group").agg(
        F.percentile(POS_LABEL, [s / 100 for s in starts], F.col("n")).alias("lows"),
        F.percentile(POS_LABEL, [(s + covered) / 100 for s in starts], F.col("n")).alias("highs"))
    ranges = F.zip_with("lows", "highs", lambda a, b: F.struct(
        (F.ceil(b) - F.floor(a)).alias("width"), F.floor(a).cast("double").alias("low"), F.ceil(b).cast("double").alias("high")))
    return ends.select("group", F.array_min(ranges).alias("r")).select("group", "r.low", "r.high")


def add_ranges(forecasts: DataFrame, scored: DataFrame) -> DataFrame:
    """``forecasts`` with ``low`` and ``high``, learned from ``scored`` sales."""
    edges = scored.agg(F.percentile_approx("prediction", [i / GROUPS for i in range(GROUPS)], 10_000)).first()[0]
    edges = sorted(set(edges or []))
    # At most one row for each edge, so the ranges always fit a broadcast.
    ranged = forecasts.withColumn("group", forecast_group(edges, F.col("prediction"))).join(
        F.broadcast(quantity_ranges(scored, edges)), "group", "left")
    return ranged.select("RequestID", "prediction", F.least("low", "prediction").alias("low"),
                         F.greatest("high", "prediction").alias("high"))


def forecast_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each request's forecast with the range that should hold nine in ten sales like it."""
    model = PipelineModel.load(saved_forecaster(spark, source_dir))
    unseen = forecaster_sales(spark, source_dir).where(F.col("split") == "test")
    # Both the groups and their ranges read the scored sales, so they are written once.
    scored = Copies(spark, output_path(spark, source_dir, "models/pos_forecaster/unseen")).replace_table(
        model.transform(unseen).select("prediction", POS_LABEL))
    forecasts = score_requests(model, request_features(spark, source_dir, raw(spark, source_dir, "forecast_requests")))
    return add_ranges(forecasts, scored)
