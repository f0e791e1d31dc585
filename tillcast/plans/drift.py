"""How far new sales have moved from those that the served model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.plans.features import POS_CATEGORICALS, POS_LABEL
from tillcast.plans.prepare import enriched_sales


def drift(old: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: the levels of ``new``, those that ``old`` lacks with their share of the
    new rows, and half the summed difference of all levels' shares (0: alike, 1: disjoint).

    Null is a level. Shares are null if either side has no rows. Both shares are whole
    numbers over one denominator, so rounding never puts the unseen share above the distance.
    """
    def levels(rows: DataFrame, is_new: int) -> DataFrame:
        return rows.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level"))
                                               for f in features])).alias("f"), F.lit(is_new).alias("is_new"))

    def exact(count: str):
        return F.col(count).cast("decimal(18,0)")

    counts = levels(old, 0).unionAll(levels(new, 1)).groupBy("f.feature", "f.level").agg(
        F.count_if(F.col("is_new") == 0).alias("o"), F.count_if(F.col("is_new") == 1).alias("n"))
    totals = counts.groupBy("feature").agg(F.sum("o").alias("old_rows"), F.sum("n").alias("new_rows"))
    unseen = (F.col("o") == 0) & (F.col("n") > 0)
    # One row per feature, so the totals always fit a broadcast.
    measured = counts.join(F.broadcast(totals), "feature").groupBy("feature", "old_rows", "new_rows").agg(
        F.count_if(F.col("n") > 0).alias("levels"), F.count_if(unseen).alias("unseen_levels"),
        F.sum(F.when(unseen, F.col("n")).otherwise(0)).alias("unseen"),
        F.sum(F.abs(exact("n") * exact("old_rows") - exact("o") * exact("new_rows"))).cast("double").alias("moved"))
    whole = (exact("old_rows") * exact("new_rows") * 2).cast("double")
    known = (F.col("old_rows") > 0) & (F.col("new_rows") > 0)
    names = old.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(measured, "feature", "left").select(
        "feature", F.coalesce("levels", F.lit(0)).alias("levels"), F.coalesce("unseen_levels", F.lit(0)).alias("unseen_levels"),
        F.when(known, (exact("unseen") * exact("old_rows") * 2).cast("double") / whole).alias("unseen_share"),
        F.when(known, F.col("moved") / whole).alias("distance"))


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of the sales forest's features and of the quantity since the model's training
    data, to decide when to retrain."""
    return drift(enriched_sales(spark, source_dir), enriched_sales(spark, source_dir, "later_pos"),
                 [*POS_CATEGORICALS, POS_LABEL])
