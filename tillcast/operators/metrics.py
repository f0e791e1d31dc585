"""Regression error measures as one grouped aggregation.

R2 = 1 - mean(e^2) / population variance of the label (null when the label
is constant), MAE = mean |e|, RMSE = sqrt(mean(e^2)), with e = label -
prediction. One pass computes all of them for every split at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction",
                       by: str | list[str] = "split", rmse: bool = True) -> DataFrame:
    by = [by] if isinstance(by, str) else list(by)
    e = F.col(label).cast("double") - F.col(prediction)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("__mse"), F.avg(F.abs(e)).alias("mae"),
        F.var_pop(F.col(label).cast("double")).alias("__var"))
    cols = [*by, "n",
            F.when(F.col("__var") > 0, 1 - F.col("__mse") / F.col("__var")).alias("r2"), "mae"]
    if rmse:
        cols.append(F.sqrt("__mse").alias("rmse"))
    return agg.select(*cols)
