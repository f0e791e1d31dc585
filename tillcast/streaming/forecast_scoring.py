"""Continuous scoring of forecast requests with a saved POS model.

The model is loaded once; each request is enriched by a stream-static left
join to one row per store and scored row by row, so the result does not
depend on batch boundaries. The Parquet file sink and the checkpoint give
exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.config import output_path
from tillcast.plans.serving import FORECAST_COLUMNS, request_features, saved_forecaster, score_requests
from tillcast.streaming.sources import landing_pattern, read_stream


def start_forecast_scoring(spark: SparkSession, source_dir: str, requests: DataFrame, model_path: str,
                           sink_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    model = PipelineModel.load(model_path)
    scored = score_requests(model, request_features(spark, source_dir, requests))
    writer = (scored.writeStream.format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def forecast_stream_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the request stream with the saved POS forecaster; return the sink.

    A restart goes on with the model as saved, so all requests of a stream are
    scored alike until someone saves another; one is trained only if there is none.
    """
    base = output_path(spark, source_dir, "stream/forecast_scoring")
    model_path = saved_forecaster(spark, source_dir, any_age=True)
    requests = read_stream(spark, landing_pattern(source_dir, "forecast_requests"), "forecast_requests")
    start_forecast_scoring(spark, source_dir, requests, model_path, f"{base}/table",
                           f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table").select(*FORECAST_COLUMNS)
