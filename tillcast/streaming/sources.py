"""Streaming readers for landing folders of till lines and forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.tables import conform
from tillcast.specs import ALL_TABLES


def landing_pattern(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """A file pattern for the landed files of table ``name`` in ``source_dir``
    (the stream source reads folders and patterns, not single files)."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}*"


def read_stream(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files landing at ``path`` with the declared types of
    table ``name``. Files are taken oldest first."""
    spec = ALL_TABLES[name]
    reader = spark.readStream.format(fmt).schema(spec.schema).option("latestFirst", "false")
    if fmt == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.load(path), spec)
