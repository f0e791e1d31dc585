"""Writers for published tables and reports.

Each writer replaces earlier output at its path (a rerun never appends) and
returns the written data read back, which also cuts the lineage of whatever
was computed to produce it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T


#: Text comes back as it was: outer spaces, quotes and line breaks included.
EXACT_CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "escape": '"', "multiLine": "true"}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV files with a header and read them back with ``df``'s types.

    CSV holds only flat columns, so vector, array, map and struct columns
    are refused.
    """
    nested = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
              or f.dataType.typeName() == "vector"]
    if nested:
        raise ValueError(f"CSV cannot hold nested columns: {nested}")
    df.write.mode("overwrite").options(**EXACT_CSV).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**EXACT_CSV).csv(path)


def write_report_csv(report: DataFrame, path: str, order: Sequence) -> DataFrame:
    """Write a small ranked report as one CSV file with a header, rows in
    ``order``. Only for outputs of bounded size (feature reports): the rows
    meet in one task so that one file holds them in order."""
    (report.coalesce(1).sortWithinPartitions(*order)
     .write.mode("overwrite").options(**EXACT_CSV).csv(path))
    return report.sparkSession.read.schema(report.schema).options(**EXACT_CSV).csv(path)


def read_report_csv(spark, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.options(**EXACT_CSV)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def save_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Create or replace the named table ``name`` stored at ``path``."""
    df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
