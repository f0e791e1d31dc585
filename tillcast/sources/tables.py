"""Readers that apply the declared types by column name.

Files may hold the known columns in any order, with other types, and with
extra columns. Known columns are cast to their declared type by name (a value
that does not convert becomes null), missing known columns are added as nulls
and extra columns pass through unchanged after the known ones. Nothing is
inferred by sampling the data, so loading costs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.specs import ALL_TABLES, TableSpec


def _convert(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    if isinstance(source, T.StringType) and isinstance(target, T.IntegralType):
        # '3.0' is a valid count, so text goes through a decimal first;
        # a fractional value does not convert.
        dec = F.trim(c).try_cast("decimal(38,6)")
        return F.when(dec == F.floor(dec), dec.try_cast(target))
    if isinstance(source, T.StringType):
        return F.trim(c).try_cast(target) if not isinstance(target, T.StringType) else c
    return c.try_cast(target)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Give ``df`` the declared columns of ``spec`` first, extras after."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in spec.schema.fields:
        if f.name in present:
            cols.append(_convert(F.col(f.name), present[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extras = [F.col(n) for n in df.columns if n not in spec.columns]
    return df.select(*cols, *extras)


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, spec: TableSpec, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read one input table with its declared types.

    CSV is read as text by header (no schema inference pass) and converted by
    name, so a Zip such as ``02134`` keeps its leading zero.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return conform(reader.load(path), spec)


def read_input(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the table ``name`` from a folder holding ``<name>.<fmt>``."""
    return read_table(spark, table_path(source_dir, name, fmt), ALL_TABLES[name], fmt)


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written
    there yet. Any other read error is raised."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if (e.getCondition() or "") == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(e):
            return None
        raise
