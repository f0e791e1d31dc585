"""Required-value filters and key-based deduplication.

Deduplication is an aggregation, not a window: each key keeps the minimum of
a struct that starts with the ordering columns (each preceded by a null flag,
so nulls sort last) and carries the rest of the row. Spark computes that
minimum partially on the map side, so a key held by millions of copies is
reduced inside every input task before the shuffle and never gathers in one
task. The survivor is deterministic: it does not depend on input order or
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.config import checkpoint_dir
from tillcast.specs import TableSpec


def present(c: str, dtype: T.DataType | None = None) -> Column:
    """True when the value is neither null nor a floating NaN."""
    cond = F.col(c).isNotNull()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        cond = cond & ~F.isnan(F.col(c))
    return cond


def all_present(df: DataFrame, cols: Sequence[str]) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return reduce(lambda a, b: a & b, [present(c, types.get(c)) for c in cols], F.lit(True))


def require(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``cols``. Written as plain ``IS NOT NULL``
    conjuncts so the filter is pushed into the Parquet scan."""
    return df.where(all_present(df, cols)) if cols else df


def _orderable(kind: T.DataType) -> bool:
    if isinstance(kind, T.StructType):
        return all(_orderable(f.dataType) for f in kind.fields)
    if isinstance(kind, T.ArrayType):
        return _orderable(kind.elementType)
    return not isinstance(kind, (T.MapType, T.VariantType))


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``key``: the first in ascending ``order`` with nulls
    last, ties broken by the remaining columns. Columns keep their order."""
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.select(*key).distinct()
    order = [c for c in order if c not in key]
    # Maps cannot be ordered, so they only travel with the row that is kept.
    carried = [c for c in rest if c not in order and not _orderable(df.schema[c].dataType)]
    tail = [c for c in rest if c not in order and c not in carried]
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"__null{i}"), F.col(c).alias(f"__ord{i}")]
    fields += [F.col(c).alias(f"__rest{j}") for j, c in enumerate(tail)]
    pick = F.min(F.struct(*fields)) if not carried else F.min_by(
        F.struct(*fields, *[F.col(c).alias(f"__map{j}") for j, c in enumerate(carried)]),
        F.struct(F.lit(0), *fields))
    # String minima aggregate by sorting; a leading 64-bit hash of the key
    # gives the sorter a nearly unique prefix, so rows rarely need full
    # comparisons of the key text. Groups are the same as by the key alone.
    picked = (df.groupBy(F.xxhash64(*key).alias("__h"), *key)
              .agg(pick.alias("__pick")))
    source = {c: F.col(f"__pick.__ord{i}") for i, c in enumerate(order)}
    source.update({c: F.col(f"__pick.__rest{j}") for j, c in enumerate(tail)})
    source.update({c: F.col(f"__pick.__map{j}") for j, c in enumerate(carried)})
    return picked.select(*[(F.col(c) if c in key else source[c]).alias(c) for c in df.columns])


def clean(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's required-value filter followed by its deduplication."""
    return keep_first(require(df, spec.required), spec.key, spec.keep_order)


def cleaning_count_row(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row (table_name, raw, non_null, deduped) for a raw input.

    One scan and one shuffle: rows are counted per (passes filter, key) with
    partial aggregation, then summed.
    """
    flagged = df.select(all_present(df, spec.required).alias("__ok"), *spec.key)
    per_key = flagged.groupBy("__ok", *spec.key).agg(F.count(F.lit(1)).alias("__c"))
    return per_key.agg(
        F.coalesce(F.sum("__c"), F.lit(0)).cast("bigint").alias("raw"),
        F.coalesce(F.sum(F.when(F.col("__ok"), F.col("__c"))), F.lit(0)).cast("bigint").alias("non_null"),
        F.count_if(F.col("__ok")).cast("bigint").alias("deduped"),
    ).select(F.lit(spec.name).alias("table_name"), "raw", "non_null", "deduped")


def quarantine(pos: DataFrame, spec: TableSpec, calendar: dict[str, Column]) -> DataFrame:
    """Every till line that cleaning drops or cannot date, with its reason.

    Reasons, first that applies: 'missing_required', 'duplicate' (not the
    kept row of its key), 'bad_date', 'bad_time'. Each row is tagged with an
    id right after the scan; the kept id per key comes from the same partial
    aggregation as :func:`keep_first`, and rows are matched back by id, which
    spreads evenly however skewed the key is.
    """
    cols = pos.columns
    # The ids are written with the rows, so every later step reads the same ones.
    checkpoint_dir(pos.sparkSession)
    tagged = pos.withColumn("__rid", F.monotonically_increasing_id()).checkpoint()
    ok = all_present(tagged, spec.required)
    order = [c for c in spec.keep_order]
    tail = [c for c in cols if c not in spec.key and c not in order and _orderable(pos.schema[c].dataType)]
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"__null{i}"), F.col(c).alias(f"__ord{i}")]
    fields += [F.col(c).alias(f"__rest{j}") for j, c in enumerate(tail)]
    fields.append(F.col("__rid"))
    kept = (tagged.where(ok).groupBy(F.xxhash64(*spec.key).alias("__h"), *spec.key)
            .agg(F.min(F.struct(*fields)).getField("__rid").alias("__rid"))
            .withColumn("__kept", F.lit(True)))
    labelled = tagged.join(kept.select("__rid", "__kept"), "__rid", "left")
    reason = (F.when(~ok, F.lit("missing_required"))
              .when(F.col("__kept").isNull(), F.lit("duplicate"))
              .when(calendar["dateInFormat"].isNull(), F.lit("bad_date"))
              .when(calendar["T"].isNull(), F.lit("bad_time")))
    return (labelled.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*cols, "reason"))
