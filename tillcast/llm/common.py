"""Helpers shared by the text operators: reading tables, mapping rows in Arrow
batches and writing shared intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.config import checkpoint_dir
from tillcast.sources.tables import table_path

#: Folders that :func:`staged` has written within the innermost :func:`scratch` block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder holding ``<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def map_rows(df: DataFrame, columns: Sequence[str], schema: str,
             start: Callable[[], Callable[..., Iterable[tuple]]], finish: bool = False) -> DataFrame:
    """Map each row of ``df`` to any number of rows, a batch of rows at a time.

    ``start`` is called once per task and returns the function that gets the
    values of ``columns`` and yields tuples in the order of ``schema``. With
    ``finish`` it is called once more after the last row, with nulls.
    Output is cut into batches of about 16 MB, so one long row never holds up
    the memory of many.
    """
    kinds = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = start()

        def rows() -> Iterator[Iterator[tuple]]:
            for batch in batches:
                yield zip(*(_values(column) for column in batch.columns))
            if finish:
                yield iter([(None,) * len(columns)])

        for batch in rows():
            out, held = [], 0
            for values in batch:
                for row in f(*values):
                    out.append(row)
                    held += 64 + sum(len(v) for v in row if isinstance(v, (str, bytes)))
                    if held > 16 << 20:
                        yield as_batch(out, kinds)
                        out, held = [], 0
            if out:
                yield as_batch(out, kinds)

    return df.select(*columns).mapInArrow(run, schema)


def _values(column: pa.Array) -> Iterator:
    """Python values of a column; lists are converted one at a time."""
    return (v.as_py() for v in column) if pa.types.is_nested(column.type) else iter(column.to_pylist())


def as_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def saved(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder. Spark removes the files when the result
    is no longer used only if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared checkpoint
    folder and read back: later stages start from files that survive a lost
    executor, and read only the columns they need."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stage-{uuid.uuid4().hex}"
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the folders that :func:`staged` writes within this block when it ends, by
    success or error. Gives their list; a folder taken off it stays."""
    written: list[str] = []
    outer = _written.set(written)
    try:
        yield written
    finally:
        _written.reset(outer)
        for path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
