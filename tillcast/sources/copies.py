"""Published results that stay whole while a new version is written.

A result has two copies. Readers use the last one committed; a run writes the other and
then commits it by adding one entry to a small log, which Spark's writer does at once or
not at all. A stop at any point leaves the committed copy as it was, and no more than
two copies are ever kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.tables import read_parquet_if_present, table_path

LOG = "number long, copy string, inputs string"


class Copies:
    """The two copies of the result at ``base``."""

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark, self.base = spark, base

    def _last(self):
        log = read_parquet_if_present(self.spark, f"{self.base}/commits")
        return log.orderBy(F.desc("number")).first() if log is not None else None

    def current(self, inputs: str | None = None) -> str | None:
        """Path of the committed copy, or None if there is none. With ``inputs``, only a
        copy that was made from these counts."""
        last = self._last()
        return f"{self.base}/{last['copy']}" if last and inputs in (None, last["inputs"]) else None

    def replace(self, write: Callable[[str], object], inputs: str = "") -> str:
        """Let ``write`` fill the copy that nobody reads, then commit it; its path."""
        last = self._last()
        number, copy = (last["number"] + 1, "ba"[last["copy"] == "b"]) if last else (1, "a")
        write(f"{self.base}/{copy}")
        (self.spark.createDataFrame([(number, copy, inputs)], LOG).coalesce(1)
         .write.mode("append").parquet(f"{self.base}/commits"))
        return f"{self.base}/{copy}"

    def replace_table(self, df: DataFrame, inputs: str = "") -> DataFrame:
        """Write ``df`` as Parquet, commit it and read it back."""
        return self.spark.read.parquet(self.replace(lambda path: df.write.mode("overwrite").parquet(path), inputs))


def input_state(spark: SparkSession, source_dir: str, names: Sequence[str], fmt: str = "parquet") -> str:
    """A short text that changes when any file of the named input tables does. Only file
    names, sizes and times are read."""
    files = spark.read.format("binaryFile").load([table_path(source_dir, n, fmt) for n in names])
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}:{row[1]}"
