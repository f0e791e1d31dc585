"""Keep the daily store and product sales table current as till lines land.

Lines are cut into slices by the calendar day they landed (LoadedAt). A run
processes the slices not yet in its ledger: a sale key counts once, in the
first slice that brings it (keys of earlier slices are kept in a key table);
the new keys' dated lines are summed per StoreID, SKU and sale day and
merged into the rollup table: existing keys add their lines and units, new
keys are inserted. When several runs follow each other to catch up, the lines
are read once for all of them and each run gets the keys of its own slices.
The rollup is kept by month of sale, and a run reads and
writes only the months that its new lines touch. It writes them and its keys
to folders of its own; one ledger entry, written last, makes both valid and
names the months. A run that stops anywhere before that leaves no trace in
later results and is redone. A slice
is taken up again when more lines have landed on its day. The result equals
the rollup of the whole table in any processing order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import output_path
from tillcast.functions.calendar import sale_date
from tillcast.operators.cleaning import require
from tillcast.plans.prepare import raw
from tillcast.sources.tables import read_parquet_if_present
from tillcast.specs import POS
from tillcast.streaming.pos_ingest import on_same_dates

ROLLUP_KEY = ["StoreID", "SKU", "dateInFormat"]
ROLLUP = "StoreID bigint, SKU string, dateInFormat string, lines bigint, units bigint"
KEYS = "StoreID bigint, SKU string, Quantity int, Date string, Time string, run string"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return read_parquet_if_present(spark, path)


def _rollup(spark: SparkSession, state_dir: str, months: list[str] | None = None) -> DataFrame:
    """The rollup, or some of its months, each as the last ledger entry that names
    it made it valid."""
    ledger = _read_or_none(spark, f"{state_dir}/ledger")
    paths = []
    if ledger is not None:
        valid = ledger.select("run", "processed_at", F.explode("months").alias("month"))
        if months is not None:
            valid = valid.where(F.col("month").isin(months))
        # One row for each month of sales.
        valid = valid.groupBy("month").agg(F.max_by("run", F.struct("processed_at", "run")).alias("run"))
        paths = [f"{state_dir}/rollup/{r['run']}/month={r['month']}" for r in valid.collect()]
    return spark.read.schema(ROLLUP).parquet(*paths) if paths else spark.createDataFrame([], ROLLUP)


def _landed(lines: DataFrame) -> DataFrame:
    """How many lines each landing day has brought."""
    return lines.groupBy(F.to_date("LoadedAt").alias("slice")).agg(F.count("*").alias("landed"))


def _pending(lines: DataFrame, state_dir: str) -> dict[dt.date, int]:
    """Landing days of which ``lines`` holds more lines than the ledger has recorded,
    in order, with their lines."""
    days = _landed(lines)
    ledger = _read_or_none(lines.sparkSession, f"{state_dir}/ledger")
    if ledger is not None:
        done = ledger.groupBy("slice").agg(F.max("landed").alias("done"))
        days = days.join(done, "slice", "left").where("done IS NULL OR landed > done")
    return dict(sorted((r["slice"], r["landed"]) for r in days.select("slice", "landed").collect()))


def pending_slices(lines: DataFrame, state_dir: str) -> list:
    """The landing days that a run would take up."""
    return list(_pending(lines, state_dir))


def _store_new_keys(lines: DataFrame, state_dir: str, last_days: dict[str, dt.date], slices: list) -> None:
    """Store the sale keys that the given landing days bring first, each with the run
    that takes up its first day. ``last_days`` holds the runs in order with the last
    day of each. However many runs there are, the lines are deduplicated once.

    Keys of earlier runs count only if the ledger holds the run, so keys of a run
    that stopped never hide new ones. New keys are checked only against stored keys
    of the same sale dates.
    """
    spark = lines.sparkSession
    landed = lines.withColumn("slice", F.to_date("LoadedAt")).where(F.col("slice").isin(slices))
    landed = require(landed, POS.required).select(*POS.key, "slice")
    first = landed.groupBy(*POS.key).agg(F.min("slice").alias("slice"))
    ledger = _read_or_none(spark, f"{state_dir}/ledger")
    if ledger is not None:
        seen = spark.read.schema(KEYS).parquet(f"{state_dir}/keys").join(ledger.select("run").distinct(), "run", "left_semi")
        first = first.join(on_same_dates(seen, landed), list(POS.key), "left_anti")
    run = F.coalesce(*[F.when(F.col("slice") <= day, F.lit(run)) for run, day in last_days.items()])
    first = first.select(*POS.key, run.alias("run"))
    if len(last_days) > 1:
        first = first.hint("rebalance", "run")  # else every task would write a small file for each run
    (first.sortWithinPartitions("run", "Date")
     .write.mode("append").partitionBy("run").parquet(f"{state_dir}/keys"))


def _merge_run(spark: SparkSession, state_dir: str, run: str, landed: dict[dt.date, int]) -> None:
    """Merge the stored keys of ``run`` into the rollup and enter its landing days,
    with their lines, in the ledger."""
    new = spark.read.schema(KEYS).parquet(f"{state_dir}/keys").where(F.col("run") == run)
    new = (new.withColumn("dateInFormat", F.date_format(sale_date(F.col("Date")), "yyyy-MM-dd"))
           .where(F.col("dateInFormat").isNotNull()))
    month = F.substring("dateInFormat", 1, 7).alias("month")
    months = sorted(r["month"] for r in new.select(month).distinct().collect())
    sold = new.select(*ROLLUP_KEY, F.lit(1).cast("bigint").alias("lines"), F.col("Quantity").cast("bigint").alias("units"))
    (_rollup(spark, state_dir, months).unionByName(sold).groupBy(*ROLLUP_KEY)
     .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
     .select(month, "*").hint("rebalance", "month")
     .write.partitionBy("month").parquet(f"{state_dir}/rollup/{run}"))
    (spark.createDataFrame([(day, n, run, months) for day, n in landed.items()],
                           "slice date, landed long, run string, months array<string>")
     .withColumn("processed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{state_dir}/ledger"))


def _merge(lines: DataFrame, state_dir: str, merges: list[dict[dt.date, int]]) -> None:
    """Merge landing days, given in order with their lines, one merge after the other.
    The days were counted before the lines are read: what lands meanwhile is taken up
    next time."""
    runs = {uuid.uuid4().hex: landed for landed in merges if landed}
    if runs:
        _store_new_keys(lines, state_dir, {run: max(landed) for run, landed in runs.items()},
                        [day for landed in merges for day in landed])
    for run, landed in runs.items():
        _merge_run(lines.sparkSession, state_dir, run, landed)


def merge_slices(lines: DataFrame, state_dir: str, slices: list) -> DataFrame:
    """Process the given landing days in one merge and return the rollup table."""
    days = _landed(lines).where(F.col("slice").isin(slices)).collect()
    _merge(lines, state_dir, [{r["slice"]: r["landed"] for r in days}])
    return _rollup(lines.sparkSession, state_dir)


def update_daily_rollup(lines: DataFrame, state_dir: str, slices_per_run: int | None = None) -> DataFrame:
    """Merge every pending landing day, ``slices_per_run`` days per merge
    (all at once by default), and return the rollup table."""
    todo = list(_pending(lines, state_dir).items())
    step = slices_per_run or max(len(todo), 1)
    _merge(lines, state_dir, [dict(todo[i:i + step]) for i in range(0, len(todo), step)])
    return _rollup(lines.sparkSession, state_dir)


def incremental_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily rollup kept current slice by slice (here a quarter of landing
    days per merge), then a rerun that finds nothing new."""
    state = output_path(spark, source_dir, "incremental/daily_rollup")
    lines = raw(spark, source_dir, "pos")
    update_daily_rollup(lines, state, slices_per_run=92)
    return update_daily_rollup(lines, state)
