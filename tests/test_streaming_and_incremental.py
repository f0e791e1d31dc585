"""Streams and the incremental rollup give the batch answer whatever the
batch sizes, restart points and slice order."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from sqlcheck import canon
from tillcast.plans.incremental import merge_slices, pending_slices, update_daily_rollup
from tillcast.plans.prepare import raw
from tillcast.plans.sales import pos_daily_rollup
from tillcast.specs import POS
from tillcast.streaming.pos_ingest import POS_STREAM_INGEST_SQL, start_pos_ingest
from tillcast.streaming.sources import read_stream
from tillcast.streaming.windowed_units import hourly_partials, read_windowed_units, start_windowed_units

from sqlcheck import duck


def land_in_files(spark, source, folder, files=12):
    """Write the till lines into a landing folder as files in LoadedAt order,
    as a till upload would deliver them (test input)."""
    pos = raw(spark, source, "pos")
    ranked = pos.withColumn("__f", F.ntile(files).over(Window.orderBy("LoadedAt")))
    for i in range(1, files + 1):
        ranked.where(F.col("__f") == i).drop("__f").coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return [f"{folder}/part={i:03d}" for i in range(1, files + 1)]


def test_pos_ingest_stream_survives_restarts(spark, sf001, scratch_dir):
    parts = land_in_files(spark, sf001, f"{scratch_dir}/all")
    landing = f"{scratch_dir}/landing"
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    import shutil
    for stop_after in (3, 7, 12):
        for p in parts[:stop_after]:
            name = p.rsplit("/", 1)[1]
            shutil.copytree(p, f"{landing}/{name}", dirs_exist_ok=True)
        stream = read_stream(spark, f"{landing}/*/*.parquet", "pos", max_files_per_trigger=2)
        start_pos_ingest(stream, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink).select(*POS.columns)
    assert canon(got.collect()) == canon(duck(sf001).execute(POS_STREAM_INGEST_SQL).fetchall())


def test_windowed_stream_equals_batch(spark, sf001, scratch_dir):
    land_in_files(spark, sf001, f"{scratch_dir}/landing", files=5)
    stream = read_stream(spark, f"{scratch_dir}/landing/*/*.parquet", "pos", max_files_per_trigger=1)
    start_windowed_units(stream, f"{scratch_dir}/partials", f"{scratch_dir}/ckpt").awaitTermination()
    counted, late = read_windowed_units(spark, f"{scratch_dir}/partials")
    batch = hourly_partials(raw(spark, sf001, "pos"))
    want = batch.where(~F.col("late")).select("StoreID", "window_start", "lines", "units")
    assert canon(counted.collect()) == canon(want.collect())
    assert late.first()["late_lines"] == batch.where(F.col("late")).agg(F.sum("lines")).first()[0]


def test_incremental_rollup_any_order_and_rerun(spark, sf001, scratch_dir):
    lines = raw(spark, sf001, "pos")
    want = canon(pos_daily_rollup(spark, sf001).collect())
    days = pending_slices(lines, f"{scratch_dir}/a")
    merge_slices(lines, f"{scratch_dir}/a", days[len(days) // 2:])
    merge_slices(lines, f"{scratch_dir}/a", days[: len(days) // 3])
    table = update_daily_rollup(lines, f"{scratch_dir}/a", slices_per_run=50)
    assert canon(table.collect()) == want
    assert pending_slices(lines, f"{scratch_dir}/a") == []
    assert canon(update_daily_rollup(lines, f"{scratch_dir}/a").collect()) == want


def test_a_late_line_rewrites_one_month(spark, sf001, scratch_dir):
    import os
    lines, state = raw(spark, sf001, "pos"), f"{scratch_dir}/a"
    before = {tuple(r)[:3]: tuple(r)[3:] for r in update_daily_rollup(lines, state).collect()}
    runs = set(os.listdir(f"{state}/rollup"))
    # A made-up line of a past month that lands after all others.
    late = spark.createDataFrame([(1, "SKU-late", "Dairy", 3, "2022-05-06", "08:00")],
                                 "StoreID bigint, SKU string, Category string, Quantity int, Date string, Time string")
    after = update_daily_rollup(lines.unionByName(late.withColumn("LoadedAt", F.lit("2024-02-01 10:00:00").cast("timestamp_ntz"))), state)
    new, = set(os.listdir(f"{state}/rollup")) - runs
    assert [d for d in os.listdir(f"{state}/rollup/{new}") if d.startswith("month=")] == ["month=2022-05"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in after.collect()} == before | {(1, "SKU-late", "2022-05-06"): (1, 3)}
