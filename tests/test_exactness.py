"""Text, clocks, ties and stops that must not change a result. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tillcast.operators.cleaning import clean
from tillcast.plans import incremental, sales
from tillcast.sources.sinks import read_report_csv, write_csv, write_report_csv
from tillcast.specs import POS
from tillcast.streaming.pos_ingest import read_ingested, start_pos_ingest

COLUMNS = "StoreID bigint, SKU string, Category string, Quantity int, Date string, Time string, LoadedAt timestamp_ntz"


def line(store, category, landed, date="2023-03-01", time="10:00"):
    return (store, "S1", category, 1, date, time, landed)


def test_csv_keeps_text_as_it_is(spark, scratch_dir):
    names = ["  padded ", 'a "quoted", name', "two\nlines", "back\\slash", "\ttab"]
    df = spark.createDataFrame([(n, 1.0) for n in names], "name string, score double")
    assert {r["name"] for r in write_csv(df, f"{scratch_dir}/a").collect()} == set(names)
    write_report_csv(df, f"{scratch_dir}/b", ["name"])
    assert {r["name"] for r in read_report_csv(spark, f"{scratch_dir}/b", df.schema).collect()} == set(names)


def test_lag_ignores_the_session_time_zone(spark, scratch_dir):
    # Clocks in New York went forward on 12 March 2023.
    rows = [line(1, "A", dt.datetime(2023, 3, 12, 12), "2023-03-11", "12:00")]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch_dir}/pos.parquet")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sales.late_pos_rows(spark, scratch_dir).first()
        assert (got["bucket"], got["max_lag_hours"]) == ("1d_7d", 24.0)
        assert sales.late_lines_by_store(spark, scratch_dir, 23.5).first()["late_lines"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cleaning_carries_a_map_column(spark):
    at = dt.datetime(2023, 3, 1, 11)
    df = spark.createDataFrame([(*line(1, "B", at), {"k": "b"}), (*line(1, "A", at), {"k": "a"})],
                               COLUMNS + ", extra map<string,string>")
    assert [(r["Category"], r["extra"]) for r in clean(df, POS).collect()] == [("A", {"k": "a"})]


def test_stream_ties_do_not_depend_on_batches(spark, scratch_dir):
    at = dt.datetime(2023, 3, 1, 11)
    schema = spark.createDataFrame([], COLUMNS).schema
    for i, rows in enumerate([[line(1, "B", at), line(2, None, at)], [line(1, "A", at), line(2, "C", at)],
                              [line(1, "0", at + dt.timedelta(1))]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/in")
        start_pos_ingest(stream, f"{scratch_dir}/table", f"{scratch_dir}/state").awaitTermination()
    got = {r["StoreID"]: r["Category"] for r in read_ingested(spark, f"{scratch_dir}/table").collect()}
    assert got == {1: "A", 2: "C"}


def test_rollup_survives_a_stop_and_takes_up_late_lines(spark, scratch_dir, monkeypatch):
    at = dt.datetime(2023, 3, 1, 11)
    morning = spark.createDataFrame([line(1, "A", at), line(2, "A", at)], COLUMNS)
    with monkeypatch.context() as m:
        # The run stops after its rollup is written and before its ledger entry.
        m.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        try:
            incremental.update_daily_rollup(morning, scratch_dir)
        except RuntimeError:
            pass
    table = incremental.update_daily_rollup(morning, scratch_dir)
    assert sum(r["lines"] for r in table.collect()) == 2
    later = morning.union(spark.createDataFrame([line(3, "A", at + dt.timedelta(hours=5))], COLUMNS))
    for _ in range(2):
        table = incremental.update_daily_rollup(later, scratch_dir)
        assert sum(r["lines"] for r in table.collect()) == 3


def test_catching_up_reads_each_line_once(spark, scratch_dir):
    days = [dt.datetime(2023, 3, d, 11) for d in (1, 2, 4, 5)]
    # Each day brings a line of its own, the first day's line again and a line without a date.
    rows = [x for i, day in enumerate(days)
            for x in (line(i, "A", day), line(0, "B", day), line(i, "A", day, "N/A"))]
    read = spark.sparkContext.accumulator(0)

    def counted(sku):
        read.add(1)
        return sku

    lines = spark.createDataFrame(rows, COLUMNS).withColumn("SKU", F.udf(counted, "string").asNondeterministic()("SKU"))
    table = incremental.update_daily_rollup(lines, scratch_dir, slices_per_run=1)
    assert read.value == len(rows)
    assert sorted(map(tuple, table.collect())) == [(i, "S1", "2023-03-01", 1, 1) for i in range(4)]
    assert spark.read.parquet(f"{scratch_dir}/ledger").select("run").distinct().count() == 4


def test_catching_up_goes_on_after_a_stop_between_merges(spark, scratch_dir, monkeypatch):
    lines = spark.createDataFrame([line(s, "A", dt.datetime(2023, 3, d, 11)) for s, d in ((1, 1), (2, 2), (1, 3), (3, 3), (2, 4))], COLUMNS)
    merge_run, runs = incremental._merge_run, []

    def stops_at_the_second(*args):
        runs.append(args)
        if len(runs) == 2:
            raise RuntimeError("stopped")
        merge_run(*args)

    with monkeypatch.context() as m:
        m.setattr(incremental, "_merge_run", stops_at_the_second)
        try:
            incremental.update_daily_rollup(lines, scratch_dir, slices_per_run=1)
        except RuntimeError:
            pass
    assert len(incremental.pending_slices(lines, scratch_dir)) == 3
    table = incremental.update_daily_rollup(lines, scratch_dir, slices_per_run=2)
    assert sorted((r["StoreID"], r["lines"]) for r in table.collect()) == [(1, 1), (2, 1), (3, 1)]


def test_days_without_usable_lines_are_done_too(spark, scratch_dir):
    lines = spark.createDataFrame([line(None, "A", dt.datetime(2023, 3, 1, 11)), line(1, "A", dt.datetime(2023, 3, 2, 11), "N/A")], COLUMNS)
    for _ in range(2):
        assert incremental.update_daily_rollup(lines, scratch_dir, slices_per_run=1).count() == 0
        assert incremental.pending_slices(lines, scratch_dir) == []
    more = lines.union(spark.createDataFrame([line(1, "A", dt.datetime(2023, 3, 3, 11))], COLUMNS))
    assert incremental.update_daily_rollup(more, scratch_dir).count() == 1
