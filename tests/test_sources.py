from pyspark.sql import functions as F

from tillcast.sources.sinks import write_csv
from tillcast.sources.tables import read_table
from tillcast.specs import LOCATIONS, POS


def test_csv_with_declared_types_and_extra_columns(spark, scratch_dir):
    path = f"{scratch_dir}/loc.csv"
    # Made-up places for this test.
    with open(path, "w") as f:
        f.write("Zip,LocationID,Location,Region,State,Country,Note\n02134,3.0,Åmot,East,MA,US,x\n00001,,B,W,CA,US,\n")
    df = read_table(spark, path, LOCATIONS, fmt="csv")
    assert df.columns == LOCATIONS.columns + ["Note"]
    rows = sorted(df.collect(), key=lambda r: r["Zip"])
    assert rows[0]["Zip"] == "00001" and rows[0]["LocationID"] is None
    assert rows[1]["Zip"] == "02134" and rows[1]["LocationID"] == 3 and rows[1]["Location"] == "Åmot"


def test_missing_known_columns_are_added_as_nulls(spark):
    df = spark.createDataFrame([(1, "A")], "StoreID int, SKU string")
    from tillcast.sources.tables import conform
    out = conform(df, POS)
    assert out.columns == POS.columns and out.schema["StoreID"].dataType.typeName() == "long"


def test_csv_round_trip_and_nested_refused(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a", 2.5)], "k bigint, s string, v double")
    back = write_csv(df, f"{scratch_dir}/out")
    assert back.collect() == df.collect()
    assert write_csv(df, f"{scratch_dir}/out").count() == 1
    try:
        write_csv(df.select(F.array("v").alias("a")), f"{scratch_dir}/bad")
        raise AssertionError("nested column accepted")
    except ValueError:
        pass


def test_jobs_read_csv_inputs(spark, sf001, scratch_dir):
    """A source folder of CSV files gives the same answer as Parquet files
    holding the same rows (CSV stores empty text as null, so both folders
    are built from the CSV content)."""
    from tillcast.plans import sales
    from tillcast.plans.prepare import raw
    from tillcast.sources.tables import read_table
    from tillcast.specs import ALL_TABLES
    for name in ("pos", "store", "locations"):
        raw(spark, sf001, name).write.option("header", "true").csv(f"{scratch_dir}/csv/{name}.csv")
        read_table(spark, f"{scratch_dir}/csv/{name}.csv", ALL_TABLES[name], fmt="csv") \
            .write.parquet(f"{scratch_dir}/pq/{name}.parquet")
    want = sorted((tuple(r) for r in sales.units_by_region_period_daypart(spark, f"{scratch_dir}/pq").collect()),
                  key=repr)
    spark.conf.set("spark.tillcast.inputFormat", "csv")
    try:
        got = sorted((tuple(r) for r in sales.units_by_region_period_daypart(spark, f"{scratch_dir}/csv").collect()),
                     key=repr)
    finally:
        spark.conf.unset("spark.tillcast.inputFormat")
    assert got == want and len(got) > 0


def test_chart_series_orders_and_excludes(spark, scratch_dir):
    from tillcast.plans.models import WEIGHT_REPORT_SCHEMA, chart_series
    # A made-up weight report.
    report = spark.createDataFrame([(0, "a", -9.0, 3), (1, "Quantity", 5.0, 1), (2, "b", 3.0, 2)],
                                   WEIGHT_REPORT_SCHEMA)
    report.coalesce(1).write.option("header", "true").csv(f"{scratch_dir}/w")
    got = [tuple(r) for r in chart_series(spark, f"{scratch_dir}/w", WEIGHT_REPORT_SCHEMA, "weight",
                                          exclude=("Quantity",)).collect()]
    assert got == [("b", 3.0), ("a", -9.0)]
