import datetime as dt

from pyspark.sql import functions as F

from tillcast.functions.calendar import add_calendar, daypart_label, month_label, quarter_label

CAL = ["dateInFormat", "Day", "Year", "Month", "Qtr", "Mon", "T", "H", "HourOfDay", "DayOfWeek"]


def calendar_of(spark, date, time):
    df = spark.createDataFrame([(date, time)], "Date string, Time string")
    return add_calendar(df).select(*CAL).first()


def test_full_example(spark):
    r = calendar_of(spark, "2023-09-05", "2023-09-05 14:30:00")
    assert tuple(r) == ("2023-09-05", 5, "2023", "09", "Q3", "Sept", "14:30:00", 14, "Afternoon", "Tue")


def test_bare_clock_and_other_date_layout(spark):
    r = calendar_of(spark, "9/5/2023", "14:30")
    assert r["H"] == 14 and r["T"] == "14:30:00"
    assert all(r[c] is None for c in ["dateInFormat", "Day", "Year", "Month", "Qtr", "Mon", "DayOfWeek"])


def test_fraction_dropped_and_date_inside_time_ignored(spark):
    r = calendar_of(spark, "2023-01-02", "2020-12-31 23:59:58.123")
    assert r["T"] == "23:59:58" and r["HourOfDay"] == "Night" and r["dateInFormat"] == "2023-01-02"


def test_bad_values_give_null(spark):
    for date, time in [("N/A", "--:--:--"), ("", "24:00:00"), ("2023-02-30", "7:05:00"),
                       (" 2023-01-05", "14:30:00.5"), (None, None), ("2023-1-5", "ab:cd")]:
        r = calendar_of(spark, date, time)
        assert r["dateInFormat"] is None and r["T"] is None and r["HourOfDay"] is None, (date, time)


def test_text_is_checked_to_its_end(spark):
    r = calendar_of(spark, "2024-02-29\n", "14:30:00\n")
    assert r["dateInFormat"] is None and r["T"] is None
    assert calendar_of(spark, "1582-10-10", "2023-99-99 00:00:59")["DayOfWeek"] == dt.date(1582, 10, 10).strftime("%a")


def test_calendar_formats_no_value(spark):
    df = spark.createDataFrame([("2023-09-05", "14:30")], "Date string, Time string")
    plan = add_calendar(df)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "rlike" in plan and "date_format" not in plan and "gettimestamp" not in plan


def test_month_and_quarter_labels(spark):
    df = spark.createDataFrame([(m,) for m in [0, 1, 9, 12, 13, None]], "m int")
    got = [tuple(r) for r in df.select(month_label(F.col("m")), quarter_label(F.col("m"))).collect()]
    assert got == [(None, None), ("Jan", "Q1"), ("Sept", "Q3"), ("Dec", "Q4"), (None, None), (None, None)]


def test_daypart_boundaries(spark):
    hours = [6, 10, 11, 13, 14, 18, 19, 22, 23, 0, 5, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(daypart_label(F.col("h"))).collect()]
    assert got == ["Morning", "Morning", "Mid Day", "Mid Day", "Afternoon", "Afternoon", "Evening",
                   "Evening", "Night", "Night", "Night", None]


def test_calendar_has_no_python_evaluation(spark, sf001):
    from tillcast.plans.prepare import dated_sales
    plan = dated_sales(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
