"""Calendar and time-of-day columns as native Spark expressions.

Everything here is a JVM-side expression, so the calendar step stays inside
whole-stage code generation: no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month labels used by the sales reports and models, January to December.
# September is written 'Sept'.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sept", "Oct", "Nov", "Dec")

# Parts of the day by inclusive hour range. Hours outside every range are 'Night'.
DAYPARTS = ((6, 10, "Morning"), (11, 13, "Mid Day"), (14, 18, "Afternoon"), (19, 22, "Evening"))
NIGHT = "Night"

WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# Java's $ also matches before a line break at the end; \z does not.
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME = (r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2} HH:MM:[0-5][0-9](?:\.[0-9]+)?|HH:MM(?::[0-5][0-9])?)\z"
        .replace("HH:MM", "(?:[01][0-9]|2[0-3]):[0-5][0-9]"))


def sale_date(date_text: Column) -> Column:
    """The date of strict ``yyyy-MM-dd`` text; anything else (other layouts,
    impossible days, padding) is null."""
    return F.when(date_text.rlike(DATE), date_text.try_cast("date"))


def clock_text(time_text: Column) -> Column:
    """The clock as ``HH:mm:ss`` text, or null when the value is not a time.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with an optional fraction (dropped), or a
    bare ``HH:mm:ss`` or ``HH:mm`` (seconds 00). The date part is never used.
    One pattern checks every field's digits and range, so the clock is cut out
    of the text and needs no parsing, which costs far more.
    """
    start = F.when(F.length(time_text) > 8, 12).otherwise(1)
    return F.when(time_text.rlike(TIME), F.rpad(F.substring(time_text, start, 8), 8, ":00"))


def clock_hour(clock: Column) -> Column:
    return F.substring(clock, 1, 2).cast("int")


# Each label is a lookup into an array built from the rules above, so the
# label expression references its month or hour once. Filters on a label are
# pushed below deduplication with the parsing inlined; a single reference
# keeps that to one parse per row.

def _lookup(labels, index: Column) -> Column:
    """``labels[index]`` (0-based), null when the index is null or out of range."""
    return F.get(F.array(*[F.lit(v) for v in labels]), index)


def daypart_of_hour(hour: int, night: str = NIGHT) -> str:
    return next((label for lo, hi, label in DAYPARTS if lo <= hour <= hi), night)


def month_label(month: Column) -> Column:
    """1-12 to 'Jan' ... 'Dec' (with 'Sept'); anything else is null."""
    return _lookup(MONTH_LABELS, month - 1)


def quarter_label(month: Column) -> Column:
    """1-12 to 'Q1' ... 'Q4'; anything else is null."""
    return _lookup([f"Q{m // 3 + 1}" for m in range(12)], month - 1)


def daypart_label(hour: Column, night: str = NIGHT) -> Column:
    """Hour 0-23 to its part of the day; anything else is null."""
    return _lookup([daypart_of_hour(h, night) for h in range(24)], hour)


CALENDAR_COLUMNS = ("dateInFormat", "Day", "Year", "Month", "Qtr", "Mon", "T", "H", "HourOfDay",
                    "DayOfWeek")


def calendar_columns(date_col: str = "Date", time_col: str = "Time") -> dict[str, Column]:
    """The ten calendar columns, in publication order, from raw date and time
    text, as self-contained expressions (for filters and single selects).
    Prefer :func:`add_calendar` for whole tables: it parses each value once."""
    return _derived(F.col(date_col), sale_date(F.col(date_col)), clock_text(F.col(time_col)))


def _derived(date_text: Column, d: Column, clock: Column) -> dict[str, Column]:
    """The calendar columns of a date, as text and parsed, and a clock. A date that
    parses is written as ``yyyy-MM-dd``, so its parts are cut out of the text."""
    hour = clock_hour(clock)
    written = F.when(d.isNotNull(), date_text)
    return {
        "dateInFormat": written,
        "Day": F.dayofmonth(d),
        "Year": F.substring(written, 1, 4),
        "Month": F.substring(written, 6, 2),
        "Qtr": quarter_label(F.month(d)),
        "Mon": month_label(F.month(d)),
        "T": clock,
        "H": hour,
        "HourOfDay": daypart_label(hour),
        "DayOfWeek": _lookup(WEEKDAYS, F.dayofweek(d) - 1),
    }


def add_calendar(df, date_col: str = "Date", time_col: str = "Time"):
    """Keep every column and append dateInFormat, Day, Year, Month, Qtr, Mon,
    T, H, HourOfDay and DayOfWeek.

    The date and the clock are parsed once into helper columns and the ten
    fields derive from those. The labels reference the parsed values many
    times inside CASE branches, where generated code cannot share repeated
    subexpressions, so inlining the parsing would repeat the regular
    expressions for every reference.
    """
    parsed = df.withColumns({"__d": sale_date(F.col(date_col)), "__clock": clock_text(F.col(time_col))})
    return parsed.withColumns(_derived(F.col(date_col), F.col("__d"), F.col("__clock"))).drop("__d", "__clock")


def event_time(date_text: Column, clock: Column) -> Column:
    """Sale date (``yyyy-MM-dd``) at its clock (``HH:mm:ss``), without a time zone.
    Null when either part is null."""
    return F.to_timestamp_ntz(F.concat(date_text, F.lit(" "), clock), F.lit("yyyy-MM-dd HH:mm:ss"))
