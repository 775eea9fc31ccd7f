"""Generated calendars: hourly and daily spines with date attributes.

Spines are generated with ``spark.range``, which splits the id range
across tasks, so a long calendar is built in parallel rather than exploded
from one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.dates import (
    date_int,
    day_of_week_monday1,
    day_of_week_sunday0,
    is_leap_year,
    week_end,
    week_start,
)


HOURLY_START = dt.datetime(2004, 1, 1)  # default first hour of the hourly calendar
HOURLY_HOURS = 20000  # default number of hours


def hourly_calendar(spark: SparkSession, start: dt.datetime = HOURLY_START, hours: int = HOURLY_HOURS) -> DataFrame:
    """One row per hour ``start + n`` for n in 0..hours-1, with date parts.

    ``day_of_week`` counts Sunday as 0; ``week`` is the ISO week.
    """
    # From text, so the start does not depend on any time zone.
    first = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    ts = F.timestamp_add("HOUR", F.col("id"), first)
    base = spark.range(0, hours).select(ts.alias("ts"))
    d = F.to_date("ts")
    return base.select(
        d.alias("date"),
        F.format_string("%02d:%02d:%02d", F.hour("ts"), F.minute("ts"), F.second("ts").cast("int")).alias("time"),
        "ts",
        F.year("ts").alias("year"),
        F.quarter("ts").alias("quarter"),
        F.month("ts").alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth("ts").alias("day_of_month"),
        day_of_week_sunday0(d).alias("day_of_week"),
        F.weekofyear("ts").alias("week"),
        F.dayofyear("ts").alias("day_of_year"),
        F.hour("ts").alias("hour"),
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date from start to end, both included."""
    days = (end - start).days + 1
    return spark.range(0, max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def daily_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Daily date dimension between two dates, both included.

    Positions (day of semester, quarter, month, year) count from 1; the week
    is the ISO week padded to two digits; weeks run Monday to Sunday.
    """
    d = F.col("date")
    year = F.year(d)
    month = F.month(d)
    semester = F.when(month <= 6, 1).otherwise(2)
    semester_start = F.make_date(year, F.when(month <= 6, 1).otherwise(7), F.lit(1))
    dow = day_of_week_monday1(d)
    return date_spine(spark, start, end).select(
        d,
        date_int(d).alias("date_key"),
        year.alias("year"),
        semester.alias("semester"),
        F.quarter(d).alias("quarter"),
        month.alias("month"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0").alias("week"),
        (F.datediff(d, semester_start) + 1).alias("day_of_semester"),
        (F.datediff(d, F.trunc(d, "quarter")) + 1).alias("day_of_quarter"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
        is_leap_year(year).alias("is_leap_year"),
        (F.weekofyear(F.make_date(year, F.lit(12), F.lit(28))) == 53).alias("has_53_weeks"),
        week_start(d).alias("week_start"),
        week_end(d).alias("week_end"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
    )


def leap_years(spark: SparkSession, first: int, last: int) -> DataFrame:
    """One row per year from first to last, both included, with a leap flag."""
    y = F.col("id").cast("int")
    return spark.range(first, last + 1).select(y.alias("year"), is_leap_year(y).alias("is_leap"))
