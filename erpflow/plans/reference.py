"""Jobs over currencies and calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.dates import with_date_parts
from erpflow.operators import calendars, currency, fiscal
from erpflow.plans.common import column_bounds, params, src


def exchange_rate_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-overlapping rate validity intervals per tenant, type and pair."""
    (tcurr,) = src(spark, source_dir, "tcurr")
    return currency.rate_intervals(tcurr)


def order_values_in_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order item's net value in US dollars at its creation date."""
    vbap, tcurr = src(spark, source_dir, "vbap", "tcurr")
    p = params()
    items = vbap.select("mandt", "vbeln", "posnr", "recordstamp", "waerk", "erdat", "netwr")
    df = currency.convert_currency(
        items, currency.rate_intervals(tcurr), client="mandt", rate_type=p.rate_type, source_currency="waerk",
        target_currency=F.lit("USD"), date="erdat", amount="netwr", output="netwr_usd",
    )
    return df.select("mandt", "vbeln", "posnr", "recordstamp", "waerk", "rate", "netwr_usd")


def conversion_quote(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row quote converting the parameter amount on the parameter date."""
    (tcurr,) = src(spark, source_dir, "tcurr")
    return currency.conversion_quote(spark, currency.rate_intervals(tcurr), params())


def converted_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parameter amount converted by each interval holding the date."""
    (tcurr,) = src(spark, source_dir, "tcurr")
    return currency.converted_amounts(currency.rate_intervals(tcurr), params())


def hourly_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly calendar spanning the record stamps of the order items."""
    (vbap,) = src(spark, source_dir, "vbap")
    lo, hi = column_bounds(vbap, "recordstamp")
    if lo is None:
        return calendars.hourly_calendar(spark, dt.datetime(2004, 1, 1), 0)
    # Cut to the hour here: Spark's own truncation would pass through the session's time zone.
    lo, hi = (t.replace(minute=0, second=0, microsecond=0, tzinfo=None) for t in (lo, hi))
    hours = int((hi - lo).total_seconds() // 3600) + 1
    return calendars.hourly_calendar(spark, lo, hours)


def _shift_years(day: dt.date, years: int) -> dt.date:
    """The same day ``years`` later; February 29 becomes the 28th in common years."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


def _widen(default_lo, default_hi, lo, hi):
    if lo is None:
        return default_lo, default_hi
    return min(default_lo, lo), max(default_hi, hi)


def daily_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily date dimension 20 years either side of the as-of date, widened
    to every order creation date."""
    (vbak,) = src(spark, source_dir, "vbak")
    as_of = params().as_of
    default_lo = _shift_years(as_of, -20)
    default_hi = _shift_years(as_of, 20)
    start, end = _widen(default_lo, default_hi, *column_bounds(vbak, "erdat"))
    return calendars.daily_calendar(spark, start, end)


def leap_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leap-year flags 1900 to 2100, widened to every order creation year."""
    (vbak,) = src(spark, source_dir, "vbak")
    lo, hi = column_bounds(vbak.select(F.year("erdat").alias("y")), "y")
    first, last = _widen(1900, 2100, lo, hi)
    return calendars.leap_years(spark, first, last)


def document_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar parts of the due and proof-of-delivery dates per delivery."""
    (likp,) = src(spark, source_dir, "likp")
    df = likp.select("mandt", "vbeln", "lfdat", "podat")
    df = with_date_parts(df, "lfdat")
    df = with_date_parts(df, "podat")
    return df.drop("lfdat", "podat")


def fiscal_recurring_variants_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily fiscal calendar of one tenant's variants with recurring periods."""
    p = params()
    t009, t009b = src(spark, source_dir, "t009", "t009b")
    return fiscal.fiscal_recurring(t009.where(F.col("mandt") == p.client), t009b, p.as_of)
