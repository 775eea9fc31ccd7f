"""Date helpers built on Spark's date functions.

Weeks are ISO weeks (Monday first); the year of a date part is always the
calendar year, even where its ISO week belongs to the neighbouring year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Date parts that with_date_parts can add, by suffix.
DATE_PARTS = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "week": F.weekofyear,
    "day": F.dayofmonth,
}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_leap_year(year: ColumnOrName) -> Column:
    """Gregorian rule: divisible by 4 and not by 100, or divisible by 400."""
    y = _col(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def with_date_parts(
    df: DataFrame,
    date_col: str,
    parts: tuple[str, ...] = ("year", "quarter", "month", "week", "day"),
    prefix: str | None = None,
) -> DataFrame:
    """Add ``{prefix}_{part}`` integer columns for a date column.

    A NULL date gives NULL parts.  Computed from the date itself, so the row
    count never changes (no join to a calendar table).
    """
    p = prefix or date_col
    d = F.col(date_col)
    return df.withColumns({f"{p}_{part}": DATE_PARTS[part](d).cast("int") for part in parts})


def decode_inverted_date(inverted: ColumnOrName) -> Column:
    """Decode an ERP inverted date key: ``99999999 - yyyymmdd`` as text.

    Returns NULL for text that is not a number or gives no valid date.
    """
    n = F.lit(99999999) - _col(inverted).try_cast("bigint")
    return F.try_to_date(F.lpad(n.cast("string"), 8, "0"), "yyyyMMdd")


def week_start(d: ColumnOrName) -> Column:
    """Monday of the date's ISO week."""
    return F.trunc(_col(d), "week")


def week_end(d: ColumnOrName) -> Column:
    """Sunday of the date's ISO week."""
    return F.date_add(week_start(d), 6)


def month_start(d: ColumnOrName) -> Column:
    return F.trunc(_col(d), "month")


def day_of_week_sunday0(d: ColumnOrName) -> Column:
    """Weekday with Sunday 0 through Saturday 6."""
    return F.dayofweek(_col(d)) - 1


def day_of_week_monday1(d: ColumnOrName) -> Column:
    """Weekday with Monday 1 through Sunday 7."""
    return F.weekday(_col(d)) + 1


def date_int(d: ColumnOrName) -> Column:
    """The date as the integer yyyyMMdd."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
