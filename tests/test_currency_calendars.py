"""Currency factors, rate intervals, conversion and generated calendars."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from erpflow.operators import calendars, currency
from erpflow.params import RunParams
from tests.rows import D, frame, table


def test_currency_factors_keep_fraction(spark):
    tcurx = frame(spark, "currkey string, currdec int", [("JPY", 0), ("XXX", None), ("EUR", 2), ("KWD", 3)])
    got = {r.currkey: r.currfix for r in currency.currency_factors(tcurx).collect()}
    assert got == {"JPY": Decimal("100"), "XXX": Decimal("100"), "EUR": Decimal("1"), "KWD": Decimal("0.1")}


def test_scale_amounts(spark):
    factors = frame(spark, "currkey string, currfix decimal(7,4)",
                    [("JPY", Decimal("100")), ("KWD", Decimal("0.1"))])
    df = frame(spark, "cur string, amount decimal(15,2)",
               [("JPY", Decimal("12.34")), ("KWD", Decimal("12.34")), ("USD", Decimal("12.34")), ("JPY", None)])
    got = sorted(((r.cur, r.amount) for r in currency.scale_amounts(df, factors, "cur", ["amount"]).collect()), key=str)
    assert got == sorted([("JPY", Decimal("1234")), ("JPY", None), ("KWD", Decimal("1.234")), ("USD", Decimal("12.34"))],
                         key=str)


def _rates(spark):
    return table(spark, "tcurr", [
        {"kurst": "M", "fcurr": "USD", "tcurr": "EUR", "gdatu": "79759898", "ukurs": "0.9"},
        {"kurst": "M", "fcurr": "USD", "tcurr": "EUR", "gdatu": "79759898", "ukurs": "0.5"},
        {"kurst": "M", "fcurr": "USD", "tcurr": "EUR", "gdatu": "79758998", "ukurs": "-1.25"},
        {"kurst": "M", "fcurr": "USD", "tcurr": "EUR", "gdatu": "not-a-date", "ukurs": "7"},
    ])


def test_rate_intervals_and_conversion(spark):
    intervals = currency.rate_intervals(_rates(spark))
    rows = sorted((r.valid_from, r.valid_to, r.ukurs) for r in intervals.collect())
    assert rows == [
        (D(2024, 1, 1), D(2024, 9, 30), Decimal("0.90000")),
        (D(2024, 10, 1), D(3024, 10, 1), Decimal("-1.25000")),
    ]
    for day, rate, amount in ((D(2024, 5, 1), Decimal("0.9"), 900.0), (D(2024, 10, 17), Decimal("-1.25"), 800.0)):
        p = RunParams(conversion_date=day)
        quote = currency.conversion_quote(spark, intervals, p).collect()
        assert len(quote) == 1 and quote[0].rate == rate and abs(quote[0].converted_amount - amount) < 1e-9
        conv = currency.converted_amounts(intervals, p).collect()
        assert len(conv) == 1 and abs(conv[0].converted_amount - amount) < 1e-9


def test_no_rate_gives_null_quote_and_no_amount(spark):
    intervals = currency.rate_intervals(_rates(spark))
    p = RunParams(conversion_date=D(2023, 12, 31))
    quote = currency.conversion_quote(spark, intervals, p).collect()
    assert len(quote) == 1 and quote[0].rate is None and quote[0].converted_amount is None
    assert currency.converted_amounts(intervals, p).count() == 0


def test_hourly_calendar_defaults(spark):
    cal = calendars.hourly_calendar(spark, dt.datetime(2004, 1, 1), 20000)
    assert cal.count() == 20000
    assert cal.select("date").distinct().count() == 834
    last = cal.orderBy(cal.ts.desc()).first()
    assert last.ts == dt.datetime(2006, 4, 13, 7) and last.time == "07:00:00" and last.hour == 7
    first = cal.orderBy("ts").first()
    assert first.day_of_week == 4 and first.month_name == "Jan"  # 2004-01-01 was a Thursday


def test_daily_calendar_attributes(spark):
    cal = {r.date: r for r in calendars.daily_calendar(spark, D(2020, 12, 28), D(2024, 3, 1)).collect()}
    d = cal[D(2021, 1, 1)]
    assert (d.year, d.week, d.day_of_week, d.date_key) == (2021, "53", 5, 20210101)
    assert d.week_start == D(2020, 12, 28) and d.week_end == D(2021, 1, 3)
    assert cal[D(2020, 12, 31)].has_53_weeks and not cal[D(2021, 6, 1)].has_53_weeks
    e = cal[D(2024, 2, 29)]
    assert e.is_leap_year and e.day_of_semester == 60 and e.day_of_quarter == 60 and e.month_end == D(2024, 2, 29)
    assert cal[D(2023, 7, 1)].day_of_semester == 1 and cal[D(2023, 7, 1)].semester == 2
    assert cal[D(2024, 3, 2 - 1)].is_weekend is False and cal[D(2023, 12, 31)].is_weekend


def test_leap_years(spark):
    got = {r.year: r.is_leap for r in calendars.leap_years(spark, 1900, 2100).collect()}
    assert got[2000] and got[2024] and not got[1900] and not got[2023] and len(got) == 201
