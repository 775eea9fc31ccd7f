"""Calendars don't depend on the session's time zone."""

from erpflow.plans import reference


def test_hourly_calendar_in_new_york(spark, sf_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        expected = reference.hourly_calendar(spark, sf_dir).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert reference.hourly_calendar(spark, sf_dir).collect() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
