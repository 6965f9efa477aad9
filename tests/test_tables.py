"""Reading tables under declared schemas, in any session time zone."""

import datetime as dt

import pytest

from carelake.sources.tables import conform


def test_wall_clock_times_are_utc_in_any_session(spark):
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-01 10:00:00' AS t")
        assert conform(df, "t timestamp").selectExpr("unix_seconds(t) AS s").first().s == int(dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_missing_column_is_an_error(spark):
    with pytest.raises(ValueError, match="source"):
        conform(spark.range(1), "id long, source string")
