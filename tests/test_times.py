"""Tests for date and timestamp functions."""

from datetime import date

import pytest

from ludomart.functions.times import month_key, parse_instant, utc_date, utc_month
from tests.support import at, settings, to_sorted_tuples


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_dates_and_months_use_utc_regardless_of_session_timezone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.createDataFrame(
            [(at("1969-12-31 23:59:59.999999"),), (at("2024-03-01"),)], ["at"]
        )
        assert to_sorted_tuples(
            df.select(utc_date("at"), utc_month("at"), month_key(utc_date("at")))
        ) == [
            (date(1969, 12, 31), "1969-12", 196912),
            (date(2024, 3, 1), "2024-03", 202403),
        ]


@pytest.mark.parametrize(
    "text", ["2024-03-01", "2024-03-01T00:00Z", "2024-02-29 19:00-05:00"]
)
def test_parse_instant_assumes_utc_unless_offset_is_given(text):
    assert parse_instant(text) == at("2024-03-01")
