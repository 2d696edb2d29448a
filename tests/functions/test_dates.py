from datetime import date, datetime

from pyspark.sql import functions as F

from ordermill.functions.dates import (
    intended_date,
    month_label,
    date_to_month_index,
    real_date,
    signup_cohort,
    utc_day,
    utc_hour,
)
from tests.shop import MALFORMED_DATES, feed_timestamp
from tests.support import to_multiset, evaluate


def test_strict_parsing_accepts_only_valid_iso_dates(spark):
    invalid = [
        *MALFORMED_DATES,
        "2024-11-05\n",
        "2024-11",
        "2024-11-5 ",
        "+2024-11-05",
        "0000-01-01",
        "๒๐๒๔-01-01",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "1970-01-01": date(1970, 1, 1),
        **dict.fromkeys(invalid),
    }
    assert evaluate(spark, real_date, expected) == expected


def test_lenient_parsing_accepts_alternate_formats_but_rejects_invalid_dates(spark):
    parseable = [
        "2024-03-04",
        "\t2024-03-04 ",
        "2024-3-4",
        "04/03/2024",
        "4/3/2024 10:20",
        "2024-03-04T10:20:30",
    ]
    unparseable = [
        None,
        "",
        "soon",
        "2024-03",
        "2023-02-30",
        "03/13/2024",
        "1/3/20245",
        "0000-00-00",
        "2024-03-04 noon",
    ]
    expected = dict.fromkeys(parseable, date(2024, 3, 4)) | dict.fromkeys(unparseable)
    assert evaluate(spark, intended_date, expected) == expected


def test_signup_cohort_accepts_optional_valid_time(spark):
    valid = [
        "2023-04-15",
        "2023-04-15 10:20",
        "2023-04-15T23:59:59",
        "2023-04-15 00:00:00.123",
    ]
    invalid = [
        None,
        "",
        "2023-04",
        "2023-4-15",
        "2023-04-31",
        "2023-04-15 ",
        "2023-04-15 24:00",
        "2023-04-15 noon",
    ]
    expected = dict.fromkeys(valid, "2023-04") | dict.fromkeys(invalid)
    assert evaluate(spark, signup_cohort, expected) == expected


def test_month_index_round_trips(spark):
    months = {
        date_to_month_index(day): f"{day:%Y-%m}"
        for day in (date(2023, 12, 31), date(2024, 1, 1))
    }
    assert evaluate(spark, month_label, months, "int") == months


def test_day_and_hour_truncation_uses_utc(spark):
    timestamp = F.lit(feed_timestamp(23.9))
    result_df = spark.range(1).select(
        utc_day(timestamp).alias("day"), utc_hour(timestamp).alias("hour")
    )
    assert list(to_multiset(result_df)) == [
        (date(2025, 1, 1), datetime(2025, 1, 1, 23))
    ]
