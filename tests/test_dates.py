from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from regsift.functions.dates import date_pattern_to_regex, parse_date, to_utc_date
from regsift.rules import DATE_PATTERNS
from tests.support import make_df

MONTH_FIRST_CASES = {
    "2010-05-12": date(2010, 5, 12),
    "5/12/10": date(2010, 5, 12),
    "05/12/2010": date(2010, 5, 12),
    "18/6/18": date(2018, 6, 18),
    "18/06/2018": date(2018, 6, 18),
    "11-10-16": date(2016, 11, 10),
    "12-21-2015": date(2015, 12, 21),
    "2-nOv-20": date(2020, 11, 2),
    "3/4/49": date(2049, 3, 4),
    "3/4/50": date(1950, 3, 4),
    "2/29/00": date(2000, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    "9999-12-31": date(9999, 12, 31),
}
UNPARSEABLE_DATES = [
    *["2/30/19", "2/29/1900", "13/13/20", "0000-01-01", "0/1/20"],
    *[
        "25/6/2018",
        "2010-5-12",
        "2-November-20",
        "2-Nvo-20",
        "5/12/010",
        "+2010-05-12",
        "５/12/10",
    ],
    *["2010-05-12 10:00", "5/12/10\t", "5/12/10\n", "soon", "", None],
]


def read(spark, date_strings, patterns=DATE_PATTERNS["incorporation_date"], **options):
    df = make_df(spark, [(text,) for text in date_strings], "text string")
    return dict(
        df.select("text", parse_date(F.col("text"), patterns, **options)).collect()
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_parses_supported_formats_in_any_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    assert read(spark, MONTH_FIRST_CASES) == MONTH_FIRST_CASES


def test_unparseable_dates_become_null(spark):
    assert read(spark, UNPARSEABLE_DATES) == dict.fromkeys(UNPARSEABLE_DATES)


def test_day_first_affects_only_ambiguous_dates(spark):
    expected = {
        "3/4/15": date(2015, 4, 3),
        "03/04/2015": date(2015, 4, 3),
        "3/4/2015": date(2015, 3, 4),
        "3/25/15": date(2015, 3, 25),
    }
    assert read(spark, expected, date_order="day_first") == expected


def test_custom_patterns_and_year_pivot(spark):
    expected = {
        "29.12.31": date(2029, 12, 31),
        "30.01.02": date(1930, 1, 2),
        "May 5, 2001": date(2001, 5, 5),
    }
    assert (
        read(spark, expected, ["yy.MM.dd", "MMMM d, yyyy"], year_pivot=30) == expected
    )


@pytest.mark.parametrize("pattern", ["yyyy-MM", "yyyy-MM-dd HH", "d/yy/M", "yyy-MM-dd"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="date pattern"):
        date_pattern_to_regex(pattern)


def test_to_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(2025, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    dates_df = make_df(spark, [(ts,) for ts in timestamps], "at timestamp").select(
        to_utc_date("at")
    )
    assert [day for (day,) in dates_df.collect()] == [ts.date() for ts in timestamps]
