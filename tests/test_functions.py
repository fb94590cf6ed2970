"""Tests for date, numeric and text column expressions."""

import math
from datetime import date

import pytest

from riverflow.functions import dates, numeric, text
from tests.support import make_df, utc_datetime, collect_sorted_rows, session_setting


def evaluate(spark, function, data_type, values) -> list:
    df = make_df(spark, f"i int, v {data_type}", enumerate(values))
    return [result for _, result in collect_sorted_rows(df.select("i", function("v")))]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (dates.water_year, {date(2017, 6, 30): 2017, date(2017, 7, 1): 2018}),
        (
            dates.days_in_water_year,
            {date(2015, 7, 1): 366, date(2016, 6, 30): 366, date(2016, 7, 1): 365},
        ),
        (
            dates.mid_month,
            {
                date(2015, 2, 28): date(2015, 2, 14),
                date(2016, 2, 29): date(2016, 2, 15),
            },
        ),
        (
            dates.mid_month,
            {date(2016, 4, 1): date(2016, 4, 15), date(2016, 1, 31): date(2016, 1, 15)},
        ),
        (
            lambda day: dates.month_end(dates.month_index(day)),
            {date(1964, 2, 3): date(1964, 2, 29)},
        ),
    ],
)
def test_calendar_expressions(spark, function, cases):
    assert evaluate(spark, function, "date", cases) == list(cases.values())


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            numeric.is_finite,
            {
                -1e308: True,
                None: False,
                math.nan: False,
                math.inf: False,
                -math.inf: False,
            },
        ),
        (numeric.finite, {-2: -2, math.nan: None, -math.inf: None}),
        (numeric.floor_nonpositive, {-1: 0.001, 0: 0.001, 0.0005: 0.0005, None: None}),
        (numeric.mask_nonpositive, {-1: None, 0: None, math.nan: None, 2: 2}),
        (numeric.round_output, {0.0625: 0.062, 0.1875: 0.188, -0.0001: 0, None: None}),
    ],
)
def test_numeric_expressions(spark, function, cases):
    assert evaluate(spark, function, "double", cases) == list(cases.values())


def test_utc_date_ignores_session_time_zone(spark):
    day = date(2018, 7, 1)
    with session_setting(spark, "spark.sql.session.timeZone", "Pacific/Auckland"):
        assert evaluate(
            spark,
            dates.utc_date,
            "timestamp",
            [utc_datetime(day, 0), utc_datetime(day, 23)],
        ) == [day, day]


def test_escape_round_trips_and_leaves_plain_ids_unchanged(spark):
    ids = ["W0001/0002", 'a,"b"\r\n', "%2C%25"]
    assert evaluate(spark, text.escape, "string", ids) == [
        "W0001/0002",
        "a%2C%22b%22%0D%0A",
        "%252C%2525",
    ]
    assert (
        evaluate(spark, lambda v: text.unescape(text.escape(v)), "string", ids) == ids
    )
