"""Synthetic valley dataset, small enough to calculate every expected result by hand.

Reaches 3 -> 2 -> 1 flow west through three 10 km by 10 km catchments; reaches 8 and 9 form a cycle further east.
Site ``007`` is a recorder on reach 1. Site ``7``, on reach 2, is gauged at exactly half of that recorder's flow.
"""

import math
from datetime import date

from pyspark.sql import SparkSession

from riverflow import Period, Settings, Tables
from tests.support import (
    GAUGING,
    LEVEL,
    RECORDER,
    SECOND_RECORDER,
    make_line,
    make_tables,
    make_daily_value_rows,
    make_square,
)

START, END = date(2020, 1, 1), date(2020, 1, 31)
SETTINGS = Settings(period=Period(START, END))
ACTIVE = "Issued - Active"
SECONDS_PER_MONTH = 31 * 86_400

# Flow starts at 10 on 1 January and rises by 1 per day. 5 January is missing; interpolation recovers it exactly.
RECORDED_FLOWS = [None if day == 4 else 10 + day for day in range(31)]

TABLE_ROWS = {
    "site_list": [
        (site,)
        for site in (
            "007",
            "7",
            "7",
            " 7",
            None,
            "broken",
            "lost",
            "far",
            "sparse",
            "eddy",
            "pool",
        )
    ],
    "sites": [
        ("007", 'The "Ford",\nĀ bridge', 5_000, 5_020, "Valley", "Low"),
        ("7", None, 15_000, 5_000, "Valley", "Mid"),
        ("broken", None, 16_000, 5_000, None, None),
        ("sparse", None, 25_000, 7_000, None, None),
        ("lost", None, math.nan, 5_000, None, None),
        ("far", None, 900_000, 5_000, None, None),
        ("eddy", None, 41_000, 5_000, None, None),
        ("pool", None, 45_000, 5_000, None, None),
        ("w-low", None, 2_000, 2_000, "Valley", "Low"),
        ("w-edge", None, 10_000, 3_000, "Valley", "Low"),
        ("w-top", None, 25_000, 2_000, "Valley", "Top"),
        ("w-lapsed", None, 25_000, 3_000, "Valley", "Top"),
        ("w-away", None, 500_000, 2_000, "Plains", "East"),
    ],
    "reaches": [
        (1, None, make_line((10_000, 5_000), (0, 5_000))),
        (2, 1, make_line((20_000, 5_000), (10_000, 5_000))),
        (3, 2, None),
        (7, 404, []),
        (8, 9, make_line((41_000, 5_000))),
        (9, 8, make_line((45_000, 5_000))),
    ],
    "unit_catchments": [
        *(
            (reach, 0, [make_square(10_000 * (reach - 1), 0, 10_000)])
            for reach in (1, 2, 3)
        ),
        (8, 0, None),
    ],
    "consents": [
        ("c1", "w-low", ACTIVE, "irrigation", date(2019, 7, 1), None, 366.0, None),
        (
            "c1",
            "w-low",
            ACTIVE,
            "irrigation",
            date(2019, 7, 1),
            None,
            366.0,
            "repeated",
        ),
        (
            "c2",
            "w-edge",
            "Terminated - Expired",
            "irrigation",
            date(2001, 1, 1),
            START,
            math.nan,
            None,
        ),
        ("c3", "w-top", ACTIVE, "irrigation", date(2030, 1, 1), None, 5.0, None),
        (
            "c4",
            "w-lapsed",
            "Terminated - Lapsed",
            "irrigation",
            date(2019, 7, 1),
            None,
            5.0,
            None,
        ),
    ],
    "usage_monthly": [
        ("w-low", "irrigation", END, 2.0 * SECONDS_PER_MONTH, 1.0 * SECONDS_PER_MONTH),
        ("w-edge", "irrigation", END, 0.4 * SECONDS_PER_MONTH, None),
        ("w-top", "irrigation", END, 0.06 * SECONDS_PER_MONTH, 0.0),
        ("w-top", "stockwater", END, 9.0 * SECONDS_PER_MONTH, None),
        ("w-lapsed", "irrigation", END, 8.0 * SECONDS_PER_MONTH, None),
        ("w-away", "stockwater", END, 10.0, 9.0),
    ],
    "series_summary": [
        ("007", RECORDER, START, date(2021, 1, 1)),
        ("007", SECOND_RECORDER, START, END),
        ("broken", RECORDER, START, END),
        ("sparse", RECORDER, None, END),
    ],
    "daily_values": [
        *make_daily_value_rows("007", RECORDER, START, [*RECORDED_FLOWS, 50, -1]),
        *make_daily_value_rows("007", RECORDER, START, [math.nan, 11]),
        *make_daily_value_rows("007", SECOND_RECORDER, START, [99] * 31),
        *make_daily_value_rows(
            "broken", RECORDER, START, [3 * (10 + day) for day in range(12)] + [-4]
        ),
        *make_daily_value_rows(
            "7", GAUGING, date(2020, 1, 3), [(10 + day) / 2 for day in range(2, 10)]
        ),
        *make_daily_value_rows("7", LEVEL, START, [99] * 31),
        *make_daily_value_rows("sparse", GAUGING, START, [1, 2, 3, 4, 5, 6, 7, 0]),
    ],
}

# Usage upstream of each site in m3/s: w-low reports 1, and its 0.5 ratio imputes 0.2 for w-edge and 0.03 for w-top.
USAGE_RATES = {"007": 1.23, "7": 0.23}


def make_valley_tables(spark: SparkSession, **overrides: list[tuple]) -> Tables:
    """Build the valley tables, replacing the rows of any table named in ``overrides``."""
    return make_tables(spark, **(TABLE_ROWS | overrides))


def expected_natural_flow() -> list[tuple]:
    """Return the expected ``(flow_site, obs_date, flow, usage_rate, natural_flow)`` rows."""
    return [
        (
            site,
            date(2020, 1, day + 1),
            flow_ratio * (10 + day),
            USAGE_RATES[site],
            flow_ratio * (10 + day) + USAGE_RATES[site],
        )
        for site, flow_ratio in (("007", 1.0), ("7", 0.5))
        for day in range(31)
    ]
