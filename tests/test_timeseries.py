"""Tests for daily vectors, gap filling and runs of consecutive days."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riverflow import Period
from riverflow.operators import timeseries
from tests.support import make_df, collect_sorted_rows

START = date(2016, 2, 20)
LONG_FORMAT_SCHEMA = "key string, obs_date date, v double"


def day(offset: int) -> date:
    return START + timedelta(offset)


def vectors(spark, **series):
    return timeseries.with_gaps(
        make_df(spark, "key string, v array<double>", series.items()), "v"
    )


@pytest.mark.parametrize("n_days", [1, 16, 70])
def test_densify_averages_finite_readings_per_day(spark, n_days):
    period = Period(START, day(n_days - 1))
    last_offset = n_days - 1
    rows = [("a", day(0), v) for v in (1, 1, 4, None, math.nan, math.inf)] + [
        ("a", day(-1), 9),
        ("a", day(n_days), 9),
    ]
    dense_df = timeseries.densify(
        make_df(
            spark,
            LONG_FORMAT_SCHEMA,
            [*rows, ("b", day(last_offset), -3), ("c", day(0), None)],
        ),
        ["key"],
        "v",
        period,
    )
    assert collect_sorted_rows(dense_df) == [
        ("a", [2.0] + [None] * last_offset),
        ("b", [None] * last_offset + [-3.0]),
    ]
    assert collect_sorted_rows(timeseries.unpack_vectors(dense_df, period, "v")) == [
        ("a", day(0), 2.0),
        ("b", day(last_offset), -3.0),
    ]


def test_vector_round_trip_preserves_sparse_series(spark):
    rng = random.Random(7)
    period = Period(START, day(499))
    rows = sorted(
        (key, day(offset), rng.random())
        for key in "abc"
        for offset in rng.sample(range(500), 25)
    )
    dense_df = timeseries.densify(
        make_df(spark, LONG_FORMAT_SCHEMA, rows), ["key"], "v", period
    )
    assert collect_sorted_rows(timeseries.unpack_vectors(dense_df, period, "v")) == rows


def test_with_gaps_finds_consecutive_null_ranges(spark):
    gaps_df = vectors(spark, a=[None, 1, None, None, 2, None], b=[1, 2], c=[None, None])
    assert collect_sorted_rows(gaps_df, "key", "gaps") == [
        ("a", [(0, 0), (2, 3), (5, 5)]),
        ("b", []),
        ("c", [(0, 1)]),
    ]


def test_fill_linear_fills_long_gaps_only_up_to_limit(spark):
    filled_df = timeseries.fill_linear(
        vectors(spark, a=[None, 1, None, None, None, 5, None, None, None]), "v", "w", 2
    )
    assert filled_df.first().w == [None, 1, 2, 3, None, 5, 5, 5, None]


def test_gap_filling_matches_pandas_interpolation_with_skipped_days(spark):
    rng = random.Random(8)
    skipped_offsets = [0, 7, 8, 20, 39]
    series = {
        f"s{i:02d}": [
            None if offset in skipped_offsets or rng.random() < 0.35 else rng.random()
            for offset in range(40)
        ]
        for i in range(60)
    }
    wide_pdf = pd.DataFrame(series, pd.date_range(START, periods=40), dtype=float)
    expected_pdf = wide_pdf.drop(wide_pdf.index[skipped_offsets]).interpolate(
        "time", limit=3
    )

    for key, filled_values in collect_sorted_rows(
        timeseries.fill_linear(vectors(spark, **series), "v", "w", 3, skipped_offsets),
        "key",
        "w",
    ):
        np.testing.assert_allclose(
            np.array(filled_values, float), expected_pdf[key].reindex(wide_pdf.index)
        )
    complete_rows = collect_sorted_rows(
        timeseries.fill_and_drop_incomplete(
            vectors(spark, **series), "v", "w", 3, skipped_offsets
        ),
        "key",
    )
    assert 0 < len(complete_rows) < len(series)
    assert [key for (key,) in complete_rows] == list(expected_pdf.dropna(axis=1))


def test_drops_series_with_gap_one_day_over_limit(spark):
    gap_at_limit = [None] * 10
    gap_over_limit = [None] * 11
    series_df = vectors(
        spark,
        ten=[1, *gap_at_limit, 2],
        eleven=[1, *gap_over_limit, 2],
        tail=[1, *gap_at_limit],
        long=[1, *gap_over_limit],
        late=[None, 1],
    )
    assert collect_sorted_rows(
        timeseries.fill_and_drop_incomplete(series_df, "v", "w", 10), "key"
    ) == [("tail",), ("ten",)]


def test_missing_day_ends_consecutive_run(spark):
    daily_df = make_df(
        spark,
        LONG_FORMAT_SCHEMA,
        [("a", day(offset), offset) for offset in (12, 8, 9, 10)] + [("b", day(11), 1)],
    )
    runs_df = timeseries.summarise_consecutive_runs(
        daily_df, ["key"], "obs_date", F.sum("v")
    )
    assert collect_sorted_rows(runs_df) == [
        ("a", day(8), day(10), 3, 27),
        ("a", day(12), day(12), 1, 12),
        ("b", day(11), day(11), 1, 1),
    ]


def test_apply_per_series_passes_rows_in_date_order(spark):
    def compute_differences(series_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "key": series_pdf["key"][:1],
                "steps": [series_pdf["v"].diff().dropna().tolist()],
            }
        )

    daily_df = make_df(
        spark,
        LONG_FORMAT_SCHEMA,
        [("a", day(2), 9), ("b", day(0), 5), ("a", day(0), 1), ("a", day(1), 3)],
    )
    result_df = timeseries.apply_per_series(
        daily_df, ["key"], compute_differences, "key string, steps array<double>"
    )
    assert collect_sorted_rows(result_df) == [("a", [2.0, 6.0]), ("b", [])]
