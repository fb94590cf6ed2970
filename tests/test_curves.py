"""Tests for daily PCHIP interpolation of monthly rates and for curve aggregation."""

import calendar
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from riverflow.operators import curves, relational
from tests.support import assert_same_rows, make_df, collect_sorted_rows

RATES_SCHEMA = "wap string, month_end date, rate double"


def month_end(month_index: int) -> date:
    year = 2015 + month_index // 12
    month = month_index % 12 + 1
    return date(year, month, calendar.monthrange(year, month)[1])


def compute_segments(spark, rows):
    return curves.fit_pchip_segments(
        curves.build_monthly_knots(make_df(spark, RATES_SCHEMA, rows), "wap", "rate"),
        "wap",
        "rate",
    )


def compute_daily_rates(spark, rows) -> dict[date, float]:
    return dict(
        collect_sorted_rows(
            curves.evaluate_pchip_daily(compute_segments(spark, rows), "wap", "rate"),
            "obs_date",
            "rate",
        )
    )


def make_random_rates(n_waps: int) -> list[tuple]:
    rng = random.Random(9)
    return [
        (
            f"w{wap}",
            month_end(month_index),
            rng.choice([0.0, 0.0, rng.random(), 50 * rng.random()]),
        )
        for wap in range(n_waps)
        for month_index in rng.sample(range(3 * wap, 3 * wap + 14), rng.randint(1, 9))
    ]


def test_knots_are_placed_mid_month_and_at_both_endpoints(spark):
    rates_df = make_df(
        spark,
        RATES_SCHEMA,
        [("w", month_end(1), 1), ("w", month_end(13), 2), ("w", month_end(15), 3)],
    )
    assert collect_sorted_rows(
        curves.build_monthly_knots(rates_df, "wap", "rate"), "knot", "rate"
    ) == [
        (date(2015, 2, 1), 1),
        (date(2015, 2, 14), 1),
        (date(2016, 2, 15), 2),
        (date(2016, 4, 15), 3),
        (date(2016, 4, 30), 3),
    ]


def test_curve_matches_worked_example(spark):
    daily_rates = compute_daily_rates(
        spark,
        [("w", month_end(12), 1), ("w", month_end(13), 2), ("w", month_end(14), 4)],
    )
    assert len(daily_rates) == 91
    days = [
        date(2016, 1, 8),
        date(2016, 1, 31),
        date(2016, 2, 15),
        date(2016, 2, 29),
        date(2016, 3, 20),
    ]
    assert [daily_rates[day] for day in days] == pytest.approx(
        [1, 1.347833, 2, 3.113602, 4], abs=1e-6
    )


def test_single_month_has_constant_daily_rate(spark):
    assert compute_daily_rates(spark, [("w", month_end(3), 0.7)]) == {
        date(2015, 4, day): 0.7 for day in range(1, 31)
    }


def test_curve_is_monotonic_between_knots(spark):
    rows = [
        ("w", month_end(month_index), rate)
        for month_index, rate in zip((0, 1, 2, 7, 8, 9), (0, 0.01, 90, 91, 0, 0))
    ]
    daily_rates = compute_daily_rates(spark, rows)
    knots = collect_sorted_rows(
        curves.build_monthly_knots(make_df(spark, RATES_SCHEMA, rows), "wap", "rate")
    )
    for (_, start, start_rate), (_, end, end_rate) in zip(knots, knots[1:]):
        segment_rates = [
            rate for day, rate in daily_rates.items() if start <= day <= end
        ]
        assert (segment_rates[0], segment_rates[-1], len(segment_rates)) == (
            start_rate,
            end_rate,
            (end - start).days + 1,
        )
        assert segment_rates == sorted(segment_rates, reverse=start_rate > end_rate)


def test_summing_curves_equals_summing_their_daily_values(spark):
    segments_df = compute_segments(spark, make_random_rates(12))
    upstream_waps = {
        "mouth": range(12),
        "middle": range(5),
        "twin": range(5),
        "side": range(4, 7),
        "holed": (0, 11),
    }
    members_df = make_df(
        spark,
        "wap string, site string",
        [(f"w{wap}", site) for site in upstream_waps for wap in upstream_waps[site]],
    )
    by_site_day = (
        curves.evaluate_pchip_daily(segments_df, "wap", "rate")
        .join(members_df, "wap")
        .groupBy("site", "obs_date")
    )
    expected_df = by_site_day.agg(F.count("*").alias("n"), F.sum("rate").alias("rate"))

    summed_df = curves.sum_curves(segments_df, members_df, "wap", "site", "n")
    assert_same_rows(
        curves.evaluate_curves_daily(summed_df, "rate"),
        expected_df.select("site", "n", "obs_date", "rate"),
        atol=0,
    )

    calendar_days = F.explode(
        F.sequence(F.lit(date(2014, 12, 1)), F.lit(date(2019, 3, 1)))
    ).alias("obs_date")
    site_days_df = make_df(
        spark, "site string", [(site,) for site in [*upstream_waps, "dry"]]
    ).select("site", calendar_days)
    result_df = curves.curves_on_days(site_days_df, summed_df, "site", "rate")
    assert_same_rows(
        result_df,
        site_days_df.join(expected_df.drop("n"), ["site", "obs_date"], "left"),
        atol=0,
    )


@pytest.mark.parametrize("keys_per_share", [2, 100])
def test_curves_exploded_for_nested_sites_are_aggregated_before_shuffle(
    spark, monkeypatch, capsys, keys_per_share
):
    monkeypatch.setattr(relational, "KEYS_PER_SHARE", keys_per_share)
    segments_df = compute_segments(
        spark, [(f"w{wap}", month_end(3), 2.0**wap) for wap in range(9)]
    )
    pairs = [(f"w{wap}", f"s{site}") for site in range(5, 10) for wap in range(site)]
    summed_df = curves.sum_curves(
        segments_df,
        make_df(spark, "wap string, site string", pairs),
        "wap",
        "site",
        "n",
    )
    assert collect_sorted_rows(summed_df, "site", "early0", "n") == [
        (f"s{site}", 2**site - 1, site) for site in range(5, 10)
    ]
    summed_df.explain()
    plan_after_explode = (
        capsys.readouterr()
        .out.partition("Generate explode(_totals")[0]
        .rpartition("Exchange")[2]
    )
    assert re.search(r"HashAggregate.*functions=\[sum\(", plan_after_explode)
