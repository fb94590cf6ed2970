"""Tests for consents, allocation, metered usage and imputation."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from riverflow import Period, Settings
from riverflow.plans import consents, usage, usage_model, usage_reports
from tests.support import (
    LEVEL,
    METER,
    assert_close,
    make_df,
    make_tables,
    make_daily_value_rows,
    collect_sorted_rows,
)
from tests.valley import ACTIVE

JAN = date(2016, 1, 31)
FEB = date(2016, 2, 29)
JUL = date(2016, 7, 31)


def make_consent_row(
    consent_id, start, end, annual_volume=366.0, use="irrigation", status=ACTIVE
):
    return (consent_id, "w", status, use, start, end, annual_volume, None)


def run_usage_screening(spark, usage_rows, zones=None):
    zone_by_wap = zones or {row[0]: ("G", "Z") for row in usage_rows}
    tables = make_tables(
        spark,
        usage_monthly=usage_rows,
        sites=[(wap, None, 0, 0, *zone) for wap, zone in zone_by_wap.items()],
    )
    return usage.screen_usage(tables["usage_monthly"], tables["sites"])


def test_select_consents_requires_exact_status_and_period_overlap(spark):
    rows = [
        make_consent_row("first day", date(2000, 1, 1), date(2007, 7, 31)),
        make_consent_row("last day", date(2018, 6, 30), None),
        make_consent_row("too early", date(2000, 1, 1), date(2007, 7, 30)),
        make_consent_row("too late", date(2018, 7, 1), None),
        make_consent_row("reversed", FEB, JAN),
        make_consent_row("undated", None, None),
        *(
            make_consent_row("misspelt", JAN, None, status=status)
            for status in (ACTIVE + " ", ACTIVE.lower(), None)
        ),
    ]
    selected_df = consents.select_consents(
        make_tables(spark, consents=rows)["consents"]
    )
    assert collect_sorted_rows(selected_df, "consent_id") == [
        ("first day",),
        ("last day",),
    ]


def test_full_water_year_allocation_sums_to_annual_volume(spark):
    long_term_consent = make_consent_row(
        "c", date(1990, 1, 1), date(2199, 1, 1), 1000.0, use=None
    )
    consents_df = make_tables(spark, consents=[long_term_consent])["consents"]
    allocations_df = consents.allocation_series(
        consents_df, Settings(period=Period(date(2015, 7, 20), date(2017, 6, 2)))
    )
    assert_close(
        collect_sorted_rows(
            allocations_df.groupBy("water_use").agg(F.count("*"), F.sum("allocation"))
        ),
        [(None, 24, 2000.0)],
    )


def test_strictest_valid_restriction_applies_while_consent_is_active(spark):
    fractions_by_day = {29: (0.5, 0.25, 0.25, -1), 30: (math.nan, None, 1.5), 27: (0,)}
    tables = make_tables(
        spark,
        consents=[make_consent_row("c", date(2016, 1, 28), date(2016, 2, 2))],
        restrictions=[
            ("c", date(2016, 1, day), fraction)
            for day in fractions_by_day
            for fraction in fractions_by_day[day]
        ]
        + [("c", date(2016, 2, 1), 0), ("c", date(2016, 2, 2), 0), ("other", JAN, 0)],
    )
    restricted_df = consents.restrict_allocation(
        tables["consents"], tables["restrictions"]
    )
    assert collect_sorted_rows(
        restricted_df, "month_end", "allocation", "restr_allo"
    ) == [(JAN, 4, 3.25), (FEB, 2, 0)]
    spells_df = consents.find_restriction_spells(tables["restrictions"]).filter(
        "consent_id = 'c'"
    )
    assert collect_sorted_rows(
        spells_df, "n_days", "days_stopped", "mean_fraction"
    ) == [(1, 0, 0.25), (1, 1, 0), (2, 2, 0)]


def test_metered_volume_is_prorated_by_allocation_and_null_without_readings(spark):
    tables = make_tables(
        spark,
        consents=[
            make_consent_row("c", JAN, FEB, 3 * 366.0),
            make_consent_row("d", JAN, JAN, use="stockwater"),
        ],
        daily_values=make_daily_value_rows(
            "w", METER, date(2016, 1, 1), [10, -5, math.nan, 0]
        )
        + make_daily_value_rows("w", METER, date(2016, 1, 1), [30])
        + make_daily_value_rows("w", LEVEL, FEB, [7]),
    )
    assert collect_sorted_rows(
        consents.build_metered_ledger(tables),
        "water_use",
        "month_end",
        "used_volume",
        "n_days",
    ) == [
        ("irrigation", JAN, 15, 2),
        ("irrigation", FEB, None, 0),
        ("stockwater", JAN, 5, 2),
    ]


@pytest.mark.parametrize(
    ("january", "february", "trusted"),
    [
        (1, 79, True),
        (1, 78, False),
        (4000, None, True),
        (4001, None, False),
        (0, 500, False),
        (math.nan, 500, False),
    ],
)
def test_plausibility_bounds_are_inclusive(spark, january, february, trusted):
    usage_rows = [
        ("w", "industrial", JAN, 1000, january),
        ("w", "municipal", FEB, 1000, february),
        ("w", "industrial", JUL, 1, 1e9),
        ("w", "industrial", FEB, math.nan, 1e9),
    ]
    assert collect_sorted_rows(
        run_usage_screening(spark, usage_rows), "month_end", "water_use", "plausible"
    )[0] == (JAN, "other", trusted)


def test_ratios_fall_back_from_zone_to_group_to_overall(spark):
    zone_and_usage_by_wap = {
        "a1": ("G1", "A", 20),
        "a2": ("G1", "A", 40),
        "a3": ("G1", "A", 0),
        "b": ("G1", "B", 90),
        "c": ("G1", "C", None),
        "d": ("G2", None, 10),
        "d2": ("G2", None, None),
        "e": ("G3", "E", -3),
    }
    usage_rows = [
        (wap, "irrigation", JAN, 100, used_volume)
        for wap, (*_, used_volume) in zone_and_usage_by_wap.items()
    ] + [("e", "frost", JAN, 100, None)]
    screened_df = run_usage_screening(
        spark,
        usage_rows + [("unknown", "irrigation", JAN, 100, 100)],
        {wap: values[:2] for wap, values in zone_and_usage_by_wap.items()},
    )
    imputed_df = usage.impute_from_ratios(
        screened_df, usage.fallback_ratios(screened_df)
    )
    assert_close(
        collect_sorted_rows(imputed_df, "wap", "ratio_level", "imputed", "used_volume"),
        [
            ("a1", "zone", False, 20.0),
            ("a2", "zone", False, 40.0),
            ("a3", "zone", True, 30.0),
            ("b", "zone", False, 90.0),
            ("c", "group", True, 50.0),
            ("d", "none", False, 10.0),
            ("d2", "none", True, None),
            ("e", "none", True, None),
            ("e", "overall", True, 40.0),
        ],
    )
    rates = dict(
        collect_sorted_rows(usage.monthly_rates(imputed_df), "wap", "usage_rate")
    )
    assert (rates["d2"], rates["e"]) == (0, pytest.approx(40 / 31 / 86_400))


def test_tied_exceedances_have_same_rank(spark):
    volume_by_wap = {"a": 30, "b": 30, "c": 15, "d": 10, "e": math.inf}
    tables = make_tables(
        spark,
        usage_monthly=[
            (wap, "irrigation", JAN, 10, volume)
            for wap, volume in volume_by_wap.items()
        ],
    )
    ranked_df = usage_reports.rank_exceedances(tables["usage_monthly"], tables["sites"])
    assert collect_sorted_rows(ranked_df, "wap", "zone_group", "excess_rank") == [
        ("a", None, 1),
        ("b", None, 1),
        ("c", None, 3),
    ]


def test_ratio_model_learns_per_wap_ratios_and_handles_unseen_categories(spark):
    schema = "wap string, water_use string, zone_group string, zone_name string, month_end date, month_ratio double"
    ratio_by_wap = {"frugal": 0.2, "thirsty": 0.8}
    training_rows = [
        (wap, "irrigation", "G", "Z", date(year, 1, 31), ratio_by_wap[wap])
        for wap in ratio_by_wap
        for year in range(1950, 2000)
    ]
    scoring_rows = [
        (wap, "irrigation", "G", "Z", JAN, None) for wap in ratio_by_wap
    ] + [("new", "frost", None, None, JAN, None)]
    training_df = make_df(spark, schema, training_rows)
    predictions_df = usage_model.predict(
        usage_model.train(training_df),
        usage_model.add_baseline(make_df(spark, schema, scoring_rows), training_df),
    )
    expected = [("frugal", 0.5, 0.2), ("new", 0.5, 0.4), ("thirsty", 0.5, 0.8)]
    assert_close(
        collect_sorted_rows(predictions_df, "wap", "baseline_ratio", "predicted_ratio"),
        expected,
        atol=0.02,
    )
    assert usage_model.add_baseline(training_df, training_df.limit(0)).isEmpty()
