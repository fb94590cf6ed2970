"""Tests for recorders, flow estimation and naturalisation on the synthetic valley dataset."""

import math
from dataclasses import replace
from datetime import date, timedelta

import pytest

from riverflow.plans import flow, regimes
from riverflow.plans.flow import FlowEstimation
from riverflow.plans.naturalisation import Naturalisation, wap_daily_rates
from riverflow.plans.recorders import Recorders
from riverflow.sources.text_files import read_csv, write_csv
from tests.support import (
    METER,
    RECORDER,
    assert_close,
    make_df,
    make_tables,
    make_daily_value_rows,
    collect_sorted_rows,
)
from tests.valley import (
    END,
    TABLE_ROWS,
    SETTINGS,
    START,
    expected_natural_flow,
    make_valley_tables,
)

FLOWS_SCHEMA = "site_id string, obs_date date, flow double"


@pytest.fixture(scope="module")
def estimation(spark):
    return FlowEstimation(make_valley_tables(spark), SETTINGS)


def make_recorders(spark, settings=SETTINGS, **series) -> Recorders:
    catalogue = [(site, RECORDER, START, END) for site in series]
    rows = [
        row
        for site, values in series.items()
        for row in make_daily_value_rows(site, RECORDER, START, values)
    ]
    return Recorders(
        make_tables(spark, series_summary=catalogue, daily_values=rows), settings
    )


def test_selects_latest_ending_series_that_covers_period(estimation):
    assert collect_sorted_rows(
        estimation.recorders.catalogue, "site_id", "dataset_id"
    ) == [("007", RECORDER), ("broken", RECORDER)]


def test_date_missing_from_all_recorders_is_filled_only_with_calendar_axis(spark):
    series = [1, None, *[3] * 29]
    assert make_recorders(spark, a=series).completed().count() == 30
    calendar_axis_df = make_recorders(
        spark, replace(SETTINGS, calendar_axis=True), a=series
    ).completed()
    assert collect_sorted_rows(calendar_axis_df.filter("filled")) == [
        ("a", date(2020, 1, 2), 2, True)
    ]


def test_reports_all_gap_types(spark):
    gaps_df = make_recorders(spark, a=[None, math.nan, 0, None, -1], silent=[]).gaps()
    assert collect_sorted_rows(gaps_df) == [
        ("a", START, date(2020, 1, 2), 2, "leading"),
        ("a", date(2020, 1, 4), date(2020, 1, 4), 1, "interior"),
        ("a", date(2020, 1, 6), END, 26, "trailing"),
        ("silent", START, END, 31, "whole"),
    ]


def test_flatline_detection_ignores_zero_flow(spark):
    flatlines_df = make_recorders(
        spark, a=[*[0] * 8, *[0.1] * 7, None, *[0.1] * 6]
    ).flatlines()
    assert collect_sorted_rows(flatlines_df) == [
        ("a", date(2020, 1, 9), date(2020, 1, 15), 7, 0.1)
    ]


def test_distant_recorder_is_pruned_but_still_contributes_to_date_axis(spark):
    tables = make_valley_tables(
        spark,
        sites=[*TABLE_ROWS["sites"], ("distant", None, 400_000, 0, None, None)],
        series_summary=[
            *TABLE_ROWS["series_summary"][:2],
            ("distant", RECORDER, START, END),
        ],
        daily_values=[
            *TABLE_ROWS["daily_values"],
            *make_daily_value_rows("distant", RECORDER, START, [1] * 31),
        ],
    )
    pruned = FlowEstimation(tables, SETTINGS)
    assert collect_sorted_rows(pruned.complete_recorders, "site_id") == [("007",)]
    assert_close(
        collect_sorted_rows(pruned.daily().drop("estimated")),
        [row[:3] for row in expected_natural_flow()],
    )


def test_regression_recovers_known_coefficients(estimation):
    (model,) = estimation.models().collect()
    assert (model.flow_site, model.predictors, model.n_obs, model.f_value) == (
        "7",
        ["007"],
        8,
        math.inf,
    )
    assert (model.intercept, *model.slopes) == pytest.approx((math.log(0.5), 1))
    assert collect_sorted_rows(estimation.extrapolation()) == [("7", 6, 9.5, 31, 2, 21)]


def test_site_status_reports_flow_source_or_failure_reason(estimation):
    assert collect_sorted_rows(estimation.site_status()) == [
        (" 7", "unknown", 0, 0),
        ("007", "recorded", 0, 0),
        ("7", "modelled", 1, 8),
        ("broken", "incomplete", 0, 0),
        ("eddy", "no_fit", 1, 0),
        ("far", "no_recorder", 0, 0),
        ("lost", "no_position", 0, 0),
        ("pool", "no_fit", 1, 0),
        ("sparse", "no_fit", 1, 7),
    ]
    assert collect_sorted_rows(
        estimation.daily().groupBy("flow_site", "estimated").count()
    ) == [
        ("007", False, 31),
        ("7", True, 31),
    ]
    assert collect_sorted_rows(estimation.sites_with_flow()) == [("007",), ("7",)]


def test_report_csv_round_trip_preserves_ids_and_coefficients(
    spark, estimation, tmp_path
):
    edge_case_row = (
        "0123",
        ["a, b", ' 5%2C"'],
        [0.1 + 0.2, -1e-300],
        1 / 3,
        9,
        1.0,
        math.inf,
    )
    models_df = spark.createDataFrame([edge_case_row], estimation.models().schema)
    write_csv(flow.models_to_report(models_df), f"{tmp_path}/report")
    assert collect_sorted_rows(
        flow.models_from_report(
            read_csv(spark, f"{tmp_path}/report", flow.REPORT_SCHEMA)
        )
    ) == [edge_case_row]


def test_extend_flows_predicts_beyond_period_end(estimation):
    extended_flows = collect_sorted_rows(
        flow.extend_flows(estimation.models(), estimation.recorders)
    )
    assert_close(
        extended_flows, [("7", date(2020, 2, 1), 25.0), ("7", date(2020, 2, 2), 0.0005)]
    )


def test_infill_keeps_observed_values_and_estimates_missing_days(estimation):
    expected = [
        (
            "broken",
            START + timedelta(day),
            -4.0 if day == 12 else 30.0 + 3 * day,
            day > 12,
            "007",
        )
        for day in range(31)
    ]
    assert_close(
        collect_sorted_rows(flow.infill_recorders(estimation.recorders)), expected
    )


def test_natural_flow_adds_each_upstream_abstraction_once(spark):
    assert_close(
        collect_sorted_rows(
            Naturalisation(make_valley_tables(spark), SETTINGS).natural_flow()
        ),
        expected_natural_flow(),
    )


def test_natural_flow_uses_metered_usage_when_enabled(spark):
    metered_tables = make_valley_tables(
        spark,
        daily_values=TABLE_ROWS["daily_values"]
        + make_daily_value_rows("w-low", METER, START, [0.864] * 31),
    )
    natural_flow_df = Naturalisation(
        metered_tables, replace(SETTINGS, usage_from_meters=True)
    ).natural_flow()
    assert_close(
        collect_sorted_rows(natural_flow_df, "flow_site", "usage_rate"),
        [("007", 1e-5)] * 31 + [("7", 0.0)] * 31,
        atol=1e-15,
    )


@pytest.mark.parametrize(("zero_fill", "midwinter_rate"), [(False, 2.0), (True, 0.0)])
def test_months_without_allocation_are_interpolated_or_zero_filled(
    spark, zero_fill, midwinter_rate
):
    rates_df = make_df(
        spark,
        "wap string, month_end date, usage_rate double",
        [("w", date(2020, m, 30), 2) for m in (4, 9)],
    )
    daily_df = wap_daily_rates(
        rates_df, rates_df.select("wap"), replace(SETTINGS, zero_fill_months=zero_fill)
    )
    rates_by_day = dict(collect_sorted_rows(daily_df, "obs_date", "usage_rate"))
    assert (len(rates_by_day), rates_by_day[date(2020, 7, 1)]) == (183, midwinter_rate)


def test_baseflow_matches_recursive_filter_and_is_bounded_by_total_flow(spark):
    flows_df = make_df(
        spark,
        FLOWS_SCHEMA,
        [
            ("a", START + timedelta(day), value)
            for day, value in enumerate([2, 10, 9, -1, 4])
        ],
    )
    quickflows = [0, 7.7, 0.925 * 7.7 - 0.9625, 0, 3.85]
    actual = [
        baseflow
        for _, baseflow in collect_sorted_rows(
            regimes.separate_baseflow(flows_df), "obs_date", "baseflow"
        )
    ]
    assert actual == pytest.approx(
        [total - quickflow for total, quickflow in zip([2, 10, 9, 0, 4], quickflows)]
    )


def test_regime_clustering_is_scale_invariant(spark):
    rising = range(1, 13)
    series = {
        "small": rising,
        "large": [0.7 * v for v in rising],
        "flat": [2] * 12,
        "dry": [0] * 12,
        "short": [1] * 11,
    }
    rows = [
        (site, date(2020, month + 1, 1), v)
        for site, values in series.items()
        for month, v in enumerate(values)
    ]
    clustered_df = regimes.cluster_regimes(make_df(spark, FLOWS_SCHEMA, rows))
    assert collect_sorted_rows(clustered_df, "site_id", "cluster_no") == [
        ("flat", 1),
        ("large", 0),
        ("small", 0),
    ]
    assert collect_sorted_rows(regimes.mean_profiles(clustered_df)) == [
        (0, 2, pytest.approx([v / 6.5 for v in rising])),
        (1, 1, [1] * 12),
    ]
