"""Tests for usage, allocation and climate reports, using synthetic data and hand-calculated expected values."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from riverflow import Period, Settings
from riverflow.jobs.run import RunContext
from riverflow.jobs.usage import (
    backtest_ratio_model,
    run_usage_from_meters,
    cross_validate_usage_estimates,
)
from riverflow.plans import climate, usage, usage_reports
from tests.support import (
    METER,
    assert_close,
    read_csv_rows,
    make_df,
    make_tables,
    make_daily_value_rows,
    collect_sorted_rows,
)
from tests.valley import ACTIVE, END, SECONDS_PER_MONTH, SETTINGS, START

TWO_YEAR_SETTINGS = Settings(period=Period(START, date(2021, 12, 31)))
NEXT_END = date(2021, 1, 31)
SECONDS_PER_DAY = 86_400
NATURAL_FLOW_SCHEMA = (
    "flow_site string, obs_date date, flow double, natural_flow double"
)
UPSTREAM_WAPS = "flow_site string, wap string", [
    ("low", "a"),
    ("low", "b"),
    ("top", "b"),
]

SITES = [
    (wap, None, 0, 0, *zone)
    for wap, zone in zip(
        "abcde",
        [("G", "One"), ("G", "One"), ("G", "Two"), ("H", "Three"), (None, None)],
    )
]
# Every allocation is 100. WAP b has no reported usage for January 2021.
MONTHLY_USAGE = [
    *(
        (wap, "irrigation", END, 100.0, used_volume)
        for wap, used_volume in zip("abcde", (20.0, 60.0, 80.0, 100.0, 120.0))
    ),
    ("a", "irrigation", NEXT_END, 100.0, 40.0),
    ("b", "irrigation", NEXT_END, 100.0, None),
]
# In this leap year, WAP a is allocated 1 m3/s and WAP b 2 m3/s. Only b is restricted: by 50% one day and 100% the next.
CONSENTS = [
    (
        "c1",
        "a",
        ACTIVE,
        "irrigation",
        date(2020, 1, 2),
        None,
        366.0 * SECONDS_PER_DAY,
        None,
    ),
    *[
        (
            "c2",
            "b",
            ACTIVE,
            "irrigation",
            START,
            date(2020, 1, 4),
            732.0 * SECONDS_PER_DAY,
            None,
        )
    ]
    * 2,
]
RESTRICTIONS = [
    ("c2", date(2020, 1, day), fraction)
    for day, fraction in ((2, 0.5), (2, 0.9), (3, 0.0), (4, -1.0), (9, 0.0))
]


@pytest.fixture
def tables(spark):
    return make_tables(
        spark,
        sites=SITES,
        usage_monthly=MONTHLY_USAGE,
        consents=CONSENTS,
        restrictions=RESTRICTIONS,
    )


def make_natural_flow_rows(site, flows, start=START):
    return [
        (site, start + timedelta(offset), 0.0, float(flow))
        for offset, flow in enumerate(flows)
    ]


def test_mean_ratios_are_computed_from_source_rows_at_every_level(tables):
    mean_ratios_df = usage.mean_ratios(
        usage.screen_usage(tables["usage_monthly"], tables["sites"], TWO_YEAR_SETTINGS)
    )
    assert_close(
        collect_sorted_rows(mean_ratios_df.drop("water_use", "month_of_year")),
        [
            ("group", "G", None, 0.5, 4),
            ("group", "H", None, 1.0, 1),
            ("overall", None, None, 0.7, 6),
            ("zone", "G", "One", 0.4, 3),
            ("zone", "G", "Two", 0.8, 1),
            ("zone", "H", "Three", 1.0, 1),
        ],
    )


def test_zone_summary_distinguishes_measured_from_imputed_usage(tables):
    summary_df = usage_reports.summarise_zone_usage(
        usage.screen_and_impute_usage(
            tables["usage_monthly"], tables["sites"], TWO_YEAR_SETTINGS
        )
    )
    assert_close(
        collect_sorted_rows(
            summary_df.filter("water_year = 2021 OR report_level = 'overall'")
        ),
        [
            ("group", "G", None, 2021, 2, 200.0, 80.0, 0.5),
            ("overall", None, None, 2020, 5, 500.0, 380.0, 1.0),
            ("overall", None, None, 2021, 2, 200.0, 80.0, 0.5),
            ("zone", "G", "One", 2021, 2, 200.0, 80.0, 0.5),
        ],
    )


def test_cross_validation_uses_most_specific_level_with_other_waps(tables, tmp_path):
    context = RunContext(tables, str(tmp_path), settings=TWO_YEAR_SETTINGS)
    assert_close(
        collect_sorted_rows(
            cross_validate_usage_estimates(context),
            "wap",
            "ratio_level",
            "estimated_volume",
        ),
        [
            *[("a", "zone", 60.0)] * 2,
            ("b", "zone", 30.0),
            ("c", "group", 40.0),
            ("d", "overall", 64.0),
            ("e", "none", None),
        ],
    )
    report = read_csv_rows(
        context.store("usage_estimate_validation").find().csv_path("errors")
    )
    errors_by_level = {row["ratio_level"]: row for row in report}
    assert [
        float(errors_by_level["zone"][metric])
        for metric in ("bias", "mean_absolute_error")
    ] == pytest.approx([10, 30])


def test_backtest_reports_model_and_baseline_errors(tables, tmp_path):
    context = RunContext(tables, str(tmp_path), settings=TWO_YEAR_SETTINGS)
    (prediction,) = backtest_ratio_model(context, train_until=END).collect()
    report = read_csv_rows(context.store("usage_ratio_model").find().csv_path("errors"))
    metrics = [
        float(value) for row in report for value in row.values() if value[:1].isdigit()
    ]
    # The mean ratio in the training year is 0.76, and the held-out ratio is 0.4.
    assert (
        pytest.approx(0.36) in metrics
        and pytest.approx(abs(prediction.predicted_ratio - 0.4)) in metrics
    )


def test_unmetered_usage_is_imputed_from_metered_ratio_and_restricted_allocation(
    spark, tables, tmp_path
):
    # WAP a uses half of its 30-day allocation. WAP b's restricted allocation equals 5 days at 1 m3/s.
    meter_readings_df = make_tables(
        spark,
        daily_values=make_daily_value_rows(
            "a", METER, START, [5 * SECONDS_PER_DAY, 10 * SECONDS_PER_DAY]
        ),
    )["daily_values"]
    stage = run_usage_from_meters(
        RunContext(
            tables.replacing(daily_values=meter_readings_df),
            str(tmp_path),
            settings=SETTINGS,
        )
    )
    assert_close(
        collect_sorted_rows(stage.rows()),
        [
            ("a", END, 15.0 * SECONDS_PER_DAY, 15 / 31, 0),
            ("b", END, 2.5 * SECONDS_PER_DAY, 2.5 / 31, 1),
        ],
    )


def test_volume_balance_counts_gap_filled_month(spark):
    days = [START + timedelta(n) for n in range(91)]
    monthly_rows = [("a", END, 1.0), ("a", date(2020, 3, 31), 2.0)]
    daily_df = make_df(
        spark,
        "wap string, obs_date date, usage_rate double",
        [("a", day, 2.0) for day in days],
    )
    monthly_df = make_df(
        spark, "wap string, month_end date, usage_rate double", monthly_rows
    )
    balance_df = usage_reports.volume_balance(daily_df, monthly_df)
    assert collect_sorted_rows(balance_df) == [
        (
            "a",
            2020,
            182 * SECONDS_PER_DAY,
            3 * SECONDS_PER_MONTH,
            58 * SECONDS_PER_DAY,
            1,
        )
    ]


def test_eto_is_compared_with_normals_and_accumulated_by_water_year(spark):
    eto_by_month = {
        date(2019, 6, 30): 10.0,
        date(2019, 7, 31): 0.0,
        date(2019, 8, 31): 5.0,
        date(2020, 6, 30): 30.0,
    }
    eto_df = make_df(
        spark,
        "station_id string, month_end date, eto_mm double",
        [("s", *item) for item in eto_by_month.items()],
    )
    assert [
        row[2:] for row in collect_sorted_rows(climate.compare_with_normals(eto_df))
    ] == [
        (2019, 10, 20, 0.5, 10, 20),
        (2020, 0, 0, None, 0, 0),
        (2020, 5, 5, 1, 5, 5),
        (2020, 30, 20, 1.5, 35, 25),
    ]


def test_irrigation_response_matches_least_squares_fit(spark, tables):
    zone_eto_rows = [
        ("G", "One", END, 100),
        ("G", "One", NEXT_END, 100),
        ("G", "Two", END, 200),
        ("H", "Three", END, 9),
    ]
    response_df = usage_reports.fit_irrigation_response(
        usage.screen_usage(tables["usage_monthly"], tables["sites"], TWO_YEAR_SETTINGS),
        make_df(
            spark,
            "zone_group string, zone_name string, month_end date, eto_mm double",
            zone_eto_rows,
        ),
        min_obs=4,
    )
    # The fit passes through the means 0.4 and 0.8. The residual sum of squares is 0.08 of a total 0.2.
    assert_close(collect_sorted_rows(response_df), [("G", 4, 0.0, 0.004, 0.6)])
