"""Tests for raw archive extracts and approximate statistics."""

import math
from datetime import date

from riverflow import Period
from riverflow.plans import archive
from riverflow.plans.datasets import DatasetCodes, scan_series
from tests.support import (
    GAUGING,
    LEVEL,
    RECORDER,
    make_tables,
    make_daily_value_rows,
    collect_sorted_rows,
)

START = date(2020, 6, 29)


def daily_values(spark, rows):
    return make_tables(spark, daily_values=rows)["daily_values"]


def test_scan_series_matches_site_ids_exactly_and_keeps_duplicate_and_missing_readings(
    spark,
):
    rows = 2 * make_daily_value_rows(
        "01", RECORDER, START, [1, math.nan, 3]
    ) + make_daily_value_rows("01", GAUGING, START, [4])
    rows += make_daily_value_rows("01", LEVEL, START, [5]) + make_daily_value_rows(
        "1", RECORDER, START, [6]
    )
    tables = make_tables(
        spark, daily_values=rows, site_list=[("01",), ("01",), (" 1",), (None,)]
    )
    inputs = (
        tables["daily_values"],
        tables["dataset_types"],
        tables["site_list"],
        Period(START, date(2020, 6, 30)),
    )

    flows = collect_sorted_rows(scan_series(*inputs), "kind", "reading")
    assert flows == [
        ("manual", 4),
        ("recorder", None),
        ("recorder", None),
        ("recorder", 1),
        ("recorder", 1),
    ]
    levels_df = scan_series(*inputs, kinds={"level": DatasetCodes(measurement_code=1)})
    assert collect_sorted_rows(levels_df, "kind", "reading") == [("level", 5)]


def test_percentiles_include_duplicates_and_negatives_but_exclude_non_finite_readings(
    spark,
):
    values = [-2, 0, 7, 7, 7, 9, 50, math.nan, math.inf]
    rows = make_daily_value_rows("a", RECORDER, START, values) + make_daily_value_rows(
        "void", RECORDER, START, [math.nan]
    )
    assert collect_sorted_rows(
        archive.sketch_percentiles(daily_values(spark, rows))
    ) == [("a", RECORDER, 7, -2, 7, 50)]


def test_percentiles_stay_accurate_when_series_spans_many_partitions(spark):
    n = 200_000
    df = spark.range(n, numPartitions=40).selectExpr(
        "'busy' AS site_id", "1L AS dataset_id", "double(id) AS reading"
    )
    actual = archive.sketch_percentiles(df).first()
    assert all(
        abs(value / n - q) <= 0.002
        for value, q in ((actual.p05, 0.05), (actual.p50, 0.5), (actual.p95, 0.95))
    )


def test_coverage_groups_by_water_year_and_counts_distinct_sites_in_rollup(spark):
    rows = 2 * make_daily_value_rows(
        "01", RECORDER, START, [1, 1, 1]
    ) + make_daily_value_rows("1", RECORDER, START, [1, math.nan])
    actual = collect_sorted_rows(
        archive.sketch_coverage(
            daily_values(
                spark, rows + make_daily_value_rows("1", LEVEL, START, [math.nan])
            )
        )
    )
    assert actual == [
        (RECORDER, None, 7, 2, 4),
        (RECORDER, 2020, 5, 2, 3),
        (RECORDER, 2021, 2, 1, 1),
    ]


def test_high_cardinality_coverage_estimates_ignore_duplicates_and_row_order(spark):
    df = spark.range(150_000).selectExpr(
        "string(id div 3) AS site_id",
        "1L AS dataset_id",
        "DATE '2020-01-01' + int(id % 3) AS obs_date",
        "1D AS reading",
    )
    baseline, with_duplicates = (
        collect_sorted_rows(archive.sketch_coverage(input_df), "n_sites", "n_site_days")
        for input_df in (df, df.union(df.filter("site_id < '3'")).repartition(7))
    )
    assert baseline == with_duplicates
    assert all(
        abs(estimate / exact - 1) < 0.03
        for estimate, exact in zip(baseline[0], (50_000, 150_000))
    )
