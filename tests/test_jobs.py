"""End-to-end job tests on small inputs, covering outputs, stage reuse and validation."""

import math
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riverflow import Box, Period, Plausibility, Settings
from riverflow.jobs import archive, climate, inputs
from riverflow.jobs.naturalisation import (
    NaturalisationJob,
    compare_with_earlier_run,
    describe_sheets,
    export_sheets,
    read_delineation,
    run_flow_estimates,
    run_natural_flow,
    summarise_takes,
)
from riverflow.jobs.run import RunContext
from riverflow.plans.flow import FlowEstimation
from riverflow.queries import Options
from riverflow.queries.natural_flow import site_usage_rate
from riverflow.sources import text_files
from riverflow.sources.schemas import SchemaError
from tests.support import (
    GAUGING,
    RECORDER,
    assert_close,
    assert_same_rows,
    read_csv_rows,
    make_df,
    utc_datetime,
    make_tables,
    make_daily_value_rows,
    collect_sorted_rows,
    sample_folder,
    session_setting,
    make_square,
)
from tests.valley import (
    END,
    TABLE_ROWS,
    SETTINGS,
    START,
    expected_natural_flow,
    make_valley_tables,
)

RUN_DATE = date(2020, 7, 1)


class InterruptedFlowJob(NaturalisationJob):
    def write_flow(self, writer):
        writer.add_table("flow_estimates", self.run.spark.range(1))
        raise InterruptedError


def test_naturalisation_job_resumes_after_interruption_and_publishes_all_outputs(
    spark, tmp_path
):
    run = RunContext(make_valley_tables(spark), str(tmp_path), RUN_DATE, SETTINGS)
    with pytest.raises(InterruptedError):
        InterruptedFlowJob(run).natural.rows()

    job = NaturalisationJob(run)
    stages = (job.takes, job.usage, job.flow, job.natural)
    assert [stage.reused for stage in stages] == [True, True, False, False]
    assert_close(collect_sorted_rows(job.natural.rows()), expected_natural_flow())
    assert [
        {name for name in stage.snapshot.outputs if "." in name} for stage in stages
    ] == [
        {
            "flow_sites.layer",
            "upstream_waps.layer",
            "upstream_takes.csv",
            "sites_without_catchment.csv",
        },
        {"usage_ratios.csv", "completed_usage.csv", "usage_estimates.csv"},
        {"flow_estimates.csv", "flow_models.csv", "flow_site_status.csv"},
        {"site_usage_rate.csv", "natural_flow.csv"},
    ]
    export_path = job.natural.snapshot.csv_path("natural_flow")
    assert "run_date=2020-07-01" in export_path
    assert ["007", "2020-01-05", "14.0", "1.23", "15.23"] in [
        list(row.values()) for row in read_csv_rows(export_path)
    ]
    assert run_natural_flow(replace(run, sheets=True)).reused and job.sheets.reused
    assert_close(
        collect_sorted_rows(export_sheets(run, job.natural.rows())),
        expected_natural_flow(),
    )
    assert_close(
        collect_sorted_rows(
            describe_sheets(job.sheets).filter("flow_site = '007'").drop("flow_site")
        ),
        [
            ("flow_estimates", "flow", 31, START, END, 10.0, 25.0, 40.0),
            ("natural_flow", "flow", 31, START, END, 10.0, 25.0, 40.0),
            ("natural_flow", "natural_flow", 31, START, END, 11.23, 26.23, 41.23),
            ("natural_flow", "usage_rate", 31, START, END, 1.23, 1.23, 1.23),
        ],
    )

    delineation = read_delineation(job.catchments.snapshot)
    assert collect_sorted_rows(delineation.polygons.dropna(), "reach_id") == [
        (1,),
        (2,),
        (3,),
    ]
    upstream_pairs = [
        (site, reach) for site in ("007", "7", "broken") for reach in (2, 3)
    ]
    assert collect_sorted_rows(delineation.pieces(), "flow_site", "reach_id") == [
        ("007", 1),
        *upstream_pairs,
    ]


def test_catchments_are_reused_across_run_dates_until_network_changes(spark, tmp_path):
    def summarise_downstream_site(day, **overrides):
        run = RunContext(
            make_valley_tables(spark, **overrides),
            str(tmp_path),
            date(2020, 7, day),
            SETTINGS,
            reuse_catchments=True,
        )
        return collect_sorted_rows(
            summarise_takes(run)
            .filter("flow_site = '007'")
            .drop("run_date", "flow_site")
        )

    assert summarise_downstream_site(1, consents=TABLE_ROWS["consents"][:1]) == [
        (False, 3, 3e8, 1, 1)
    ]
    assert summarise_downstream_site(2, reaches=TABLE_ROWS["reaches"][::-1]) == [
        (True, 3, 3e8, 3, 2)
    ]
    assert summarise_downstream_site(3, reaches=TABLE_ROWS["reaches"][:2]) == [
        (False, 2, 2e8, 2, 2)
    ]
    assert len(list(tmp_path.glob("catchments/*/attempt-*"))) == 2


def test_stage_is_invalidated_by_input_changes_but_not_unused_settings(spark, tmp_path):
    def run_monthly_stage(scale, **settings):
        return climate.run_met_monthly(
            Options(Settings(**settings), str(tmp_path)).run(
                spark, sample_folder(scale)
            )
        )

    small = run_monthly_stage("sf0.001")
    large = run_monthly_stage("sf0.01")
    assert not large.reused and large.rows().count() > small.rows().count()
    assert run_monthly_stage("sf0.01", min_gaugings=20).reused


def test_stage_is_invalidated_when_any_dependency_changes(spark, tmp_path):
    def run_first_stage(run):
        return run.table_stage("first", lambda: spark.range(2))

    def run_second_stage(run):
        return run.table_stage(
            "second", run_first_stage(run).rows, run_first_stage(run)
        )

    run = RunContext(
        make_valley_tables(spark), str(tmp_path), RUN_DATE
    ).with_filed_sites()
    assert [run_second_stage(run).reused, run_second_stage(run).reused] == [False, True]

    assert not run_second_stage(replace(run, run_date=date(2020, 7, 2))).reused
    assert run_second_stage(run).reused

    next(
        Path(run_first_stage(run).snapshot.csv_path("first")).glob("*.csv")
    ).write_text("")
    assert [run_first_stage(run).reused, run_second_stage(run).reused] == [False, False]

    other_sites_run = RunContext(
        make_valley_tables(spark, site_list=[("7",)]), str(tmp_path), RUN_DATE
    ).with_filed_sites()
    assert not run_first_stage(other_sites_run).reused
    assert not run_first_stage(replace(other_sites_run, settings=SETTINGS)).reused


def test_schema_mismatch_fails_before_writing_output(spark, tmp_path):
    tables = make_valley_tables(spark).replacing(
        site_list=make_df(spark, "site int", [(7,)])
    )
    with pytest.raises(SchemaError, match="site_list.site is int"):
        run_natural_flow(RunContext(tables, str(tmp_path)))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "make",
    [
        lambda: Period(END, START),
        lambda: Period("2020-01-01", END),
        lambda: Settings(min_gaugings=2),
        lambda: Settings(search_radius=math.nan),
        lambda: Settings(gap_limit=-1),
        lambda: Plausibility(year_min=3),
        lambda: Box(0, 10, 1, 5),
        lambda: RunContext(None, "results", datetime(2020, 1, 1)),
    ],
)
def test_rejects_invalid_parameters(make):
    with pytest.raises(ValueError):
        make()


def test_run_comparison_reports_changes_from_late_arriving_data(spark, tmp_path):
    late_load_time = utc_datetime(date(2020, 3, 1), hour=0)
    rows = [
        (*row[:4], late_load_time) if row[1] == GAUGING else row
        for row in TABLE_ROWS["daily_values"]
    ]
    tables = make_valley_tables(
        spark, daily_values=[*rows, ("007", RECORDER, END, 41.0, late_load_time)]
    )
    changes_df = compare_with_earlier_run(
        RunContext(tables, str(tmp_path), RUN_DATE, SETTINGS), late_load_time.date()
    )
    assert_close(
        collect_sorted_rows(changes_df),
        [("007", 0, 0, 1, 30, 0.5), ("7", 31, 0, 0, 0, None)],
    )


def test_climate_job_reuses_stages(spark, tmp_path):
    station_coords = {
        "a": (172.5, -44.4),
        "b": (173.5, -44.4),
        "c": (173.0, -43.5),
        "outside": (160.0, -44.0),
    }
    observations = [
        (station, name, datetime(2020, 1, 9), value, *coords, None, None)
        for station, coords in station_coords.items()
        for name, value in (("mean_min_temp", 10), ("mean_max_temp", 22))
    ]
    tables = make_tables(
        spark,
        met_observations=observations,
        zones=[("Z", "G", 0, [make_square(1_600_000, 5_128_000, 10)])],
    )
    run = RunContext(
        tables,
        str(tmp_path),
        RUN_DATE,
        replace(SETTINGS, station_box=Box(170, -50, 175, -40)),
    )
    station_eto = [
        eto
        for (eto,) in collect_sorted_rows(climate.run_station_eto(run).rows(), "eto_mm")
    ]
    (zone_row,) = read_csv_rows(climate.run_zone_eto(run).snapshot.csv_path("zone_eto"))
    assert (
        len(station_eto) == 3
        and station_eto[0] < float(zone_row["eto_mm"]) < station_eto[-1]
    )
    assert (
        climate.run_zone_eto(run).reused
        and len(list(tmp_path.glob("*/*/attempt-*"))) == 3
    )


def test_ingest_splits_delivery_into_accepted_and_quarantined_lines(spark, tmp_path):
    # The errors in these lines are synthetic test data.
    outcome_by_line = {
        "007,1,2020-01-01,1.5,2020-01-02T00:00:00Z": "accepted",
        "007,1,2020-01-02,fault,2020-01-02T00:00:00Z": "malformed",
        "007,1,2020-02-31,1.5,2020-01-02T00:00:00Z": "malformed",
        "007,1": "malformed",
        "07,99,2020-01-01,,2020-01-02T00:00:00Z": "unknown_dataset",
        "07,1,2020-01-01,,2020-01-02T00:00:00Z": "unknown_site",
        "7,1,2020-01-01,,2020-01-02T00:00:00Z": "no_reading",
    }
    (tmp_path / "delivery.csv").write_text(
        "\n".join(["site_id,dataset_id,obs_date,reading,loaded_at", *outcome_by_line])
    )
    run = RunContext(make_valley_tables(spark), f"{tmp_path}/results", RUN_DATE)
    counts_df = archive.ingest_delivery(run, f"{tmp_path}/delivery.csv", "january")
    assert dict(collect_sorted_rows(counts_df, "outcome", "n_rows")) == {
        outcome: [*outcome_by_line.values()].count(outcome)
        for outcome in outcome_by_line.values()
    }
    stored_df = run.store("deliveries/january").read(name="lines")
    assert collect_sorted_rows(
        stored_df.filter("status = 'accepted'"), "site_id", "obs_date", "reading"
    ) == [("007", START, 1.5)]
    assert collect_sorted_rows(
        stored_df.filter("raw_line LIKE '%fault%'"), "status", "obs_date"
    ) == [("quarantined", date(2020, 1, 2))]


def test_ingest_isolates_unclosed_quote_and_splits_large_file_across_tasks(
    spark, tmp_path
):
    lines = ["007,1,2020-01-01,1.5,2020-01-02T00:00:00Z"] * 1_000
    # The unclosed quote is synthetic test data.
    lines[10] = '007,1,"2020-01-01,1.5,2020-01-02T00:00:00Z'
    (tmp_path / "delivery.csv").write_text(
        "\n".join(["site_id,dataset_id,obs_date,reading,loaded_at", *lines])
    )
    run = RunContext(make_valley_tables(spark), f"{tmp_path}/results", RUN_DATE)
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "8k"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.shuffle.partitions", "16"),
    ):
        counts_df = archive.ingest_delivery(run, f"{tmp_path}/delivery.csv", "january")
    assert collect_sorted_rows(counts_df, "outcome", "n_rows") == [
        ("accepted", 999),
        ("malformed", 1),
    ]
    assert len(list(tmp_path.glob("results/**/status=accepted/*.parquet"))) > 1


def test_merge_updates_daily_value_with_late_and_additional_readings(spark, tmp_path):
    store = archive.DailyValueStore(spark, str(tmp_path))
    for name, values in (
        ("first", [1, math.nan]),
        ("second", [2]),
        ("third", [6]),
        ("second", [2]),
    ):
        store.merge(
            make_tables(
                spark, daily_values=make_daily_value_rows("s", RECORDER, START, values)
            )["daily_values"],
            name,
        )
    assert collect_sorted_rows(store.read(), "obs_date", "reading", "n_readings") == [
        (START, 3, 3),
        (date(2020, 1, 2), None, 0),
    ]


def test_catalogue_refresh_never_shrinks_date_ranges_and_is_idempotent(spark, tmp_path):
    catalogue = [
        ("open", RECORDER, None, END),
        ("wide", RECORDER, date(1980, 1, 1), END),
        ("void", RECORDER, None, None),
    ]
    rows = [
        row
        for site in ("open", "wide", "new")
        for row in make_daily_value_rows(site, RECORDER, START, [1, math.nan])
    ]
    run = RunContext(
        make_tables(spark, series_summary=catalogue, daily_values=rows), str(tmp_path)
    )
    refreshed = collect_sorted_rows(archive.refresh_catalogue(run).drop("dataset_id"))
    assert refreshed == [
        ("new", START, START, "inserted"),
        ("open", START, END, "updated"),
        ("void", None, None, "unchanged"),
        ("wide", date(1980, 1, 1), END, "unchanged"),
    ]
    assert collect_sorted_rows(archive.refresh_catalogue(run).drop("dataset_id")) == [
        (*row[:3], "unchanged") for row in refreshed
    ]


def test_validation_counts_and_stores_failing_rows(spark, tmp_path):
    run = RunContext(make_valley_tables(spark), str(tmp_path))
    failure_counts = dict(
        collect_sorted_rows(inputs.validate_inputs(run), "check_name", "n_failed")
    )
    expected = {
        "list_unknown": 2,
        "site_position": 1,
        "site_zone": 6,
        "value_missing": 1,
        "reach_link": 1,
        "reach_polygon": 3,
    }
    assert (
        len(failure_counts) == 11
        and {name: count for name, count in failure_counts.items() if count} == expected
    )
    broken_link_df = (
        run.store("input_failures").read().filter("check_name = 'reach_link'")
    )
    assert collect_sorted_rows(broken_link_df, "row") == [
        ('{"reach_id":7,"downstream_id":404,"vertices":[]}',)
    ]


def part_file_extensions(path):
    return {part.suffix for part in Path(path).rglob("part-*")}


def test_naturalisation_job_gzips_only_large_exports(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "MAX_PLAIN_ROWS", 61)
    job = NaturalisationJob(
        RunContext(make_valley_tables(spark), str(tmp_path), RUN_DATE, SETTINGS)
    )
    export_path = job.natural.snapshot.csv_path("natural_flow")
    gzipped = {part.parent.name for part in tmp_path.rglob("part-*.csv.gz")}
    assert gzipped == {"flow_estimates.csv", "natural_flow.csv", "site_usage_rate.csv"}
    reloaded_df = text_files.read_csv(spark, export_path, job.natural.rows().schema)
    assert_close(collect_sorted_rows(reloaded_df), expected_natural_flow())
    assert part_file_extensions(job.usage.snapshot.csv_path("usage_estimates")) == {
        ".csv"
    }


def test_large_wide_export_is_gzipped_and_read_back_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(text_files, "MAX_PLAIN_ROWS", 1_000)
    measures = (
        f"abs(hash(id, '{name}')) / 1000 AS {name}"
        for name in ("flow", "usage_rate", "natural_flow")
    )
    natural_flow_df = spark.range(9_000).selectExpr(
        "'007' AS flow_site", "date_from_unix_date(id) AS obs_date", *measures
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20k"):
        reloaded_df = export_sheets(
            RunContext(make_valley_tables(spark), str(tmp_path)), natural_flow_df
        )
        reloaded_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert part_file_extensions(tmp_path) == {".gz"} and collect_sorted_rows(
        reloaded_df
    ) == collect_sorted_rows(natural_flow_df)


def test_flow_stage_stores_one_vector_per_recorder_and_reuses_gzipped_export(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "MAX_PLAIN_ROWS", 61)
    run = RunContext(make_valley_tables(spark), str(tmp_path), RUN_DATE, SETTINGS)
    assert FlowEstimation(run.tables, SETTINGS).complete_recorders.columns == [
        "site_id",
        "flow",
    ]
    assert part_file_extensions(
        run_flow_estimates(run).snapshot.csv_path("flow_estimates")
    ) == {".gz"}
    assert run_flow_estimates(run).reused


def test_large_usage_rate_export_is_gzipped_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "MAX_PLAIN_ROWS", 1_000)
    rates_df = site_usage_rate(
        spark, sample_folder("sf0.001"), Options(results=str(tmp_path))
    )
    (export_path,) = tmp_path.glob("site_usage_rate/*/*/site_usage_rate.csv")
    assert part_file_extensions(export_path) == {".gz"}
    assert_same_rows(
        text_files.read_csv(spark, str(export_path), rates_df.schema), rates_df, atol=0
    )


def test_stored_daily_values_and_revisions_use_zstd_compression(spark, tmp_path):
    store = archive.DailyValueStore(spark, str(tmp_path))
    for name, values in (("first", [1, 5]), ("second", [3])):
        store.merge(
            make_tables(
                spark, daily_values=make_daily_value_rows("s", RECORDER, END, values)
            )["daily_values"],
            name,
        )
    assert collect_sorted_rows(store.read(), "reading", "n_readings") == [
        (2, 2),
        (5, 1),
    ]
    codecs = [
        pq.read_metadata(part).row_group(0).column(0).compression
        for part in tmp_path.rglob("*.parquet")
    ]
    assert codecs == ["ZSTD"] * 4
