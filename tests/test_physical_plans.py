"""Test the physical plan properties that job performance depends on."""

import math
import re
from datetime import timedelta
from unittest.mock import Mock

import pytest

from riverflow import Tables
from riverflow.jobs.naturalisation import NaturalisationJob
from riverflow.jobs.run import RunContext
from riverflow.operators import interpolation, network
from riverflow.plans import archive, climate, consents, zones
from riverflow.plans.flow import FlowEstimation
from riverflow.plans.naturalisation import Naturalisation
from riverflow.plans.recorders import Recorders
from tests.support import (
    RECORDER,
    make_df,
    make_tables,
    make_daily_value_rows,
    collect_sorted_rows,
    sample_folder,
    session_setting,
)
from tests.valley import SETTINGS, START, make_valley_tables


@pytest.fixture
def tables(spark):
    """Yield the sample tables with automatic broadcast joins disabled to simulate large inputs."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.maxMetadataStringLength", "2000"),
    ):
        yield Tables.parquet(spark, sample_folder("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|NestedLoop|BroadcastExchange|SinglePartition|EvalPython",
            plan,
        )
        return plan

    return explain


def shuffle_keys(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\), ", plan)
    ]


def test_readings_use_predicate_pushdown_and_partial_aggregation_before_shuffle(
    tables, plan_of
):
    plan = plan_of(Recorders(tables).gaps())
    above_scan, scan = re.match(
        r"(?s)(.*)FileScan parquet (\[site_id[^\n]*daily_values[^\n]*)", plan
    ).groups()
    assert (
        "In(dataset_id" in scan
        and "GreaterThanOrEqual(obs_date,2007-07-31)" in scan
        and "loaded_at" not in scan
    )
    assert "partial_avg(reading" in above_scan.rpartition("Exchange")[2]


def test_natural_flow_stage_joins_stored_vectors_without_shuffling_daily_rows(
    spark, tmp_path, plan_of
):
    job = NaturalisationJob(
        RunContext(make_valley_tables(spark), str(tmp_path), settings=SETTINGS)
    )
    writer = Mock()
    job.write_natural(writer)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = plan_of(writer.add_table.call_args.args[1])
    above_explode, _, below_explode = plan.partition("Generate posexplode")
    assert "ShuffledHashJoin" in above_explode and "Exchange" not in above_explode
    assert "flow:array<double>" in below_explode


def test_station_eto_uses_two_shuffles(tables, plan_of):
    keys = shuffle_keys(
        plan_of(
            climate.estimate_eto(
                climate.first_monthly_readings(tables["met_observations"])
            )
        )
    )
    assert keys == [{"station_id"}, {"station_id", "variable", "month_end"}]


def test_spatial_joins_are_equi_joins_on_grid_cells(tables, plan_of):
    for joined_df in (
        FlowEstimation(tables).nearby_recorders(),
        zones.check_site_zones(tables["sites"], tables["zones"]),
    ):
        assert any(
            {"_column", "_row"} <= key for key in shuffle_keys(plan_of(joined_df))
        )


def make_flows_df(spark, days, flow_fn=float):
    rows = [("a", START + timedelta(day), flow_fn(day), flow_fn(day)) for day in days]
    return make_df(
        spark, "flow_site string, obs_date date, flow double, natural_flow double", rows
    )


def test_permitted_rates_are_summed_without_exploding_to_daily_rows(tables, plan_of):
    upstream_df = (
        tables["consents"].selectExpr("wap", "'mouth' AS flow_site").distinct()
    )
    plan = plan_of(
        consents.compute_permitted_rates(
            tables["consents"], tables["restrictions"], upstream_df
        )
    )
    assert shuffle_keys(plan)[:2] == [{"flow_site"}, {"_share"}] and "slot#" not in plan


def test_series_status_sorts_only_readings_from_latest_date(tables, plan_of):
    rows = make_daily_value_rows(
        "s", RECORDER, START, [9, 2, math.nan]
    ) + make_daily_value_rows("s", RECORDER, START, [None, 3])
    status_df = archive.series_status(
        make_tables(tables.spark, daily_values=rows)["daily_values"]
    )
    _, semi_join, below_join = plan_of(status_df).partition("LeftSemi")
    assert semi_join and "Sort" not in below_join
    assert collect_sorted_rows(
        status_df, "n_rows", "n_missing", "last_date", "last_reading"
    ) == [(4, 1, START + timedelta(1), 3)]


def test_metered_ledger_and_natural_flow_each_shuffle_monthly_rows_once(
    tables, plan_of
):
    assert set(consents.LEDGER_KEY) not in shuffle_keys(
        plan_of(consents.build_metered_ledger(tables))
    )
    keys = shuffle_keys(plan_of(Naturalisation(tables).natural_flow()))
    assert (
        {"_share"} in keys
        and keys.count({"flow_site"}) == 1
        and {"wap", "month_end"} not in keys
    )


def test_apply_per_tile_batches_small_tiles_without_splitting_them(tables, plan_of):
    def count_tile_rows(table):
        return table.group_by("tile").aggregate([("id", "count")])

    points_df = tables.spark.range(200).selectExpr(
        "id", "id % 40 AS tile", "double(NULL) AS _value"
    )
    with session_setting(
        tables.spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    ):
        sizes_df = interpolation._apply_per_tile(
            points_df,
            points_df,
            ["tile"],
            count_tile_rows,
            "tile long, id_count long",
            limit=100,
        )
        assert "FlatMapGroups" not in plan_of(sizes_df)
        assert collect_sorted_rows(sizes_df) == [(tile, 5) for tile in range(40)]


def test_apply_per_block_bounds_batch_size_without_splitting_tiles(spark):
    def count_block_rows(block):
        yield block.head(1).assign(size=len(block))[["size"]]

    nodes_df = spark.range(700_000).selectExpr(
        "id AS node", "id DIV 70 AS tile_x", "0L AS tile_y"
    )
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            network._apply_per_block(
                nodes_df, count_block_rows, "size long", 0, network.BLOCK_ROWS
            )
        )
    ]
    assert (
        sum(sizes) == 700_000
        and max(sizes) < 110_000
        and not any(size % 70 for size in sizes)
    )
