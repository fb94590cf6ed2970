"""Tests for source readers and round trips through each file format."""

import csv
import gzip
import math
from datetime import date, datetime, timezone
from types import SimpleNamespace

import pytest

from riverflow import Tables
from riverflow.operators.relational import filter_by_keys
from riverflow.sources import text_files
from riverflow.sources.layers import read_geometry, write_geometry
from riverflow.sources.schemas import SchemaError
from tests.support import (
    assert_same_rows,
    make_df,
    make_tables,
    collect_sorted_rows,
    session_setting,
)
from tests.valley import make_valley_tables

EDGE_CASE_STRINGS = [
    "007",
    " padded ",
    "",
    None,
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "Ōtākaro",
    "#1",
]


def test_csv_round_trip_preserves_strings_doubles_and_timestamps(spark, tmp_path):
    schema = "id string, v double, at timestamp"
    timestamp = datetime(2019, 4, 6, 13, 30, 0, 123_456, timezone.utc)
    df = make_df(
        spark, schema, [(text, 0.1 + 0.2, timestamp) for text in EDGE_CASE_STRINGS]
    )
    with session_setting(spark, "spark.sql.session.timeZone", "Pacific/Auckland"):
        text_files.write_csv(df, f"{tmp_path}/rows")
    assert collect_sorted_rows(
        text_files.read_csv(spark, f"{tmp_path}/rows", schema)
    ) == collect_sorted_rows(df)


def test_manually_edited_site_list_is_read_as_strings(spark, tmp_path):
    (tmp_path / "sites.csv").write_bytes(
        "site,note\r\n0123,x\r\n123\r\n\r\n 45,\r\n".encode("utf-8-sig")
    )
    assert collect_sorted_rows(
        text_files.scan_site_list(spark, f"{tmp_path}/sites.csv")
    ) == [(" 45",), ("0123",), ("123",)]


def test_site_list_round_trip_preserves_edge_case_ids(spark, tmp_path):
    site_list_df = make_df(
        spark,
        "site string",
        [(text,) for text in [*EDGE_CASE_STRINGS, "  ", "site"] if text is not None],
    )
    text_files.write_csv(site_list_df, f"{tmp_path}/sites")
    assert collect_sorted_rows(
        text_files.scan_site_list(spark, f"{tmp_path}/sites")
    ) == collect_sorted_rows(site_list_df)


def test_site_list_without_header_raises(spark, tmp_path):
    (tmp_path / "sites.csv").write_text("0123\n456\n")
    with pytest.raises(Exception, match="`site`"):
        text_files.scan_site_list(spark, f"{tmp_path}/sites.csv").collect()


def test_observation_json_round_trip_preserves_wall_clock_time(spark, tmp_path):
    dst_gap_timestamp = datetime(2018, 9, 30, 2, 30, 0, 1)
    rows = [
        ("01", "mean_humidity", dst_gap_timestamp, v, 171.5, None, "%", None)
        for v in (1, math.nan, None)
    ]
    observations_df = make_tables(spark, met_observations=rows)["met_observations"]
    with session_setting(spark, "spark.sql.session.timeZone", "Pacific/Auckland"):
        text_files.write_json(observations_df, f"{tmp_path}/landed")
        assert_same_rows(
            text_files.scan_observations(spark, f"{tmp_path}/landed"), observations_df
        )


@pytest.mark.parametrize(
    ("table", "kind", "column"),
    [
        ("sites", "point", "location"),
        ("reaches", "line", "vertices"),
        ("unit_catchments", "polygon", "rings"),
    ],
)
def test_layer_round_trip_preserves_features_and_crs(
    spark, tmp_path, table, kind, column
):
    features_df = make_valley_tables(spark)[table].coalesce(1)
    write_geometry(features_df, f"{tmp_path}/layer")
    layer = read_geometry(spark, f"{tmp_path}/layer")
    assert (layer.kind, layer.crs) == (kind, "EPSG:2193")
    restored_df = layer.features.withColumnRenamed("geometry", column).select(
        *features_df.columns
    )
    assert restored_df.toJSON().collect() == features_df.toJSON().collect()


def test_read_geometry_filters_by_attribute(spark, tmp_path):
    write_geometry(make_valley_tables(spark)["sites"], f"{tmp_path}/layer")
    filtered_layer = read_geometry(
        spark,
        f"{tmp_path}/layer",
        {"zone_name": ["Mid", "East"], "zone_group": ["Valley"]},
    )
    assert collect_sorted_rows(filtered_layer.as_text(), "site_id", "wkt") == [
        ("7", "POINT (15000.0 5000.0)")
    ]


def test_wkt_conversion_handles_empty_and_null_lines(spark, tmp_path):
    write_geometry(make_valley_tables(spark)["reaches"], f"{tmp_path}/layer")
    wkt_by_reach = dict(
        collect_sorted_rows(
            read_geometry(spark, f"{tmp_path}/layer").as_text(), "reach_id", "wkt"
        )
    )
    assert [wkt_by_reach[1], wkt_by_reach[3], wkt_by_reach[7]] == [
        "LINESTRING (10000.0 5000.0, 0.0 5000.0)",
        None,
        "LINESTRING EMPTY",
    ]


def test_schema_validation_reports_all_errors(spark, tmp_path):
    make_df(spark, "consent_id int, restr_date date, note string", []).write.parquet(
        f"{tmp_path}/restrictions.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="consent_id is int, not string; restrictions.allowed_fraction is missing",
    ):
        Tables.parquet(spark, str(tmp_path)).check("restrictions")


def test_jdbc_source_passes_options_and_casts_to_declared_schema(spark):
    load_calls = []

    def load(**options):
        load_calls.append(options)
        return make_df(
            spark,
            "REACH_ID int, DOWNSTREAM_ID int, VERTICES string",
            [(1, None, '[{"x": 2, "y": 3.5}]')],
        )

    # The reader is a stub and the JDBC URL is a placeholder, so no database is needed.
    stub_session = SimpleNamespace(read=SimpleNamespace(load=load))
    reaches_df = Tables.jdbc(
        stub_session, "jdbc:example", {"reaches": {"dbtable": "gis.rivers"}}
    )["reaches"]
    assert load_calls == [
        {"format": "jdbc", "url": "jdbc:example", "dbtable": "gis.rivers"}
    ]
    assert (reaches_df.dtypes[0], collect_sorted_rows(reaches_df)) == (
        ("reach_id", "bigint"),
        [(1, None, [(2.0, 3.5)])],
    )


@pytest.mark.parametrize(
    ("wanted", "kept"),
    [([], []), ([2, None], [(2,)]), ([1, 1, 3, 99, None], [(1,), (3,)])],
)
def test_filter_by_keys_handles_small_and_large_key_sets(spark, wanted, kept):
    keys_df = make_df(spark, "id long", [(key,) for key in wanted])
    assert (
        collect_sorted_rows(filter_by_keys(spark.range(5), keys_df, max_listed=2))
        == kept
    )
