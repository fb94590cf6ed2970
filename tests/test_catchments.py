"""Tests for catchment delineation on the synthetic valley dataset."""

from datetime import date

import pytest

from riverflow.functions.geometry import polygon_area
from riverflow.plans import rivers
from riverflow.plans.catchments import Catchments, select_upstream_consents
from riverflow.plans.sites import locate_sites
from tests.support import collect_sorted_rows
from tests.valley import SETTINGS, make_valley_tables


@pytest.fixture(scope="module")
def catchments(spark):
    return Catchments(make_valley_tables(spark), SETTINGS)


def test_locate_sites_matches_ids_exactly_and_counts_duplicates(catchments):
    located_df = locate_sites(
        catchments.tables["site_list"], catchments.tables["sites"]
    )
    by_site = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            located_df, "flow_site", "n_listed", "site_status", "x"
        )
    }
    assert [by_site[site] for site in (" 7", "007", "7", "lost")] == [
        (1, "unknown", None),
        (1, "ok", 5_000),
        (2, "ok", 15_000),
        (1, "no_position", None),
    ]


def test_sites_far_from_a_river_have_no_reach(catchments):
    by_site = {
        site: rest for site, *rest in collect_sorted_rows(catchments.site_reaches())
    }
    assert (by_site["007"], by_site["sparse"], "lost" in by_site) == (
        [1, 20.0],
        [None, None],
        False,
    )


def test_upstream_traversal_handles_unmapped_reaches_and_cycles(catchments):
    expected_paths = {
        "007": [1, 2, 3],
        "7": [2, 3],
        "broken": [2, 3],
        "eddy": [8, 9],
        "pool": [9, 8],
    }
    expected = sorted(
        (site, reach, hops)
        for site, path in expected_paths.items()
        for hops, reach in enumerate(path)
    )
    assert collect_sorted_rows(catchments.upstream_reaches()) == expected


def test_sites_on_same_reach_are_not_nested_in_each_other(catchments):
    assert collect_sorted_rows(catchments.nesting().drop("reach_id")) == [
        ("007", None, None, 2),
        ("7", "007", 1, 0),
        ("broken", "007", 1, 0),
        ("eddy", "pool", 1, 1),
        ("pool", "eddy", 1, 1),
    ]


def test_extents_and_outlines_have_matching_areas(catchments):
    extents = {site: rest for site, *rest in collect_sorted_rows(catchments.extents())}
    assert extents["7"] == [2, 2, 2e8, 10_000, 0, 30_000, 10_000]
    assert extents["eddy"] == [2, 0, 0, None, None, None, None]
    outline_areas_df = catchments.outlines().select("flow_site", polygon_area("rings"))
    assert collect_sorted_rows(outline_areas_df) == [
        ("007", 3e8),
        ("7", 2e8),
        ("broken", 2e8),
    ]


def test_every_undelineated_site_has_a_reason(catchments):
    assert dict(collect_sorted_rows(catchments.undelineated())) == {
        " 7": "unknown",
        "lost": "no_position",
        "far": "no_reach",
        "sparse": "no_reach",
        "eddy": "no_polygon",
        "pool": "no_polygon",
    }


def test_boundary_point_is_counted_once_per_downstream_site(catchments):
    waps_df = catchments.upstream_waps()
    upper_wap_pairs = [
        (site, wap) for site in ("007", "7", "broken") for wap in ("w-edge", "w-top")
    ]
    assert collect_sorted_rows(waps_df, "flow_site", "wap") == sorted(
        [*upper_wap_pairs, ("007", "w-low")]
    )
    consents_df = select_upstream_consents(
        waps_df, catchments.tables["consents"], SETTINGS
    ).filter("flow_site = '007'")
    assert collect_sorted_rows(
        consents_df, "consent_id", "to_date", "annual_volume"
    ) == [
        ("c1", None, 366),
        ("c2", date(2020, 1, 1), None),
    ]


def test_traces_outlets_and_accumulates_over_full_network(catchments):
    reaches_df = catchments.tables["reaches"]
    units_df = catchments.tables["unit_catchments"]
    assert collect_sorted_rows(rivers.trace_outlets(reaches_df)) == [
        (1, "outlet", 1, 0, 10_000),
        (2, "outlet", 1, 1, 20_000),
        (3, "outlet", 1, 2, 20_000),
        (7, "broken", 7, 0, 0),
        (8, "loop", None, None, None),
        (9, "loop", None, None, None),
    ]
    assert collect_sorted_rows(
        rivers.accumulate_reaches(reaches_df, units_df, catchments.wap_units())
    ) == [
        (1, 3, 3e8, 3),
        (2, 2, 2e8, 1),
        (3, 1, 1e8, 1),
        (7, 1, 0, 0),
        (8, 2, 0, 0),
        (9, 2, 0, 0),
    ]
