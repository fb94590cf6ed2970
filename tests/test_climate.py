"""Tests for monthly climate values, FAO-56 evapotranspiration and zones."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from riverflow import Box, Settings
from riverflow.functions import fao56
from riverflow.plans import climate, zones
from tests.support import (
    assert_close,
    make_df,
    make_tables,
    collect_sorted_rows,
    session_setting,
    make_square,
)

STATION_ETO_SCHEMA = "station_id string, month_end date, lon double, lat double, eto_mm double, filled boolean"


def observed(month, station="s", lon=171.0, lat=-44.0, day=1, **values):
    return [
        (station, name, datetime(2015, month, day), value, lon, lat, None, None)
        for name, value in values.items()
    ]


def compute_monthly_observations(spark, rows):
    return climate.first_monthly_readings(
        make_tables(spark, met_observations=rows)["met_observations"]
    )


def make_temperature_rows(month, low, high, **kwargs):
    return observed(month, mean_min_temp=low, mean_max_temp=high, **kwargs)


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Adak"])
def test_first_finite_reading_and_position_are_selected_independently(spark, zone):
    rows = [
        *observed(
            3,
            day=1,
            lon=172.0,
            mean_vapour_pressure=math.nan,
            MEAN_HUMIDITY=5,
            total_rainfall=5,
        ),
        *observed(
            3, day=1, lon=math.nan, mean_vapour_pressure=None, mean_humidity=None
        ),
        *observed(3, day=2, mean_vapour_pressure=14),
        *observed(3, day=2, mean_vapour_pressure=12),
        *observed(3, day=31, mean_vapour_pressure=3),
    ]
    with session_setting(spark, "spark.sql.session.timeZone", zone):
        actual = collect_sorted_rows(
            compute_monthly_observations(spark, rows).drop("station_id")
        )
    assert_close(
        actual,
        [
            ("e_a", date(2015, 3, 31), 1.2, 172.0, -44.0),
            ("rh_mean", date(2015, 3, 31), None, None, None),
        ],
    )


def test_eto_matches_fao56_monthly_example(spark):
    bangkok = {"lon": 100.5, "lat": 13 + 44 / 60}
    april = {
        "mean_vapour_pressure": 28.5,
        "mean_wind_speed": 2,
        "total_sunshine": 8.5 * 30,
    }
    monthly_df = compute_monthly_observations(
        spark,
        make_temperature_rows(3, 25.0, 33.4, **bangkok)
        + make_temperature_rows(4, 25.6, 34.8, **bangkok, **april),
    )
    radiation_df = climate.compute_radiation_terms(
        climate.pivot_variables(monthly_df), Settings(elevation=2)
    )
    assert collect_sorted_rows(radiation_df, "month_end", "r_s", "r_n")[1][
        1:
    ] == pytest.approx((22.65, 14.33), abs=0.01)
    eto_df = climate.estimate_eto(monthly_df, Settings(elevation=2))
    assert collect_sorted_rows(eto_df, "month_end", "eto_mm_day")[1][
        1
    ] == pytest.approx(5.72, abs=0.01)


def test_wind_speed_is_adjusted_to_two_metre_height(spark):
    assert spark.range(1).select(fao56.wind_at_two_metres(F.lit(3.2), 10)).first()[
        0
    ] == pytest.approx(2.4, abs=0.01)


def test_undefined_radiation_terms_are_null(spark):
    rows = [
        *make_temperature_rows(1, 9, 5, station="inverted"),
        *make_temperature_rows(
            1, 5, 9, station="negative", mean_radiation=20, mean_vapour_pressure=-1
        ),
        *make_temperature_rows(1, 5, 9, station="polar", lat=-80.0, mean_radiation=20),
        *make_temperature_rows(1, -237.3, 9, station="singular", mean_radiation=20),
        *make_temperature_rows(1, 5, 9, station="unplaced", lon=None),
        *observed(1, station="cold", mean_min_temp=5),
    ]
    radiation_df = climate.compute_radiation_terms(
        climate.pivot_variables(compute_monthly_observations(spark, rows))
    )
    expected = [
        ("inverted", None, None),
        ("negative", 20, None),
        ("polar", 20, None),
        ("singular", 20, None),
    ]
    assert collect_sorted_rows(radiation_df, "station_id", "r_s", "r_n") == expected


def test_eto_is_interpolated_only_between_computed_months(spark):
    rows = (
        make_temperature_rows(1, 10, 22)
        + make_temperature_rows(2, 15, 9)
        + make_temperature_rows(4, 5, 15, lon=175.0)
        + make_temperature_rows(5, 9, 5)
    )
    eto = collect_sorted_rows(
        climate.estimate_eto(compute_monthly_observations(spark, rows)),
        "month_end",
        "eto_mm",
        "eto_mm_day",
        "filled",
        "lon",
    )
    assert [row[3:] for row in eto] == [
        (False, 171),
        (True, 171),
        (True, 171),
        (False, 171),
    ]
    february_eto = eto[0][1] + (eto[3][1] - eto[0][1]) * 28 / 89
    assert eto[1][1:3] == pytest.approx((february_eto, february_eto / 28))


def test_region_filter_keeps_all_rows_for_stations_ever_inside_bounding_box(spark):
    station_lons = [
        ("moved", 179.0),
        ("moved", 10.0),
        ("moved", None),
        ("east", -175.0),
        ("wrapped", 185.0),
        ("out", -174.0),
    ]
    rows = [
        row
        for station, lon in station_lons
        for row in observed(1, station, lon, mean_humidity=70)
    ]
    filtered_df = climate.filter_to_region(
        make_tables(spark, met_observations=rows)["met_observations"],
        Box(179, -44, -175, 0),
    )
    assert collect_sorted_rows(filtered_df.groupBy("station_id").count()) == [
        ("east", 1),
        ("moved", 3),
        ("wrapped", 1),
    ]


def test_falls_back_to_next_nearest_station_for_gap_filled_months(spark):
    months = [
        date(2007, 7, 31),
        date(2012, 8, 31),
        date(2012, 9, 30),
        date(2018, 6, 30),
    ]
    rows = [
        ("near", months[0], 173, -44, 1, False),
        ("near", months[1], 173, -44, 2, True),
    ]
    rows += [
        (station, month, 173, -44.1, 3, False)
        for station in ("b", "a")
        for month in months[:3]
    ]
    rows += [
        ("near", months[2], 173, -44, 4, False),
        ("distant", months[3], 173, -45, 5, False),
    ]
    zones_df = make_tables(
        spark, zones=[("Z", None, 0, [make_square(1_599_000, 5_127_000, 2_000)])]
    )["zones"]
    nearest_df = zones.nearest_station_eto(
        zones_df, make_df(spark, STATION_ETO_SCHEMA, rows)
    )
    expected = [(months[0], "near", 1), (months[1], "a", 3), (months[2], "near", 4)]
    assert (
        collect_sorted_rows(nearest_df, "month_end", "station_id", "eto_mm") == expected
    )


def test_site_zone_labels_are_validated_against_zone_polygons(spark):
    sites = [
        ("a", 1, "Top"),
        ("b", 1, "top"),
        ("c", 1, None),
        ("d", 99, "Top"),
        ("e", None, "Top"),
    ]
    tables = make_tables(
        spark,
        sites=[(site, None, x, 1, None, zone) for site, x, zone in sites],
        zones=[
            ("Top", "G", 0, [make_square(0, 0, 5)]),
            ("Base", "H", 0, [make_square(0, 0, 5)]),
            ("Bare", "H", 0, None),
        ],
    )
    assert collect_sorted_rows(
        zones.check_site_zones(tables["sites"], tables["zones"]).drop("zone_name")
    ) == [
        ("a", "Top", "match"),
        ("b", "Base", "mismatch"),
        ("c", "Base", "unlabelled"),
        ("d", None, "outside"),
        ("e", None, "no_position"),
    ]
    assert collect_sorted_rows(
        zones.locate_zones(tables["zones"], Settings(zone_groups=("H",))), "zone_name"
    ) == [("Base",)]


def test_longitudes_360_degrees_apart_are_treated_as_same_position(spark):
    month = date(2015, 1, 31)
    corners = [
        ("a", 179.5, -0.5, 10),
        ("b", -179.3, -0.5, 0),
        ("b again", 180.7, -0.5, 20),
        ("c", 180.0, 0.6, 10),
    ]
    stations_df = make_df(
        spark,
        STATION_ETO_SCHEMA,
        [(name, month, lon, lat, eto, False) for name, lon, lat, eto in corners],
    )
    zone_rows = [
        (name, None, 0, [make_square(x, 10_000_000, 100)])
        for name, x in (("within", 2_380_000), ("beyond", 0))
    ]
    result_df = zones.interpolate_eto(
        make_tables(spark, zones=zone_rows)["zones"], stations_df
    )
    assert_close(
        collect_sorted_rows(result_df, "zone_name", "month_end", "eto_mm"),
        [("beyond", month, None), ("within", month, 10.0)],
    )
