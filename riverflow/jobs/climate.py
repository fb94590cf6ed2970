"""The evapotranspiration job, in three stages: monthly climate values, station ETo and zone ETo.

Each function runs its stage and its dependencies, reusing any that completed for the same run date.
"""

from riverflow.jobs.run import StageDependencies, RunContext, StageResult
from riverflow.plans import climate
from riverflow.plans.zones import interpolate_eto

_OBSERVATION_DEPENDENCIES = StageDependencies(("met_observations",), ("station_box",))
_STATION_DEPENDENCIES = StageDependencies((), ("elevation", "wind_height"))
_ZONE_DEPENDENCIES = StageDependencies(("zones",), ("period", "zone_groups"))


def run_region_extract(run: RunContext) -> StageResult:
    """Save the raw observations required for ETo at stations within the configured bounding box."""
    run.tables.check("met_observations")
    region_df = climate.filter_to_region(
        run.tables["met_observations"], run.settings.station_box
    )
    cleaned_df = climate.clean_observations(region_df)
    return run.stage(
        "met_region",
        lambda out: out.add_table("met_region", cleaned_df),
        basis=_OBSERVATION_DEPENDENCIES,
    )


def run_met_monthly(run: RunContext) -> StageResult:
    """Reduce the observations to one value per station, variable and month."""
    run.tables.check("met_observations")
    region_df = climate.filter_to_region(
        run.tables["met_observations"], run.settings.station_box
    )
    return run.table_stage(
        "met_monthly",
        lambda: climate.first_monthly_readings(region_df),
        basis=_OBSERVATION_DEPENDENCIES,
    )


def run_station_eto(run: RunContext) -> StageResult:
    """Compute monthly ETo at each station."""
    monthly_stage = run_met_monthly(run)
    return run.table_stage(
        "station_eto",
        lambda: climate.estimate_eto(monthly_stage.rows(), run.settings),
        monthly_stage,
        basis=_STATION_DEPENDENCIES,
    )


def run_zone_eto(run: RunContext) -> StageResult:
    """Interpolate monthly ETo to the centroid of each allocation zone."""
    run.tables.check("zones")
    station_stage = run_station_eto(run)
    zones_df = run.tables["zones"]
    return run.table_stage(
        "zone_eto",
        lambda: interpolate_eto(zones_df, station_stage.rows(), run.settings),
        station_stage,
        basis=_ZONE_DEPENDENCIES,
    )
