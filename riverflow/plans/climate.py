"""Compute monthly grass reference evapotranspiration (ETo) per station from raw climate observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions import dates, fao56
from riverflow.functions.geometry import has_finite_coordinates
from riverflow.functions.numeric import finite, is_finite, lerp, coalesce_zero
from riverflow.functions.text import lookup
from riverflow.operators.projection import reproject
from riverflow.settings import Box, Settings

# Maps the observed properties required for evapotranspiration to their variable names.
VARIABLES = {
    "mean_min_temp": "t_min",
    "mean_max_temp": "t_max",
    "mean_radiation": "r_s",
    "total_sunshine": "n_sun",
    "mean_vapour_pressure": "e_a",
    "mean_humidity": "rh_mean",
    "mean_wind_speed": "u_z",
}
# Unit conversion factors: vapour pressure is reported in hPa but required in kPa.
UNIT_FACTORS = {"e_a": 0.1}

MONTHLY_KEY = ("station_id", "variable", "month_end")
_STATION_MONTH_COLUMNS = ("station_id", "month_end", "lon", "lat")


def filter_to_region(observations: DataFrame, bbox: Box | None) -> DataFrame:
    """Keep all rows for stations with at least one observation inside ``bbox``. ``None`` disables the filter."""
    if bbox is None:
        return observations
    stations_in_region = (
        observations.filter(bbox.contains()).select("station_id").distinct()
    )
    return observations.join(stations_in_region, "station_id", "left_semi")


def clean_observations(observations: DataFrame) -> DataFrame:
    """Filter observations to :data:`VARIABLES` and replace non-finite numbers with null."""
    numeric_cols = (finite(name).alias(name) for name in ("reading", "lon", "lat"))
    filtered = observations.filter(F.col("observed_property").isin(*VARIABLES))
    return filtered.select(
        "station_id", "observed_property", "result_time", *numeric_cols
    )


def project_stations(observations: DataFrame) -> DataFrame:
    """Project each distinct station position to the grid coordinates ``x`` and ``y``."""
    return reproject(
        observations.filter(has_finite_coordinates("lon", "lat"))
        .select("station_id", "lon", "lat")
        .distinct()
    )


def earliest_aggregates() -> list[Column]:
    """Return the aggregate expressions for :func:`monthly_candidates` rows. They can also merge partial results."""
    return [F.min(name).alias(name) for name in ("first_reading", "first_position")]


def monthly_candidates(observations: DataFrame) -> DataFrame:
    """Build sortable structs for selecting the earliest reading and position per station, variable and month."""
    return observations.filter(F.col("observed_property").isin(*VARIABLES)).select(
        "station_id",
        lookup("observed_property", VARIABLES).alias("variable"),
        F.last_day(F.col("result_time").cast("date")).alias("month_end"),
        F.when(is_finite("reading"), F.struct("result_time", "reading")).alias(
            "first_reading"
        ),
        F.when(
            has_finite_coordinates("lon", "lat"), F.struct("result_time", "lon", "lat")
        ).alias("first_position"),
    )


def to_standard_units(earliest: DataFrame) -> DataFrame:
    """Extract ``reading`` in standard units, ``lon`` and ``lat`` from aggregated :func:`monthly_candidates`."""
    reading = F.col("first_reading.reading") * F.coalesce(
        lookup("variable", UNIT_FACTORS), F.lit(1.0)
    )
    return earliest.select(
        *MONTHLY_KEY,
        reading.alias("reading"),
        "first_position.lon",
        "first_position.lat",
    )


def first_monthly_readings(observations: DataFrame) -> DataFrame:
    """Return the earliest finite reading per station, variable and month, breaking ties by lowest value."""
    return to_standard_units(
        monthly_candidates(observations)
        .groupBy(*MONTHLY_KEY)
        .agg(*earliest_aggregates())
    )


def pivot_variables(monthly: DataFrame) -> DataFrame:
    """Pivot variables to columns, using each station's earliest position. Drop months missing either temperature."""
    variable_cols = (
        F.max(F.when(F.col("variable") == name, F.col("reading"))).alias(name)
        for name in VARIABLES.values()
    )
    position = F.min(F.when(F.isnotnull("lon"), F.struct("month_end", "lon", "lat")))
    # Each station has at most seven rows per month here, and all later steps reuse this partitioning.
    pivoted = (
        monthly.repartition("station_id")
        .groupBy("station_id", "month_end")
        .agg(position.alias("at"), *variable_cols)
    )
    return (
        pivoted.withColumn("at", F.min("at").over(Window.partitionBy("station_id")))
        .select("station_id", "month_end", "at.lon", "at.lat", *VARIABLES.values())
        .dropna(subset=["t_min", "t_max"])
    )


def compute_radiation_terms(
    variables: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Compute mean temperature, vapour pressures, wind and radiation, using FAO-56 estimates for missing values."""
    t_min, t_max, e_s, e_a, r_s, r_a = map(
        F.col, ("t_min", "t_max", "e_s", "e_a", "r_s", "r_a")
    )
    day, latitude, declination, sunset_angle = map(
        F.col, ("day", "latitude", "declination", "sunset")
    )
    daily_sunshine = F.col("n_sun") / dates.days_in_month("month_end")
    estimated_radiation = F.when(
        F.isnotnull("n_sun"),
        fao56.radiation_from_sunshine(daily_sunshine, sunset_angle, r_a),
    ).otherwise(fao56.radiation_from_temperature(t_min, t_max, r_a))
    wind_speed = fao56.wind_at_two_metres(F.col("u_z"), settings.wind_height)
    terms = (
        variables.dropna(subset=["lon", "lat"])
        .withColumns(
            {
                "day": F.dayofyear(F.trunc("month_end", "month")) + 14,
                "latitude": F.radians("lat"),
                "t_mean": (t_min + t_max) / 2,
                "e_s": (
                    fao56.saturation_vapour_pressure(t_max)
                    + fao56.saturation_vapour_pressure(t_min)
                )
                / 2,
                "u_2": F.coalesce(wind_speed, F.lit(fao56.DEFAULT_WIND_SPEED)),
            }
        )
        .withColumn(
            "e_a",
            F.coalesce(
                e_a,
                e_s * F.col("rh_mean") / 100,
                fao56.saturation_vapour_pressure(t_min),
            ),
        )
        .withColumn("declination", fao56.declination(day))
        .withColumn("sunset", fao56.sunset_hour_angle(latitude, declination))
        .withColumn(
            "r_a",
            fao56.extraterrestrial_radiation(day, latitude, declination, sunset_angle),
        )
        .withColumn("r_s", F.coalesce(r_s, estimated_radiation))
        .withColumn(
            "r_n", fao56.net_radiation(t_min, t_max, e_a, r_s, r_a, settings.elevation)
        )
    )
    output_cols = ("t_mean", "e_s", "e_a", "u_2", "r_s", "r_n")
    return terms.select(
        *_STATION_MONTH_COLUMNS, *(finite(name).alias(name) for name in output_cols)
    )


def compute_fao_eto(terms: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Compute Penman-Monteith ``eto_mm_day`` for the months with non-null net radiation."""
    station_window = Window.partitionBy("station_id").orderBy("month_end")

    def get_adjacent_temperature(offset: int) -> Column:
        is_adjacent = F.lead("month_end", offset).over(station_window) == F.last_day(
            F.add_months("month_end", offset)
        )
        return F.when(is_adjacent, F.lead("t_mean", offset).over(station_window))

    t_mean = F.col("t_mean")
    with_soil_heat = terms.withColumn(
        "soil_heat",
        fao56.soil_heat_flux(
            get_adjacent_temperature(-1), t_mean, get_adjacent_temperature(1)
        ),
    )
    available_energy = F.col("r_n") - F.col("soil_heat")
    vapour_pressure_deficit = F.col("e_s") - F.col("e_a")
    eto = fao56.penman_monteith(
        t_mean,
        available_energy,
        vapour_pressure_deficit,
        F.col("u_2"),
        settings.elevation,
    )
    return with_soil_heat.select(
        *_STATION_MONTH_COLUMNS, eto.alias("eto_mm_day")
    ).dropna(subset="eto_mm_day")


def fill_eto(computed_eto: DataFrame) -> DataFrame:
    """Add the monthly total ``eto_mm`` and linearly interpolate missing months, flagging them as ``filled``."""
    station_window = Window.partitionBy("station_id").orderBy("month_end")
    monthly_total = F.col("eto_mm_day") * dates.days_in_month("month_end")
    intervals = computed_eto.withColumn("total", monthly_total).withColumns(
        {
            "next_end": F.lead("month_end").over(station_window),
            "next_total": F.lead("total").over(station_window),
        }
    )
    n_missing = coalesce_zero(
        dates.month_index("next_end") - dates.month_index("known_end") - 1
    )
    months = (
        intervals.withColumnRenamed("month_end", "known_end")
        .withColumn("step", F.explode(F.sequence(F.lit(0), n_missing)))
        .withColumn("month_end", F.last_day(F.add_months("known_end", "step")))
    )
    is_filled = F.col("step") > 0
    interpolated = lerp(
        "total",
        "next_total",
        F.datediff("month_end", "known_end") / F.datediff("next_end", "known_end"),
    )
    return months.select(
        *_STATION_MONTH_COLUMNS,
        F.when(is_filled, interpolated / dates.days_in_month("month_end"))
        .otherwise(F.col("eto_mm_day"))
        .alias("eto_mm_day"),
        F.when(is_filled, interpolated).otherwise(F.col("total")).alias("eto_mm"),
        is_filled.alias("filled"),
    )


def estimate_eto(monthly: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Estimate ETo from :func:`first_monthly_readings`, spanning each station's first to last computable month."""
    return fill_eto(
        compute_fao_eto(
            compute_radiation_terms(pivot_variables(monthly), settings), settings
        )
    )


def compare_with_normals(station_eto: DataFrame) -> DataFrame:
    """Compare monthly ETo with the station's calendar-month mean, adding water-year running totals of both."""
    calendar_month_window = Window.partitionBy("station_id", F.month("month_end"))
    year_to_date_window = Window.partitionBy("station_id", "water_year").orderBy(
        "month_end"
    )
    with_normals = station_eto.select(
        "station_id",
        "month_end",
        dates.water_year("month_end").alias("water_year"),
        "eto_mm",
        F.avg("eto_mm").over(calendar_month_window).alias("normal_mm"),
    )
    return with_normals.withColumns(
        {
            "share_of_normal": F.when(
                F.col("normal_mm") > 0, F.col("eto_mm") / F.col("normal_mm")
            ),
            "to_date_mm": F.sum("eto_mm").over(year_to_date_window),
            "normal_to_date_mm": F.sum("normal_mm").over(year_to_date_window),
        }
    )
