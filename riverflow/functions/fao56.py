"""Equations from FAO Irrigation and Drainage Paper 56 (Allen et al., 1998), numbered as in the paper.

Temperatures are in degrees Celsius, pressures in kPa, radiation in MJ/m2/day, wind speeds in m/s and angles
in radians. Undefined terms, such as the sunset hour angle during polar day, are null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverflow.functions.numeric import clip_upper, safe_sqrt

SOLAR_CONSTANT = 0.0820
STEFAN_BOLTZMANN = 4.903e-9
GRASS_ALBEDO = 0.23
DEFAULT_WIND_SPEED = 2.0


def psychrometric_constant(elevation: float) -> float:
    """Compute the psychrometric constant (Eq. 8), using atmospheric pressure from Eq. 7."""
    return 0.000665 * 101.3 * ((293 - 0.0065 * elevation) / 293) ** 5.26


def saturation_vapour_pressure(temperature: Column) -> Column:
    """Compute saturation vapour pressure (Eq. 11)."""
    return 0.6108 * F.exp(F.try_divide(17.27 * temperature, temperature + 237.3))


def saturation_vapour_pressure_slope(temperature: Column) -> Column:
    """Compute the slope of the saturation vapour pressure curve (Eq. 13)."""
    return F.try_divide(
        4098 * saturation_vapour_pressure(temperature), (temperature + 237.3) ** 2
    )


def declination(day_of_year: Column) -> Column:
    """Compute solar declination (Eq. 24)."""
    return 0.409 * F.sin(2 * math.pi / 365 * day_of_year - 1.39)


def sunset_hour_angle(latitude: Column, solar_declination: Column) -> Column:
    """Compute the sunset hour angle (Eq. 25)."""
    return F.nanvl(F.acos(-F.tan(latitude) * F.tan(solar_declination)), F.lit(None))


def extraterrestrial_radiation(
    day_of_year: Column,
    latitude: Column,
    solar_declination: Column,
    sunset_angle: Column,
) -> Column:
    """Compute extraterrestrial radiation (Eq. 21), using the inverse relative Earth-Sun distance from Eq. 23."""
    inverse_distance = 1 + 0.033 * F.cos(2 * math.pi / 365 * day_of_year)
    sin_term = sunset_angle * F.sin(latitude) * F.sin(solar_declination)
    cos_term = F.cos(latitude) * F.cos(solar_declination) * F.sin(sunset_angle)
    return 24 * 60 / math.pi * SOLAR_CONSTANT * inverse_distance * (sin_term + cos_term)


def radiation_from_sunshine(
    hours_per_day: Column, sunset_angle: Column, r_a: Column
) -> Column:
    """Estimate solar radiation from sunshine duration (Eq. 35), using daylight hours from Eq. 34."""
    return (0.25 + 0.5 * F.try_divide(hours_per_day, 24 / math.pi * sunset_angle)) * r_a


def radiation_from_temperature(t_min: Column, t_max: Column, r_a: Column) -> Column:
    """Estimate solar radiation from the temperature range (Eq. 50), using the coefficient for inland locations."""
    return 0.16 * safe_sqrt(t_max - t_min) * r_a


def net_radiation(
    t_min: Column,
    t_max: Column,
    e_a: Column,
    r_s: Column,
    r_a: Column,
    elevation: float,
) -> Column:
    """Compute Eq. 40: net shortwave (Eq. 38) minus net longwave (Eq. 39), using clear-sky radiation from Eq. 37."""
    relative_shortwave = clip_upper(
        F.try_divide(r_s, (0.75 + 2e-5 * elevation) * r_a), 1.0
    )
    emitted = STEFAN_BOLTZMANN * ((t_max + 273.16) ** 4 + (t_min + 273.16) ** 4) / 2
    return (1 - GRASS_ALBEDO) * r_s - emitted * (0.34 - 0.14 * safe_sqrt(e_a)) * (
        1.35 * relative_shortwave - 0.35
    )


def soil_heat_flux(t_prev: Column, t_current: Column, t_next: Column) -> Column:
    """Compute soil heat flux from monthly mean temperatures (Eq. 43), falling back to Eq. 44 and then to 0."""
    return F.coalesce(0.07 * (t_next - t_prev), 0.14 * (t_current - t_prev), F.lit(0.0))


def wind_at_two_metres(speed: Column, height: float) -> Column:
    """Adjust wind speed to a height of 2 m (Eq. 47). Speeds measured at 2 m are unchanged."""
    return speed if height == 2 else speed * (4.87 / math.log(67.8 * height - 5.42))


def penman_monteith(
    t_mean: Column,
    available_energy: Column,
    vapour_deficit: Column,
    u_2: Column,
    elevation: float,
) -> Column:
    """Compute grass reference evapotranspiration (ETo) in mm/day (Eq. 6)."""
    slope = saturation_vapour_pressure_slope(t_mean)
    gamma = psychrometric_constant(elevation)
    aerodynamic_term = F.try_divide(gamma * 900 * u_2 * vapour_deficit, t_mean + 273)
    return F.try_divide(
        0.408 * slope * available_energy + aerodynamic_term,
        slope + gamma * (1 + 0.34 * u_2),
    )
