"""Selection and lookup of user-requested flow sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.functions.geometry import has_finite_coordinates

ZONE_KEY = ("zone_group", "zone_name")


def select_requested_sites(site_list: DataFrame, sites: DataFrame) -> DataFrame:
    """Filter ``sites`` to exact id matches in ``site_list``, renaming ``site_id`` to ``flow_site``."""
    requested_ids = site_list.select(F.col("site").alias("flow_site")).distinct()
    return sites.withColumnRenamed("site_id", "flow_site").join(
        requested_ids, "flow_site", "left_semi"
    )


def locate_sites(site_list: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each listed site id with its occurrence count, ``site_status``, coordinates and zone."""
    site_counts = (
        site_list.dropna(subset="site")
        .groupBy(F.col("site").alias("flow_site"))
        .count()
    )
    status = (
        F.when(F.isnull("site_id"), "unknown")
        .when(has_finite_coordinates(), "ok")
        .otherwise("no_position")
    )
    return site_counts.join(
        sites, F.col("flow_site") == F.col("site_id"), "left"
    ).select(
        "flow_site",
        F.col("count").alias("n_listed"),
        status.alias("site_status"),
        *(F.when(has_finite_coordinates(), F.col(axis)).alias(axis) for axis in "xy"),
        *ZONE_KEY,
    )
