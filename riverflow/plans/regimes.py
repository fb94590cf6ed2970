"""Flow regime analysis for recorded rivers: baseflow separation and seasonal profiles.

Daily flow inputs have the columns ``site_id``, ``obs_date`` and ``flow``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.operators.clustering import k_means, mean_vector
from riverflow.operators.timeseries import apply_per_series


def _compute_quickflow(flow: np.ndarray, recession: float) -> np.ndarray:
    """Compute quickflow with the Lyne-Hollick recursive filter.

    Each value is ``recession`` times the previous one plus a fraction of the change in flow, clipped to
    ``[0, flow]``. Two such steps compose into one of the same form, so the recurrence is evaluated as a
    prefix scan by recursive doubling instead of a loop over days.
    """
    increment = (1 + recession) / 2 * np.diff(flow, prepend=flow[0])
    lower = np.zeros_like(flow)
    upper = np.r_[0.0, flow[1:]]
    stride = 1
    while stride < len(flow):
        composed_increment, *propagated_bounds = (
            recession**stride * np.array([increment, lower, upper])[:, :-stride]
            + increment[stride:]
        )
        lower[stride:], upper[stride:] = np.clip(
            propagated_bounds, lower[stride:], upper[stride:]
        )
        increment[stride:], stride = composed_increment, 2 * stride
    return upper


def separate_baseflow(flows: DataFrame, recession: float = 0.925) -> DataFrame:
    """Add ``baseflow`` using one forward pass of the Lyne and Hollick (1979) digital filter."""

    def add_baseflow(series: pd.DataFrame) -> pd.DataFrame:
        flow = np.maximum(series["flow"].to_numpy(), 0.0)
        return series.assign(baseflow=flow - _compute_quickflow(flow, recession))

    schema = "site_id string, obs_date date, flow double, baseflow double"
    return apply_per_series(
        flows.select("site_id", "obs_date", "flow"), ["site_id"], add_baseflow, schema
    )


def seasonal_profiles(flows: DataFrame) -> DataFrame:
    """Compute each site's ``profile``: its mean flow per month of year divided by its overall mean.

    Sites with a missing month or a non-positive mean are excluded. Values are rounded to 12 decimal
    places so that equal profiles compare equal despite floating-point noise.
    """
    monthly_totals = flows.groupBy("site_id", F.month("obs_date").alias("month")).agg(
        F.sum("flow").alias("total"), F.count("*").alias("n_days")
    )
    monthly_means = F.sort_array(
        F.collect_list(
            F.struct("month", (F.col("total") / F.col("n_days")).alias("mean"))
        )
    )
    site_means = monthly_totals.groupBy("site_id").agg(
        (F.sum("total") / F.sum("n_days")).alias("overall"),
        monthly_means["mean"].alias("means"),
    )
    profile = F.transform("means", lambda mean: F.round(mean / F.col("overall"), 12))
    return site_means.where((F.col("overall") > 0) & (F.size("means") == 12)).select(
        "site_id", profile.alias("profile")
    )


def cluster_regimes(flows: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster the :func:`seasonal_profiles` with k-means and label each with its ``cluster_no``."""
    return k_means(seasonal_profiles(flows), "profile", n_clusters, "cluster_no")


def mean_profiles(clustered: DataFrame) -> DataFrame:
    """Return the site count and mean profile of each cluster."""
    aggregations = (
        F.count("*").alias("n_sites"),
        mean_vector("profile", 12).alias("profile"),
    )
    return clustered.groupBy("cluster_no").agg(*aggregations)
