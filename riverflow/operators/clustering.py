"""Deterministic k-means clustering of array columns.

The result of a single k-means run depends on its initial centres, and in Spark ML those depend on how the input is
partitioned. Here many runs execute in parallel, and all randomness comes from hashes of the points. Each iteration
is one aggregation over all points, which returns a few statistics per run and cluster.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverflow.operators.relational import with_columns_no_inline
from riverflow.runtime import materialise

N_RUNS = 64
# A run has converged when no cluster is empty and at most this fraction of rows are closer to another cluster's mean.
OUTLIER_FRACTION = 0.001

_WARMUP_STEPS = 3
_Centres = list[list[float]]


class _KMeansRun(NamedTuple):
    """A run's current ``cost``, the ``centres`` used to assign points, and the ``means`` of the resulting clusters."""

    cost: float
    centres: _Centres
    means: _Centres
    is_finished: bool = False


def mean_vector(column: str, length: int) -> Column:
    """Return an aggregate expression for the element-wise mean of equal-length arrays."""
    return F.array(*(F.avg(F.col(column)[i]) for i in range(length)))


def k_means(df: DataFrame, column: str, k: int, name: str) -> DataFrame:
    """Add a zero-based cluster label as column ``name``.

    There are fewer than ``k`` clusters only if there are too few distinct points. After a warm-up, each iteration
    drops the half of the runs with the highest cost. The last remaining run continues until it converges.
    """
    df = materialise(df, "points")
    points = materialise(
        df.groupBy(F.col(column).alias("point")).agg(F.count("*").alias("weight")),
        "weights",
    )
    runs = [_KMeansRun(0.0, [], sorted(seeds)) for seeds in _seeds(points, k) if seeds]
    if not runs:
        return df.withColumn(name, F.lit(0))
    for _ in range(_WARMUP_STEPS):
        runs = _step(points, runs)
    while not all(run.is_finished for run in runs):
        runs = _step(points, sorted(runs)[: max(1, len(runs) // 2)])
    return df.withColumn(
        name, _nearest_centre(column, F.lit(min(runs).centres))["number"]
    )


def _nearest_centre(point: str, centres: Column) -> Column:
    """Return the nearest centre's index (``number``) and squared distance (``gap``); null if there are no centres."""

    def score_centre(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(point, centre, lambda a, b: (a - b) * (a - b))
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(squared_distance.alias("gap"), index.alias("number"))

    return F.array_min(F.transform(centres, score_centre))


def _assign_to_centres(
    points: DataFrame, **centres_by_run: list[_Centres]
) -> DataFrame:
    """Replicate each point per ``run`` and add its :func:`_nearest_centre` in each named set of that run's centres."""
    (n_runs,) = {len(centres) for centres in centres_by_run.values()}
    nearest = {
        name: _nearest_centre(
            "point",
            F.from_json(F.lit(json.dumps(centres)), "array<array<array<double>>>")[
                F.col("run")
            ],
        )
        for name, centres in centres_by_run.items()
    }
    return with_columns_no_inline(
        points.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(n_runs - 1)))),
        nearest,
    )


def _seeds(points: DataFrame, k: int) -> list[_Centres]:
    """Choose the k-means++ initial centres for every run.

    Points are sampled in proportion to their weighted squared distance, by taking the smallest of exponential
    variates with those rates.
    """
    seeds = [[] for _ in range(N_RUNS)]
    for seed_idx in range(k):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("point", "run", F.lit(seed_idx)), 12) + 0.5
        ) / 2**52
        candidates = _assign_to_centres(points, seed=seeds).withColumn(
            "speed", F.col("weight") * F.coalesce("seed.gap", F.lit(1.0))
        )
        sampled_point = F.min_by("point", -F.log(uniform) / F.col("speed"))
        for run, point in (
            candidates.filter(F.col("speed") > 0)
            .groupBy("run")
            .agg(sampled_point)
            .collect()
        ):
            seeds[run].append(point)
    return seeds


def _round_for_determinism(value: float) -> float:
    """Round off the least significant digits, which depend on summation order."""
    return float(f"{value:.13g}")


def _step(points: DataFrame, runs: list[_KMeansRun]) -> list[_KMeansRun]:
    """Assign every point to its nearest mean, then mark each active run as converged or update its means."""
    results = [run for run in runs if run.is_finished]
    active_runs = [run for run in runs if not run.is_finished]
    if not active_runs:
        return results
    weight = F.col("weight")
    n_dims = len(active_runs[0].means[0])
    assigned = _assign_to_centres(
        points,
        old=[run.centres for run in active_runs],
        new=[run.means for run in active_runs],
    )
    clusters = assigned.groupBy("run", "new.number").agg(
        F.sum(weight).alias("size"),
        F.sum(
            F.when(F.col("old.number") == F.col("new.number"), 0).otherwise(weight)
        ).alias("strays"),
        F.sum(weight * F.col("new.gap")).alias("cost"),
        F.array(
            *(F.sum(weight * F.col("point")[i]) / F.sum(weight) for i in range(n_dims))
        ).alias("mean"),
        F.max(F.struct("new.gap", "point")).alias("furthest"),
        (F.count("*") == 1).alias("is_single"),
    )
    summaries = sorted(clusters.collect())
    for run_idx, run in enumerate(active_runs):
        run_clusters = [cluster for cluster in summaries if cluster.run == run_idx]
        cost, n_reassigned, n_rows = (
            sum(cluster[name] for cluster in run_clusters)
            for name in ("cost", "strays", "size")
        )
        if n_reassigned <= OUTLIER_FRACTION * n_rows:
            results.append(
                run._replace(cost=_round_for_determinism(cost), is_finished=True)
            )
            continue
        # Reseed empty clusters with the point furthest from its centre, and defer convergence until that takes effect.
        means = [max(cluster.furthest for cluster in run_clusters).point] * len(
            run.means
        )
        for cluster in run_clusters:
            means[cluster.number] = (
                cluster.furthest.point
                if cluster.is_single
                else list(map(_round_for_determinism, cluster.mean))
            )
        results.append(
            _KMeansRun(
                _round_for_determinism(cost),
                run.means if len(run_clusters) == len(means) else [],
                means,
            )
        )
    return results
