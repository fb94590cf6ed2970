"""Test distributed ranking and k-means clustering."""

import itertools

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riverflow.operators import clustering
from riverflow.operators.clustering import k_means
from riverflow.operators.ranking import rank_descending
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    session_setting,
)


def test_rank_matches_window_function_when_group_spans_range_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, id % 7, NULL) AS team", "double(id * id % 401) AS score"
    )
    expected_df = df.withColumn(
        "place",
        F.rank().over(Window.partitionBy("team").orderBy(F.desc("score"))).cast("long"),
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert_same_rows(rank_descending(df, ["team"], "score", "place"), expected_df)


def compute_cluster_labels(spark, points, k, n_partitions=1) -> np.ndarray:
    points_df = make_df(
        spark, "id int, p array<double>", enumerate(np.asarray(points, float).tolist())
    )
    clustered_df = k_means(points_df.repartition(n_partitions), "p", k, "cluster")
    return np.array(
        [label for _, label in collect_sorted_rows(clustered_df, "id", "cluster")]
    )


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def test_k_means_minimises_inertia_on_small_input(spark):
    points = np.random.default_rng(11).normal(size=(8, 3))
    min_inertia = min(
        compute_inertia(points, np.array([0, *labels]))
        for labels in itertools.product(range(3), repeat=7)
    )
    assert compute_inertia(
        points, compute_cluster_labels(spark, points, 3)
    ) == pytest.approx(min_inertia)


def test_k_means_finds_small_distant_cluster_regardless_of_partitioning(spark):
    sizes = [600, 300, 95, 5]
    centres = np.array([[0, 0], [10, 0], [0, 10], [90, 90]])
    true_labels = np.repeat(np.arange(4), sizes)
    points = centres[true_labels] + np.random.default_rng(12).normal(size=(1000, 2))
    labels = compute_cluster_labels(spark, points, 4)
    assert len(set(zip(true_labels, labels))) == len(set(labels)) == 4
    assert (compute_cluster_labels(spark, points, 4, n_partitions=5) == labels).all()


def test_cluster_count_does_not_exceed_distinct_point_count(spark):
    assert compute_cluster_labels(spark, [[1], [5], [1], [1]], 4).tolist() == [
        0,
        1,
        0,
        0,
    ]
    assert compute_cluster_labels(spark, [], 4).size == 0


def test_k_means_converges_when_initialised_with_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_seeds", lambda points, k: [[[0.0], [1.0], [1e6]]])
    points = np.arange(30.0)[:, None]
    labels = compute_cluster_labels(spark, points, 3)
    centroids = np.array([points[labels == label].mean() for label in range(3)])
    distances = np.abs(points - centroids)
    assert (distances[np.arange(30), labels] == distances.min(1)).all()
