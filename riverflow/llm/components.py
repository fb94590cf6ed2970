"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.operators.relational import salted_join
from riverflow.runtime import materialise, materialise_with_metric


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable from it. These root nodes are omitted.

    ``df`` is an edge list with two non-null node columns. Each iteration hooks a node's smaller neighbours to the
    smallest of them, then applies pointer jumping. This halves path lengths and never increases the edge count.
    """
    pairs_df = df.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges_df = pairs_df.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    edges_df, n_changed = materialise_with_metric(edges_df, "links", F.count("*"))
    while n_changed:
        min_parents_df = materialise(
            edges_df.groupBy("node").agg(F.min("parent").alias("least")), "parents"
        )
        needs_hooking = F.col("parent") != F.col("least")
        hooked_df = salted_join(edges_df, min_parents_df, ["node"]).select(
            F.when(needs_hooking, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("least").alias("parent"),
            needs_hooking.alias("moved"),
        )
        with_grandparents_df = salted_join(
            hooked_df, min_parents_df.toDF("parent", "beyond"), ["parent"], "left"
        )
        deduplicated_df = with_grandparents_df.groupBy(
            "node", F.coalesce("beyond", "parent").alias("parent")
        ).agg(F.bool_or(F.col("moved") | F.isnotnull("beyond")).alias("moved"))
        edges_df, n_changed = materialise_with_metric(
            deduplicated_df, "links", F.count_if("moved")
        )
    return edges_df.select("node", F.col("parent").alias("component"))
