"""Downstream tracing and upstream accumulation over the whole river network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverflow.functions.geometry import line_length, polygon_area
from riverflow.functions.numeric import coalesce_zero
from riverflow.operators import network
from riverflow.operators.relational import flag_known_keys

# Large enough for most river basins to fit in one tile, which limits cross-tile links.
TILE_SIZE_M = 256_000.0


def tile_columns(x: Column, y: Column) -> dict[str, Column]:
    """Return the tile key columns for a position, as expected by the network operators."""
    return {
        name: coalesce_zero(F.floor(coord / TILE_SIZE_M))
        for name, coord in zip(network.TILE_KEY, (x, y))
    }


def build_reach_links(reaches: DataFrame) -> DataFrame:
    """Convert reaches to network links with ``length_m``. Paths terminate at an ``outlet`` or a ``broken`` link."""
    first_vertex = F.get("vertices", 0)
    links = reaches.withColumns(
        tile_columns(first_vertex["x"], first_vertex["y"])
    ).select(
        F.col("reach_id").alias("node"),
        F.coalesce("downstream_id", "reach_id").alias("target"),
        F.isnull("downstream_id").alias("is_outlet"),
        line_length("vertices").alias("length_m"),
        *network.TILE_KEY,
    )
    flagged_links = flag_known_keys(
        links, "target", reaches.select("reach_id"), "is_linked"
    )
    terminal_status = F.when(F.col("is_outlet"), "outlet").when(
        ~F.col("is_linked"), "broken"
    )
    return network.terminate_paths(flagged_links, terminal_status).drop(
        "is_outlet", "is_linked"
    )


def trace_outlets(reaches: DataFrame) -> DataFrame:
    """Return each reach's ``path_status`` and, unless it drains into a cycle, its terminal reach and path length."""
    return network.trace_paths(build_reach_links(reaches), sums=["length_m"]).select(
        F.col("node").alias("reach_id"),
        F.col("ending").alias("path_status"),
        F.when(F.col("ending") != network.LOOP, F.col("end")).alias("end_reach_id"),
        "hops",
        "length_m",
    )


def catchment_areas(reaches: DataFrame, unit_catchments: DataFrame) -> DataFrame:
    """Compute the total drainage area (``area_m2``) of each reach."""
    local_areas = unit_catchments.groupBy(F.col("reach_id").alias("node")).agg(
        F.sum(polygon_area("rings")).alias("area_m2")
    )
    links = (
        build_reach_links(reaches)
        .join(local_areas, "node", "left")
        .fillna({"area_m2": 0.0})
    )
    return network.accumulate(links, ["area_m2"]).withColumnRenamed("node", "reach_id")


def accumulate_reaches(
    reaches: DataFrame, unit_catchments: DataFrame, wap_units: DataFrame
) -> DataFrame:
    """Accumulate the reach count, area and abstraction point count at or upstream of each reach.

    A point on the boundary of several unit catchments is assigned to the one with the lowest ``reach_id``.
    """
    areas = unit_catchments.select(
        F.col("reach_id").alias("node"), polygon_area("rings").alias("area_m2")
    )
    waps = wap_units.groupBy("wap").agg(F.min("reach_id").alias("node"))
    local_totals = (
        areas.unionByName(waps, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("area_m2").alias("area_m2"), F.count("wap").alias("n_waps"))
    )
    weights = {
        "n_reaches": F.lit(1).cast("long"),
        "area_m2": coalesce_zero("area_m2"),
        "n_waps": coalesce_zero("n_waps"),
    }
    links = (
        build_reach_links(reaches)
        .join(local_totals, "node", "left")
        .withColumns(weights)
    )
    return network.accumulate(links, list(weights)).withColumnRenamed(
        "node", "reach_id"
    )
