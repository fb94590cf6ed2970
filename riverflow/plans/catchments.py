"""Delineate the catchment of each requested flow site and find the abstraction points and consents within it."""

import math
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.functions import geometry
from riverflow.functions.numeric import finite
from riverflow.operators import dissolve, network
from riverflow.operators.relational import salted_join
from riverflow.operators.spatial import (
    make_points,
    join_points_to_polygons,
    snap_to_lines,
)
from riverflow.plans.consents import CONSENT_COLUMNS, select_consents
from riverflow.plans.rivers import build_reach_links, tile_columns
from riverflow.plans.sites import ZONE_KEY, locate_sites, select_requested_sites
from riverflow.runtime import materialise, repartition_by_keys, run_concurrently
from riverflow.settings import Settings
from riverflow.sources.tables import Tables


def fan_out_to_sites(wap_rows: DataFrame, upstream_waps: DataFrame) -> DataFrame:
    """Replicate each abstraction point's rows for every downstream ``flow_site``."""
    return wap_rows.join(upstream_waps.select("wap", "flow_site"), "wap")


def select_consented_points(
    tables: Tables, settings: Settings = Settings()
) -> DataFrame:
    """Return the ``wap``, zone and coordinates of each abstraction point with a consent in an accepted status."""
    accepted_consents = tables["consents"].filter(
        F.col("consent_status").isin(*settings.consent_statuses)
    )
    consented_waps = accepted_consents.select("wap").distinct()
    waps = (
        tables["sites"]
        .withColumnRenamed("site_id", "wap")
        .join(consented_waps, "wap", "left_semi")
    )
    return make_points(waps, "wap", *ZONE_KEY)


class Delineation(NamedTuple):
    """Nested catchments, normalised so that each polygon is stored only once.

    Attributes:
        polygons: The ``reach_id``, ``piece`` and ``rings`` of each unit catchment, assigned to the first ``gauged``
            reach it drains to. A reach without a polygon has a single row with null geometry.
        members: Maps each ``flow_site`` to every ``gauged`` reach at or upstream of it.
    """

    polygons: DataFrame
    members: DataFrame

    def pass_down(self, subcatchment_rows: DataFrame) -> DataFrame:
        """Replicate the rows of each ``gauged`` reach for every ``flow_site`` at or downstream of it."""
        return salted_join(subcatchment_rows, self.members, ["gauged"]).drop("gauged")

    def pieces(self) -> DataFrame:
        """Return the unit-catchment polygons that make up each site's catchment."""
        return self.pass_down(self.polygons.dropna(subset="piece")).select(
            "flow_site", "reach_id", "piece", "rings"
        )

    def sizes(self) -> DataFrame:
        """Return ``n_reaches`` and ``area_m2`` for each site's catchment."""
        subcatchment_sizes = self.polygons.groupBy("gauged").agg(
            F.count_distinct("reach_id").alias("n_reaches"),
            F.sum(geometry.polygon_area("rings")).alias("area_m2"),
        )
        return (
            self.pass_down(subcatchment_sizes)
            .groupBy("flow_site")
            .agg(*(F.sum(c).alias(c) for c in ("n_reaches", "area_m2")))
        )

    def upstream_waps(self, points: DataFrame) -> DataFrame:
        """Return the distinct points from :func:`select_consented_points` within each site's catchment."""
        return self.waps_above(
            join_points_to_polygons(points, self.polygons.select("gauged", "rings"))
        )

    def waps_above(self, matched_points: DataFrame) -> DataFrame:
        """Like :meth:`upstream_waps`, for points already joined to the ``gauged`` reach of each containing polygon."""
        return (
            self.pass_down(matched_points)
            .select("flow_site", "wap", "x", "y", *ZONE_KEY)
            .distinct()
        )

    def undelineated(self, requested_sites: DataFrame) -> DataFrame:
        """Return the sites from :func:`locate_sites` that could not be delineated, with the ``reason``."""
        piece_counts = self.pass_down(
            self.polygons.groupBy("gauged").agg(F.count("piece").alias("n_pieces"))
        )
        reason = (
            F.when(F.col("site_status") != "ok", F.col("site_status"))
            .when(F.isnull("n_pieces"), "no_reach")
            .when(F.col("n_pieces") == 0, "no_polygon")
        )
        sites_with_counts = requested_sites.join(
            piece_counts.groupBy("flow_site").agg(F.sum("n_pieces").alias("n_pieces")),
            "flow_site",
            "left",
        )
        return sites_with_counts.select("flow_site", reason.alias("reason")).dropna()


class Catchments:
    """Catchment delineation for a list of sites. Shared intermediate results are computed once.

    Catchments are nested, so listing the reaches per site duplicates each reach for every downstream site.
    Instead, the network is split at the *gauged* reaches (those with a site) into disjoint sub-catchments.
    Results are computed once per sub-catchment, then propagated downstream through the much smaller site network.
    """

    def __init__(self, tables: Tables, settings: Settings = Settings()) -> None:
        self.tables = tables
        self.settings = settings

    @cached_property
    def _site_points(self) -> DataFrame:
        return make_points(
            select_requested_sites(self.tables["site_list"], self.tables["sites"]),
            "flow_site",
        )

    @cached_property
    def _snapped(self) -> DataFrame:
        reaches = self.tables["reaches"]
        max_distance = self.settings.snap_distance
        return materialise(
            snap_to_lines(
                self._site_points, reaches, "flow_site", "reach_id", max_distance
            ),
            "snapped",
        )

    def site_reaches(self) -> DataFrame:
        """Return the nearest reach for each site with coordinates, or null if none is within the snap distance."""
        return self._site_points.join(self._snapped, "flow_site", "left").select(
            "flow_site", "reach_id", F.round("distance_m", 2).alias("distance_m")
        )

    @cached_property
    def _subcatchments(self) -> DataFrame:
        """Each ``reach_id`` mapped to the first ``gauged`` reach at or downstream of it, with the distance in ``hops``."""
        gauged_nodes = self._snapped.select(
            F.col("reach_id").alias("node"), F.lit("gauged").alias("cut")
        ).distinct()
        links = build_reach_links(self.tables["reaches"]).join(
            gauged_nodes, "node", "left"
        )
        terminated_links = network.terminate_paths(links, F.coalesce("cut", "ending"))
        paths = network.trace_paths(terminated_links).filter(
            F.col("ending") == "gauged"
        )
        return paths.select(
            F.col("node").alias("reach_id"), F.col("end").alias("gauged"), "hops"
        )

    @cached_property
    def _gauged_links(self) -> DataFrame:
        """The network of gauged reaches, with ``hops`` to the next one downstream, ``n_sites`` and ``first_site``."""
        gauged_reaches = self._snapped.groupBy("reach_id").agg(
            F.count("*").alias("n_sites"),
            F.min("flow_site").alias("first_site"),
            *(F.min(c).alias(c) for c in "xy"),
        )
        downstream_targets = self._subcatchments.toDF("downstream_id", "target", "hops")
        links = (
            gauged_reaches.join(
                self.tables["reaches"].select("reach_id", "downstream_id"), "reach_id"
            )
            .join(downstream_targets, "downstream_id", "left")
            .withColumns(
                {
                    "hops": F.coalesce(F.col("hops") + 1, F.lit(0)),
                    **tile_columns(F.col("x"), F.col("y")),
                }
            )
            .select(
                F.col("reach_id").alias("node"),
                "target",
                "hops",
                *network.TILE_KEY,
                "n_sites",
                "first_site",
            )
        )
        return network.terminate_paths(links, F.when(F.isnull("target"), "lowest site"))

    def members(self) -> DataFrame:
        """Map each ``flow_site`` to every ``gauged`` reach at or upstream of it, with the distance as ``hops_below``."""
        pairs = network.downstream_nodes(self._gauged_links).toDF(
            "gauged", "reach_id", "hops_below"
        )
        return pairs.join(self._snapped, "reach_id").select(
            "flow_site", "gauged", "hops_below"
        )

    @cached_property
    def _members(self) -> DataFrame:
        return materialise(self.members(), "members")

    @cached_property
    def _unit_pieces(self) -> DataFrame:
        return self.tables["unit_catchments"].filter(
            geometry.is_non_empty_geometry("rings")
        )

    def polygons(self) -> DataFrame:
        """Build the :attr:`Delineation.polygons` DataFrame."""
        return self._subcatchments.drop("hops").join(
            self._unit_pieces, "reach_id", "left"
        )

    def delineation(self) -> Delineation:
        """Return the catchment delineation for all sites."""
        return Delineation(self.polygons(), self._members.drop("hops_below"))

    def upstream_reaches(self) -> DataFrame:
        """Return every reach that drains to each site, with the shortest distance in ``hops``."""
        hops = (F.col("hops") + F.col("hops_below")).cast("int")
        reaches = salted_join(self._subcatchments, self._members, ["gauged"])
        return reaches.select("flow_site", "reach_id", hops.alias("hops"))

    def nesting(self) -> DataFrame:
        """Return each site's ``reach_id``, the ``next_site`` downstream, the ``hops`` to it and ``n_sites_above``."""
        links = materialise(self._gauged_links, "gauged-links")
        downstream_links = links.filter(F.col("target") != F.col("node")).select(
            "node", "target", F.col("hops").cast("int")
        )
        next_sites = salted_join(
            downstream_links,
            links.select("node", "first_site").toDF("target", "next_site"),
            ["target"],
        )
        totals = network.accumulate(links, ["n_sites"]).toDF("node", "total")
        totals = totals.join(links.select("node", "n_sites"), "node")
        reaches = totals.join(next_sites, "node", "left").withColumnRenamed(
            "node", "reach_id"
        )
        n_upstream = (F.col("total") - F.col("n_sites")).alias("n_sites_above")
        return self._snapped.join(reaches, "reach_id").select(
            "flow_site", "reach_id", "next_site", "hops", n_upstream
        )

    def extents(self) -> DataFrame:
        """Return the reach count, polygon count, area and bounding box of each site's catchment."""
        # Negate the lower bounds so that all four can be aggregated with max.
        signs = {name: -1 if name.startswith("min") else 1 for name in geometry.BOUNDS}
        bounds = geometry.bounds(F.flatten("rings"))
        subcatchment_stats = (
            self.polygons()
            .groupBy(F.col("gauged").alias("node"))
            .agg(
                F.count_distinct("reach_id").alias("n_reaches"),
                F.count("piece").alias("n_pieces"),
                F.sum(geometry.polygon_area("rings")).alias("area_m2"),
                *(
                    F.coalesce(F.max(sign * bounds[name]), F.lit(-math.inf)).alias(name)
                    for name, sign in signs.items()
                ),
            )
        )
        sum_cols = ("n_reaches", "n_pieces", "area_m2")
        totals = network.accumulate(
            self._gauged_links.join(subcatchment_stats, "node"),
            sum_cols,
            greatest=geometry.BOUNDS,
        )
        sites = self._snapped.join(
            totals.withColumnRenamed("node", "reach_id"), "reach_id"
        )
        return sites.select(
            "flow_site",
            *sum_cols,
            *((sign * finite(name)).alias(name) for name, sign in signs.items()),
        )

    def outlines(self) -> DataFrame:
        """Dissolve each site's unit catchments into as few polygons as possible, as ``piece`` and ``rings``."""
        edges = dissolve.extract_boundary_edges(self.polygons(), "gauged")
        site_edges = self.delineation().pass_down(
            repartition_by_keys(edges, *edges.columns)
        )
        boundary_edges = dissolve.cancel_shared_edges(site_edges, "flow_site")
        return dissolve.assemble_polygons(boundary_edges, "flow_site")

    def undelineated(self) -> DataFrame:
        """Return the requested sites that could not be delineated, with the ``reason``."""
        return self.delineation().undelineated(
            locate_sites(self.tables["site_list"], self.tables["sites"])
        )

    def wap_units(self) -> DataFrame:
        """Join each consented abstraction point to the ``reach_id`` of every unit-catchment polygon containing it."""
        polygons = self._unit_pieces.select("reach_id", "rings")
        return join_points_to_polygons(
            select_consented_points(self.tables, self.settings), polygons
        )

    def upstream_waps(self) -> DataFrame:
        """Return the distinct abstraction points in each site's catchment, with their coordinates and zones."""
        wap_units, delineation = run_concurrently(
            self.tables.spark,
            lambda: materialise(self.wap_units(), "wap-units"),
            self.delineation,
        )
        return delineation.waps_above(wap_units.join(self._subcatchments, "reach_id"))


def select_upstream_consents(
    upstream_waps: DataFrame, consents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the consents active during the period at the abstraction points upstream of each site."""
    return fan_out_to_sites(select_consents(consents, settings), upstream_waps).select(
        "flow_site", *CONSENT_COLUMNS
    )


def describe_outlines(outlines: DataFrame) -> DataFrame:
    """Summarise :meth:`Catchments.outlines` as one row per site, with geometry metrics and the outline as WKT."""
    perimeter = F.aggregate(
        "rings", F.lit(0.0), lambda acc, ring: acc + geometry.line_length(ring)
    )
    polygons = F.sort_array(F.collect_list(F.struct("piece", "rings")))["rings"]
    return outlines.groupBy("flow_site").agg(
        F.count("*").alias("n_pieces"),
        F.sum(F.size("rings") - 1).alias("n_holes"),
        F.sum(geometry.polygon_area("rings")).alias("area_m2"),
        F.sum(perimeter).alias("perimeter_m"),
        geometry.well_known_text(polygons, "multipolygon").alias("outline_wkt"),
    )
