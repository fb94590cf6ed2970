"""Daily flow at the requested sites, from their own recorders or by regression on nearby ones."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.functions.text import join_terms, split_terms
from riverflow.operators import regression
from riverflow.operators.spatial import make_points, join_within_distance
from riverflow.operators.timeseries import slot_to_date, date_to_slot, unpack_vectors
from riverflow.plans.datasets import GAUGED_FLOW, daily_means, filter_by_dataset_codes
from riverflow.plans.recorders import Recorders
from riverflow.plans.sites import locate_sites, select_requested_sites
from riverflow.runtime import checkpoint, materialise, run_concurrently
from riverflow.settings import FLOW_TOLERANCE, Period, Settings
from riverflow.sources.tables import Tables

REPORT_SCHEMA = "flow_site string, predictors string, slopes string, intercept double, n_obs long, r2 double, f_value double"

_SITE_COLUMN_ALIASES = {
    "target": "flow_site",
    "predictor": "recorder",
    "predictor_1": "recorder_1",
    "predictor_2": "recorder_2",
}


def _find_neighbours(
    sites: DataFrame, targets: DataFrame, predictors: DataFrame, radius: float
) -> DataFrame:
    """Return the ``target`` and ``predictor`` pairs within ``radius``, with their ``distance_m``.

    ``targets`` and ``predictors`` are single-column DataFrames of site ids.
    """
    points = (
        make_points(
            sites.join(site_ids.toDF("site_id"), "site_id", "left_semi"),
            F.col("site_id").alias(role),
        )
        for role, site_ids in (("target", targets), ("predictor", predictors))
    )
    return join_within_distance(*points, radius)


def _to_predictor_vectors(complete_recorders: DataFrame) -> DataFrame:
    return complete_recorders.select("site_id", "flow").toDF("predictor", "x")


def daily_flows(vectors: DataFrame, period: Period) -> DataFrame:
    """Explode :meth:`FlowEstimation.vectors` to one row per site and day, preserving the partitioning."""
    return unpack_vectors(vectors, period, "flow").select(
        "flow_site", "obs_date", "flow", "estimated"
    )


class FlowEstimation:
    """Flow estimation for a list of sites. Shared intermediate results are computed once.

    A site without a recorder covering the study period has only spot gaugings. Their logarithms are regressed
    on the same-day flows of each nearby recorder and each recorder pair, and the best fit predicts daily flow.
    """

    def __init__(self, tables: Tables, settings: Settings = Settings()) -> None:
        self.tables = tables
        self.settings = settings
        self.recorders = Recorders(tables, settings)

    @cached_property
    def _requested(self) -> DataFrame:
        return materialise(
            select_requested_sites(
                self.tables["site_list"], self.tables["sites"]
            ).select("flow_site"),
            "sites",
        )

    def nearby_recorders(self) -> DataFrame:
        """Return the recorders within the search radius of each requested site that has no recorder."""
        recorders = self.recorders.catalogue.select("site_id")
        unrecorded_sites = self._requested.toDF("site_id").join(
            recorders, "site_id", "left_anti"
        )
        pairs = _find_neighbours(
            self.tables["sites"],
            unrecorded_sites,
            recorders,
            self.settings.search_radius,
        )
        return pairs.withColumnsRenamed(_SITE_COLUMN_ALIASES)

    @cached_property
    def _gaugings(self) -> DataFrame:
        gaugings = filter_by_dataset_codes(
            self.tables["daily_values"], self.tables["dataset_types"], GAUGED_FLOW
        )
        daily_gaugings = daily_means(
            gaugings.withColumnRenamed("site_id", "target"), ["target"], "y"
        )
        requested_gaugings = daily_gaugings.join(
            self._requested.toDF("target"), "target", "left_semi"
        )
        return materialise(
            regression.pack_samples(requested_gaugings, self.settings.period),
            "gaugings",
        )

    def _needed_series(self) -> DataFrame:
        sites = (
            self._requested.union(self._candidates.select("predictor"))
            .toDF("site_id")
            .distinct()
        )
        return materialise(
            self.recorders.catalogue.join(sites, "site_id", "left_semi"),
            "needed-series",
        )

    @cached_property
    def complete_recorders(self) -> DataFrame:
        """Flow vectors of complete recorders, built only for those at or near a requested site."""
        # Accessing the catalogue first caches it, so the two concurrent branches do not each compute it.
        spark = self.recorders.catalogue.sparkSession
        required_series, _ = run_concurrently(
            spark, self._needed_series, lambda: self.recorders.skipped_slots
        )
        return self.recorders.complete_among(required_series, keep_readings=False)

    @cached_property
    def _aligned(self) -> DataFrame:
        """Each site's gaugings aligned with the same-day flows of each nearby complete recorder."""
        spark = self._requested.sparkSession
        complete_recorders, gaugings = run_concurrently(
            spark, lambda: self.complete_recorders, lambda: self._gaugings
        )
        return checkpoint(
            regression.align_series(
                gaugings, _to_predictor_vectors(complete_recorders), self._candidates
            )
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        return materialise(
            self.nearby_recorders().drop("distance_m").toDF("target", "predictor"),
            "candidates",
        )

    def gauging_pairs(self) -> DataFrame:
        """Pair each gauging with the same-day flow of each nearby complete recorder, where both are positive."""
        pairs = regression.explode_positive_pairs(self._aligned).withColumn(
            "slot", slot_to_date("slot", self.settings.period)
        )
        return pairs.toDF(
            "flow_site", "recorder", "obs_date", "gauged_flow", "recorder_flow"
        )

    def fits_one(self) -> DataFrame:
        """Fit a one-predictor regression for each gauged site and nearby recorder."""
        return regression.fit_one_predictor(
            self._aligned, self.settings.min_gaugings
        ).withColumnsRenamed(_SITE_COLUMN_ALIASES)

    def fits_two(self) -> DataFrame:
        """Fit a two-predictor regression for each gauged site and pair of nearby recorders."""
        return regression.fit_two_predictors(
            self._aligned, self.settings.min_gaugings
        ).withColumnsRenamed(_SITE_COLUMN_ALIASES)

    @cached_property
    def _models(self) -> DataFrame:
        return materialise(
            regression.best_models(self._aligned, self.settings.min_gaugings), "models"
        )

    def models(self) -> DataFrame:
        """Return the fit with the highest F statistic for each gauged site."""
        return self._models.withColumnsRenamed(_SITE_COLUMN_ALIASES)

    def validation(self) -> DataFrame:
        """Compute the leave-one-out error and skill score of each site's model."""
        return regression.leave_one_out(self._models, self._aligned).withColumnsRenamed(
            _SITE_COLUMN_ALIASES
        )

    def vectors(self) -> DataFrame:
        """Return the ``flow`` vector and ``estimated`` flag for each recorded or modelled ``flow_site``."""
        modelled = self._models.select("target", "predictors", "slopes", "intercept")
        recorded = self._requested.select(
            F.col("flow_site").alias("target"), F.array("flow_site").alias("predictors")
        )
        sources = modelled.unionByName(recorded, allowMissingColumns=True)
        predictions = regression.predict_vectors(
            sources, _to_predictor_vectors(self.complete_recorders)
        )
        return predictions.select("target", "y", F.isnotnull("slopes")).toDF(
            "flow_site", "flow", "estimated"
        )

    def daily(self) -> DataFrame:
        """Return daily ``flow`` for each recorded or modelled site, partitioned by ``flow_site``."""
        return daily_flows(self.vectors(), self.settings.period)

    def sites_with_flow(self) -> DataFrame:
        """Return the ``flow_site`` of each site in :meth:`daily`, without computing daily flows."""
        recorded = self._requested.join(
            self.complete_recorders, F.col("flow_site") == F.col("site_id"), "left_semi"
        )
        return recorded.union(self._models.select("target"))

    def extrapolation(self) -> DataFrame:
        """Return the range of each model's training gaugings and the number of days predicted below and above it."""
        training_by_target = regression.get_training_rows(
            self._models, self._aligned
        ).groupBy("target")
        ranges = training_by_target.agg(
            F.min("y").alias("lowest_gauging"), F.max("y").alias("highest_gauging")
        )
        models = self._models.select(
            "target", "predictors", "slopes", "intercept"
        ).join(ranges, "target")
        predictions = regression.predict_from_vectors(
            models, _to_predictor_vectors(self.complete_recorders), self.settings.period
        )
        return predictions.groupBy(
            F.col("target").alias("flow_site"), "lowest_gauging", "highest_gauging"
        ).agg(
            F.count("*").alias("n_days"),
            F.count_if(F.col("y") < F.col("lowest_gauging") - FLOW_TOLERANCE).alias(
                "days_below"
            ),
            F.count_if(F.col("y") > F.col("highest_gauging") + FLOW_TOLERANCE).alias(
                "days_above"
            ),
        )

    def site_status(self) -> DataFrame:
        """Return each listed site's flow source, or the reason it has none, with recorder and gauging counts."""
        complete_sites = self.complete_recorders.select("site_id")
        sites_by_metric = {
            "is_complete": complete_sites,
            "is_catalogued": self.recorders.catalogue.select("site_id"),
            "is_modelled": self._models.select("target"),
            "n_recorders": self._candidates.join(
                complete_sites.toDF("predictor"), "predictor"
            ).select("target"),
            "n_gaugings": regression.explode_positive_pairs(self._aligned)
            .select("target", "slot")
            .distinct()
            .select("target"),
        }
        # Union indicator rows so that a single aggregation replaces five joins.
        indicators = locate_sites(
            self.tables["site_list"], self.tables["sites"]
        ).select("flow_site", "site_status")
        for metric, sites in sites_by_metric.items():
            indicators = indicators.unionByName(
                sites.toDF("flow_site").withColumn(metric, F.lit(1)),
                allowMissingColumns=True,
            )
        counts = (F.count(metric).alias(metric) for metric in sites_by_metric)
        listed_sites = (
            indicators.groupBy("flow_site")
            .agg(F.max("site_status").alias("site_status"), *counts)
            .dropna()
        )
        status = (
            F.when(F.col("site_status") == "unknown", "unknown")
            .when(F.col("is_complete") > 0, "recorded")
            .when(F.col("is_catalogued") > 0, "incomplete")
            .when(F.col("is_modelled") > 0, "modelled")
            .when(F.col("site_status") == "no_position", "no_position")
            .when(F.col("n_recorders") == 0, "no_recorder")
            .otherwise("no_fit")
        )
        return listed_sites.select(
            "flow_site", status.alias("flow_status"), "n_recorders", "n_gaugings"
        )


def models_to_report(models: DataFrame) -> DataFrame:
    """Flatten models to :data:`REPORT_SCHEMA` by serialising the predictor and slope arrays as strings."""
    return models.withColumns(
        {name: join_terms(name) for name in ("predictors", "slopes")}
    )


def models_from_report(report: DataFrame) -> DataFrame:
    """Parse report rows back into models. This is the inverse of :func:`models_to_report`."""
    return report.withColumns(
        {
            "predictors": split_terms("predictors"),
            "slopes": split_terms("slopes", "double"),
        }
    )


def extend_flows(models: DataFrame, recorders: Recorders) -> DataFrame:
    """Predict flow for the days after the study period on which all of a model's recorders have data."""
    flows = recorders.daily_flows(
        F.col("obs_date") > recorders.settings.period.end
    ).toDF("predictor", "obs_date", "x")
    predictions = regression.predict(
        models.withColumnRenamed("flow_site", "target"), flows
    )
    return predictions.toDF("flow_site", "obs_date", "flow")


def infill_recorders(recorders: Recorders) -> DataFrame:
    """Infill each recorder excluded for long gaps from its ``donor``, the best-fitting nearby complete recorder."""
    settings = recorders.settings
    donors = _to_predictor_vectors(recorders.complete)
    incomplete_series = recorders.catalogue.join(
        recorders.complete.select("site_id"), "site_id", "left_anti"
    )
    incomplete_vectors = checkpoint(
        recorders.observed(materialise(incomplete_series, "incomplete"))
    )
    observed = incomplete_vectors.select(
        F.col("site_id").alias("target"), F.col("reading").alias("own")
    )
    samples = observed.select(
        "target",
        F.array_compact(
            F.transform("own", lambda flow, slot: F.when(flow > 0, slot))
        ).alias("slot"),
        F.filter("own", lambda flow: flow > 0).alias("y"),
    )
    sites = recorders.tables["sites"]
    candidates = _find_neighbours(
        sites,
        observed.select("target"),
        donors.select("predictor"),
        settings.search_radius,
    )
    fits = regression.fit_one_predictor(
        regression.align_series(samples, donors, candidates), settings.min_gaugings
    )
    predictions = regression.predict_from_vectors(
        regression.select_model(regression.fits_to_models(fits)),
        donors,
        settings.period,
    )

    observed_flow = F.col("own")[date_to_slot("obs_date", settings.period)]
    return predictions.join(observed.hint("shuffle_hash"), "target").select(
        F.col("target").alias("site_id"),
        "obs_date",
        F.coalesce(observed_flow, "y").alias("flow"),
        observed_flow.isNull().alias("estimated"),
        F.col("predictors")[0].alias("donor"),
    )
