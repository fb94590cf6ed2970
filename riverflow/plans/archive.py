"""Summary statistics and maintenance for the archive of raw daily values.

The data can be heavily skewed by site, so readings are reduced with partial aggregation or mergeable sketches.
When validating raw records, each distinct site is looked up once, and any join that still has to shuffle the
records by site is salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.functions.dates import utc_date, water_year
from riverflow.functions.numeric import finite, is_finite
from riverflow.operators.relational import flag_known_keys, flag_mostly_known_keys
from riverflow.runtime import fits_broadcast, materialise

SERIES_KEY = ("site_id", "dataset_id")
SERIES_DAY_KEY = (*SERIES_KEY, "obs_date")

LATE_AFTER_DAYS = 10
# These give a 0.1% rank error for percentiles and a 0.8% standard error for distinct counts.
PERCENTILE_ACCURACY = 1_000
SKETCH_BITS = 14

_LATEST_COLUMN_ALIASES = {
    "obs_date": "last_date",
    "loaded_at": "last_loaded_at",
    "reading": "last_reading",
}


def series_extents(daily_values: DataFrame) -> DataFrame:
    """Return the row count and latest observation date for each series."""
    return daily_values.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_rows"), F.max("obs_date").alias("last_date")
    )


def series_status(daily_values: DataFrame) -> DataFrame:
    """Return total, missing and late row counts per series, plus the latest finite reading, its date and load time.

    Spark sorts the entire input to take a max over multiple columns. To keep that input small, a first pass finds
    the latest date of each series, and only the readings on that date are compared.
    """
    counts = daily_values.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_finite("reading")).alias("n_missing"),
        F.count_if(
            F.datediff(utc_date("loaded_at"), "obs_date") > LATE_AFTER_DAYS
        ).alias("n_late"),
        F.max(F.when(is_finite("reading"), F.col("obs_date"))).alias("obs_date"),
    )
    counts = materialise(counts, "series-counts")
    # Hash collisions are harmless: a false match is an older reading, which the final max discards.
    latest_keys = counts.select(F.xxhash64(*SERIES_DAY_KEY).alias("last_day"))
    latest_keys = (
        latest_keys if fits_broadcast(latest_keys) else latest_keys.hint("shuffle_hash")
    )
    is_latest = F.xxhash64(*SERIES_DAY_KEY) == F.col("last_day")
    candidates = (
        daily_values.filter(is_finite("reading"))
        .join(latest_keys, is_latest, "left_semi")
        .withColumnsRenamed(_LATEST_COLUMN_ALIASES)
    )
    return merge_statuses(
        counts.drop("obs_date").unionByName(candidates, allowMissingColumns=True)
    )


def merge_statuses(statuses: DataFrame) -> DataFrame:
    """Merge :func:`series_status` rows into one row per series."""
    counts = (F.sum(name).alias(name) for name in ("n_rows", "n_missing", "n_late"))
    latest = F.max(
        F.when(F.isnotnull("last_reading"), F.struct(*_LATEST_COLUMN_ALIASES.values()))
    )
    return statuses.groupBy(*SERIES_KEY).agg(
        *counts, *(latest[name].alias(name) for name in _LATEST_COLUMN_ALIASES.values())
    )


def to_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Replace ``reading`` with the additive measures ``total`` and ``n_readings``, counting only finite values."""
    measures = {
        "total": finite("reading"),
        "n_readings": is_finite("reading").cast("long"),
    }
    return readings.withColumns(measures).drop("reading")


def merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per key, taking the max of the ``greatest`` columns and the sum of all others."""
    measures = [name for name in partials.columns if name not in keys]
    return partials.groupBy(*keys).agg(
        *((F.max if name in greatest else F.sum)(name).alias(name) for name in measures)
    )


def merge_spans(catalogue: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Upsert the date ranges of finite readings into the catalogue and add ``change_kind``. Ranges never shrink."""
    observed_ranges = (
        daily_values.filter(is_finite("reading"))
        .groupBy(*SERIES_KEY)
        .agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
    )
    start = F.least("from_date", "first")
    end = F.greatest("to_date", "last")
    is_unchanged = start.eqNullSafe(F.col("from_date")) & end.eqNullSafe(
        F.col("to_date")
    )
    change_kind = (
        F.when(F.isnull("listed"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    joined = catalogue.withColumn("listed", F.lit(True)).join(
        observed_ranges, [*SERIES_KEY], "full"
    )
    return joined.select(
        *SERIES_KEY,
        start.alias("from_date"),
        end.alias("to_date"),
        change_kind.alias("change_kind"),
    )


def validate_lines(
    lines: DataFrame, sites: DataFrame, dataset_types: DataFrame
) -> DataFrame:
    """Add a validation ``outcome`` to each input line: ``accepted`` or the first rejection reason.

    A non-null ``raw_line`` means that a field failed to parse.
    """
    flagged = flag_mostly_known_keys(
        lines, "site_id", sites.select("site_id"), "has_site"
    )
    flagged = flag_known_keys(
        flagged, "dataset_id", dataset_types.select("dataset_id"), "has_dataset"
    )
    outcome = (
        F.when(
            F.isnotnull("raw_line") | F.isnull("obs_date") | F.isnull("loaded_at"),
            "malformed",
        )
        .when(~F.col("has_dataset"), "unknown_dataset")
        .when(~F.col("has_site"), "unknown_site")
        .when(~is_finite("reading"), "no_reading")
        .otherwise("accepted")
    )
    return flagged.select(*lines.columns, outcome.alias("outcome"))


def count_outcomes(validated_lines: DataFrame) -> DataFrame:
    """Return the row count, distinct site count and date range per dataset and ``outcome``."""
    return validated_lines.groupBy("dataset_id", "outcome").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("site_id").alias("n_sites"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )


def sketch_percentiles(daily_values: DataFrame) -> DataFrame:
    """Return the exact count and approximate 5th, 50th and 95th percentiles of finite readings per series."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        "reading", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    by_series = daily_values.filter(is_finite("reading")).groupBy(*SERIES_KEY)
    percentile_cols = (estimates[i].alias(name) for i, name in enumerate(quantiles))
    return by_series.agg(F.count("*").alias("n_readings"), *percentile_cols)


def sketch_coverage(daily_values: DataFrame) -> DataFrame:
    """Count finite readings and estimate distinct sites and site-days per dataset and water year.

    A null ``water_year`` marks the rollup over all years, computed as the union of the yearly sketches. Theta
    sketches retain the smallest hashes, so their estimates are unaffected by duplicates or row order.
    """
    site_hash = F.xxhash64("site_id")
    hash_cols = {"n_sites": site_hash, "n_site_days": F.xxhash64(site_hash, "obs_date")}
    sketches = (F.theta_sketch_agg(name, SKETCH_BITS).alias(name) for name in hash_cols)
    yearly = (
        daily_values.filter(is_finite("reading"))
        .withColumns({"water_year": water_year("obs_date"), **hash_cols})
        .groupBy("dataset_id", "water_year")
        .agg(F.count("*").alias("n_readings"), *sketches)
    )
    return yearly.groupingSets(
        [["dataset_id", "water_year"], ["dataset_id"]], "dataset_id", "water_year"
    ).agg(
        F.sum("n_readings").alias("n_readings"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
            for name in hash_cols
        ),
    )
