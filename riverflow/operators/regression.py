"""Log-log regression of sparsely measured series (``target``) on complete ones (``predictor``).

A *model* row has ``target``, the arrays ``predictors`` and ``slopes``, ``intercept``, ``n_obs``, ``r2``
and ``f_value``, and represents ``ln y = intercept + sum(slope * ln x)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions.numeric import floor_nonpositive
from riverflow.operators.relational import with_columns_no_inline
from riverflow.operators.timeseries import date_to_slot, unpack_vectors
from riverflow.runtime import repartition_by_keys
from riverflow.settings import Period

# Tolerance for treating a fit as perfect (unexplained variance fraction) or a variable as constant (range).
EPSILON = 1e-12
# Relative tolerance within which F statistics are considered tied.
F_TIE_TOLERANCE = 1e-9
PREDICTORS_PER_BLOCK = 128

_PAIR_SCHEMA = (
    "target string, predictor_1 string, predictor_2 string, n_obs long, "
    "intercept double, slope_1 double, slope_2 double, r2 double, f_value double"
)


def pack_samples(samples: DataFrame, period: Period) -> DataFrame:
    """Collect each ``target``'s positive samples in the period, one per ``obs_date``, into arrays ``slot`` and ``y``."""
    sample = F.struct(date_to_slot("obs_date", period).alias("slot"), "y")
    return (
        samples.filter(period.contains("obs_date") & (F.col("y") > 0))
        .groupBy("target")
        .agg(F.sort_array(F.collect_list(sample)).alias("samples"))
        .select("target", "samples.slot", "samples.y")
    )


def align_series(
    samples: DataFrame, vectors: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Look up each candidate predictor's values on its target's sample days.

    ``samples`` comes from :func:`pack_samples`, ``vectors`` has ``predictor`` and the vector ``x``, and
    ``candidates`` lists the target-predictor pairs. Returns one row per candidate with the parallel arrays
    ``slot``, ``y`` and ``x``.
    """
    aligned_x = F.transform("slot", lambda slot: F.col("x")[slot]).alias("x")
    joined = (
        repartition_by_keys(candidates, "target", "predictor")
        .join(samples, "target")
        .join(vectors, "predictor")
    )
    return joined.select("target", "predictor", "slot", "y", aligned_x)


def explode_positive_pairs(aligned: DataFrame) -> DataFrame:
    """Explode to one row per candidate and ``slot`` where both ``y`` and ``x`` are positive."""
    array_cols = [name for name in aligned.columns if name in ("slot", "y", "x")]
    other_cols = [name for name in aligned.columns if name not in array_cols]
    return aligned.select(*other_cols, F.inline(F.arrays_zip(*array_cols))).filter(
        F.col("x") > 0
    )


def fit_line(
    df: DataFrame, keys: Sequence[str], x: str, y: str, min_obs: int
) -> DataFrame:
    """Fit ``y`` on ``x`` by least squares per group, returning ``n_obs``, ``intercept``, ``slope`` and ``r2``.

    Groups with fewer than ``min_obs`` rows, or in which either variable is constant, are dropped.
    """
    has_variance = [F.max(name) - F.min(name) > EPSILON for name in (x, y)]
    slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    fits = df.groupBy(*keys).agg(
        F.count("*").alias("n_obs"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        slope.alias("slope"),
        F.least(
            F.try_divide(slope * F.covar_pop(x, y), F.var_pop(y)), F.lit(1.0)
        ).alias("r2"),
        (has_variance[0] & has_variance[1]).alias("varies"),
    )
    return fits.filter(F.col("varies") & (F.col("n_obs") >= min_obs)).drop("varies")


def fit_one_predictor(aligned: DataFrame, min_obs: int) -> DataFrame:
    """Fit every target on each candidate separately. Adds ``f_value`` to the columns of :func:`fit_line`."""
    log_df = explode_positive_pairs(aligned.drop("slot")).withColumns(
        {"x": F.log("x"), "y": F.log("y")}
    )
    r2 = F.col("r2")
    f_value = F.when(1 - r2 <= EPSILON, math.inf).otherwise(
        r2 * (F.col("n_obs") - 2) / (1 - r2)
    )
    return fit_line(log_df, ["target", "predictor"], "x", "y", min_obs).withColumn(
        "f_value", f_value
    )


def _fit_pairs(
    x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Fit ``ln y`` on rows ``i`` and ``j`` of ``ln x``, using the days on which both predictors are positive.

    The sums for all pairs are vectorised as matrix products. Returns the fits and a mask of the
    non-degenerate ones (no constant series or collinear predictors).
    """
    positive_mask = (x > 0).astype(float)
    log_x = np.log(np.where(x > 0, x, 1.0))
    x_centre = log_x.sum(1) / np.maximum(positive_mask.sum(1), 1)
    y_centre = np.log(y).mean()
    x, y = (log_x - x_centre[:, None]) * positive_mask, (
        np.log(y) - y_centre
    ) * positive_mask

    n, sum_y, sum_yy = (
        (terms @ positive_mask.T)[i, j] for terms in (positive_mask, y, y * y)
    )
    sum_x, sum_xx, sum_xy = (terms @ positive_mask.T for terms in (x, x * x, x * y))
    mean_1 = sum_x[i, j] / n
    mean_2 = sum_x[j, i] / n
    mean_y = sum_y / n
    s11 = sum_xx[i, j] - n * mean_1**2
    s22 = sum_xx[j, i] - n * mean_2**2
    syy = sum_yy - n * mean_y**2
    s1y = sum_xy[i, j] - n * mean_1 * mean_y
    s2y = sum_xy[j, i] - n * mean_2 * mean_y
    s12 = (x @ x.T)[i, j] - n * (mean_1 * mean_2)

    determinant = s11 * s22 - s12**2
    is_valid = determinant > EPSILON * s11 * s22
    for centred_sum_sq, sum_sq in (
        (s11, sum_xx[i, j]),
        (s22, sum_xx[j, i]),
        (syy, sum_yy),
    ):
        is_valid &= centred_sum_sq > EPSILON * (sum_sq + EPSILON)

    slope_1 = (s1y * s22 - s2y * s12) / determinant
    slope_2 = (s2y * s11 - s1y * s12) / determinant
    # Rounding errors in the slopes cancel to first order in this form of the explained sum of squares.
    fitted_sum_sq = slope_1**2 * s11 + slope_2**2 * s22 + 2 * s12 * (slope_1 * slope_2)
    r2 = np.clip((2 * (slope_1 * s1y + slope_2 * s2y) - fitted_sum_sq) / syy, 0, 1)
    fits = {
        "n_obs": n.astype(np.int64),
        "intercept": y_centre
        + mean_y
        - slope_1 * (x_centre[i] + mean_1)
        - slope_2 * (x_centre[j] + mean_2),
        "slope_1": slope_1,
        "slope_2": slope_2,
        "r2": r2,
        "f_value": np.where(1 - r2 <= EPSILON, np.inf, r2 * (n - 3) / (2 * (1 - r2))),
    }
    return fits, is_valid


def _fit_blocks(table: pa.Table, min_obs: int, best_only: bool) -> pa.Table:
    """Fit one target on the pairs of predictors from its blocks ``low`` and ``high``."""
    y = table["y"][0].values.to_numpy()
    x = pc.list_flatten(table["x"]).to_numpy().reshape(len(table), len(y))
    rank, block, low, high = (
        table[name].to_numpy() for name in ("rank", "block", "low", "high")
    )
    i, j = np.nonzero(
        (rank[:, None] < rank) & (block == low)[:, None] & (block == high)
    )
    with np.errstate(all="ignore"):
        fits, keep_mask = _fit_pairs(x, y, i, j)
    keep_mask &= fits["n_obs"] >= min_obs
    if best_only and keep_mask.any():
        keep_mask &= fits["f_value"] >= fits["f_value"][keep_mask].max() * (
            1 - F_TIE_TOLERANCE
        )
    ids = {
        "target": table["target"].take(i[keep_mask]),
        "predictor_1": table["predictor"].take(i[keep_mask]),
        "predictor_2": table["predictor"].take(j[keep_mask]),
    }
    return pa.table(ids | {name: values[keep_mask] for name, values in fits.items()})


def fit_two_predictors(
    aligned: DataFrame,
    min_obs: int,
    best_only: bool = False,
    block_size: int = PREDICTORS_PER_BLOCK,
) -> DataFrame:
    """Fit every target on each pair of its candidates, with ``predictor_1`` sorting before ``predictor_2``.

    To avoid a self-join on daily rows, a target's candidates are split into blocks, and each task fits the
    pairs from two blocks using their moment matrices. This also spreads a target with many candidates across
    tasks. Fits with a constant series or collinear predictors are dropped. With ``best_only``, a task returns
    only the fits that :func:`select_model` could choose.
    """
    target_window = Window.partitionBy("target")
    ranked = aligned.withColumns(
        {
            "rank": F.row_number().over(target_window.orderBy("predictor")) - 1,
            "n_blocks": F.ceil(F.count("*").over(target_window) / block_size),
        }
    )
    replicated = (
        ranked.withColumn("block", F.floor(F.col("rank") / block_size))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    group_keys = ("target", "low", "high")
    # Three coefficients fit any three observations exactly, so a fourth is needed for the F statistic.
    required_obs = max(min_obs, 4)
    grouped = repartition_by_keys(replicated, *group_keys).groupBy(*group_keys)
    return grouped.applyInArrow(
        lambda table: _fit_blocks(table, required_obs, best_only), _PAIR_SCHEMA
    )


def fits_to_models(fits: DataFrame) -> DataFrame:
    """Convert one- or two-predictor fits to model rows."""
    predictors = F.array(
        *(name for name in fits.columns if name.startswith("predictor"))
    ).alias("predictors")
    slopes = F.array(
        *(name for name in fits.columns if name.startswith("slope"))
    ).alias("slopes")
    return fits.select(
        "target", predictors, slopes, "intercept", "n_obs", "r2", "f_value"
    )


def select_model(models: DataFrame) -> DataFrame:
    """Select each target's model with the highest F statistic, breaking ties by fewest predictors, then lowest ids."""
    target_window = Window.partitionBy("target")
    top_models = models.withColumn(
        "highest", F.max("f_value").over(target_window)
    ).filter(F.col("f_value") >= F.col("highest") * (1 - F_TIE_TOLERANCE))
    row_number = F.row_number().over(
        target_window.orderBy(F.size("predictors"), "predictors")
    )
    return (
        top_models.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select(*models.columns)
    )


def best_models(aligned: DataFrame, min_obs: int) -> DataFrame:
    """Fit one- and two-predictor models and return the best per target, as chosen by :func:`select_model`."""
    single_fits = fit_one_predictor(aligned, min_obs)
    pair_fits = fit_two_predictors(aligned, min_obs, best_only=True)
    return select_model(
        fits_to_models(single_fits).unionByName(fits_to_models(pair_fits))
    )


def _explode_terms(models: DataFrame) -> DataFrame:
    return models.select("*", F.posexplode("predictors").alias("term", "predictor"))


def _term_pivot_aggregates() -> list[Column]:
    """Build the aggregates that pivot the ``x`` of a model's terms into columns ``x1`` and ``x2``."""
    return [
        F.any_value(F.when(F.col("term") == term, F.col("x")), True).alias(
            f"x{term + 1}"
        )
        for term in (0, 1)
    ]


def _prediction_expr(x1: Column, x2: Column) -> Column:
    """Build the prediction expression. Non-positive predictors are replaced by 0.001; no bias correction is applied."""
    term_1, term_2 = (
        F.get("slopes", term) * F.log(floor_nonpositive(x))
        for term, x in enumerate((x1, x2))
    )
    return F.exp(
        F.col("intercept")
        + term_1
        + F.when(F.size("slopes") > 1, term_2).otherwise(0.0)
    )


def predict_vectors(models: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the prediction vector ``y`` to each model, null wherever a predictor is null.

    A row with null ``slopes`` passes its one predictor through unchanged. The result is partitioned by ``target``.
    """
    pivoted = (
        repartition_by_keys(_explode_terms(models).join(vectors, "predictor"), "target")
        .groupBy(*models.columns)
        .agg(*_term_pivot_aggregates())
    )
    y = F.when(F.isnull("slopes"), F.col("x1")).otherwise(
        F.zip_with("x1", F.coalesce("x2", F.array()), _prediction_expr)
    )
    return with_columns_no_inline(pivoted, {"y": y}).drop("x1", "x2")


def predict_from_vectors(
    models: DataFrame, vectors: DataFrame, period: Period
) -> DataFrame:
    """Return the result of :func:`predict_vectors` in long form, without shuffling daily rows."""
    return unpack_vectors(predict_vectors(models, vectors), period, "y")


def predict(models: DataFrame, series: DataFrame) -> DataFrame:
    """Predict ``y`` per ``target`` and ``obs_date`` from long-form series, on days when all predictors have an ``x``."""
    grouped = (
        _explode_terms(models)
        .join(series, "predictor")
        .groupBy("target", "obs_date", "slopes", "intercept")
    )
    y = _prediction_expr(F.col("x1"), F.col("x2"))
    return (
        grouped.agg(*_term_pivot_aggregates())
        .select("target", "obs_date", y.alias("y"))
        .filter(F.isnotnull("y"))
    )


def get_training_rows(models: DataFrame, aligned: DataFrame) -> DataFrame:
    """Return each model's training observations as ``y``, ``x1`` and ``x2``, partitioned by ``target``."""
    model_series = (
        _explode_terms(models)
        .join(aligned, ["target", "predictor"])
        .repartition("target")
    )
    grouped = explode_positive_pairs(model_series).groupBy(
        "target", "n_obs", "slopes", "slot", "y"
    )
    return grouped.agg(*_term_pivot_aggregates(), F.count("*").alias("n_terms")).filter(
        F.col("n_terms") == F.size("slopes")
    )


def leave_one_out(models: DataFrame, aligned: DataFrame) -> DataFrame:
    """Score each model by leave-one-out cross-validation, returning ``n_obs``, ``rmse_log`` and ``skill``.

    No refitting is needed: an observation's leave-one-out error is ``residual / (1 - leverage)``. Both
    scores are null if any observation has leverage 1, that is, if the remaining ones have no unique fit.
    """
    training_df = get_training_rows(models, aligned).withColumns(
        {name: F.log(name) for name in ("y", "x1", "x2")}
    )
    target_window = Window.partitionBy("target")
    centred = training_df.withColumns(
        {
            name: F.col(name) - F.avg(name).over(target_window)
            for name in ("y", "x1", "x2")
        }
    )

    y, x1, x2 = map(F.col, ("y", "x1", "x2"))
    residual = (
        y - F.col("slopes")[0] * x1 - F.coalesce(F.get("slopes", 1) * x2, F.lit(0.0))
    )
    # Orthogonalise the second predictor against the first so that their leverages are additive.
    x2_orthogonal = x2 - x1 * F.sum(x1 * x2).over(target_window) / F.sum(x1 * x1).over(
        target_window
    )
    orthogonalised = centred.withColumns({"residual": residual, "x2": x2_orthogonal})
    leverage_terms = [
        F.coalesce(x * x / F.sum(x * x).over(target_window), F.lit(0.0))
        for x in (x1, x2)
    ]
    leverage_df = orthogonalised.withColumn(
        "freedom", 1 - 1 / F.col("n_obs") - leverage_terms[0] - leverage_terms[1]
    )

    sum_squared_errors = F.when(
        F.min("freedom") > 1e-10, F.sum(F.try_divide("residual", "freedom") ** 2)
    )
    return leverage_df.groupBy("target", "n_obs").agg(
        F.sqrt(sum_squared_errors / F.col("n_obs")).alias("rmse_log"),
        (1 - sum_squared_errors / F.sum(y * y)).alias("skill"),
    )
