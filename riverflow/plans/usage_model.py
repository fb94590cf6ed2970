"""A multiplicative model of an abstraction point's monthly usage-to-allocation ratio.

The ratio is a product of effects for the month of year, the water use in that month, the zone and the
point. Each effect is the mean log-ratio residual after the coarser levels, shrunk towards zero for small
groups. Keys unseen in training get a zero effect in log space, so every row gets a prediction.
Training runs one grouped aggregation per level, and the model size grows with the number of points.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverflow.functions.numeric import coalesce_zero
from riverflow.plans.sites import ZONE_KEY
from riverflow.plans.usage import SEASON_KEY
from riverflow.runtime import materialise

# Coarsest to finest: each level's grouping key and shrinkage (the row count at which an effect gets half weight).
LEVELS = {
    "month": (("month_of_year",), 0),
    "season": (SEASON_KEY, 5),
    "zone": (ZONE_KEY, 100),
    "point": (("wap",), 1),
}

Model = dict[str, DataFrame]


def _with_month_of_year(df: DataFrame) -> DataFrame:
    return df.withColumn("month_of_year", F.month("month_end"))


def _add_effect(df: DataFrame, level: str, effects: DataFrame) -> DataFrame:
    joined = df.join(effects, list(LEVELS[level][0]), "left")
    return joined.withColumn(
        "log_ratio", F.col("log_ratio") + coalesce_zero("effect")
    ).drop("effect")


def _fixed_point_sum(value: Column) -> Column:
    """Sum in fixed-point arithmetic so that, unlike a sum of doubles, the result is independent of row order."""
    scale = 2.0**20
    return F.sum(F.rint(value * scale).cast("long")) / scale


def train(
    df: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = materialise
) -> Model:
    """Fit each level's effects table from the rows with a positive ``month_ratio``.

    ``keep`` persists a table under its level's name and returns the persisted copy, which the model then uses.
    """
    df = (
        _with_month_of_year(df)
        .filter(F.col("month_ratio") > 0)
        .withColumn("log_ratio", F.lit(0.0))
    )
    model = {}
    for level, (keys, shrinkage) in LEVELS.items():
        effect = _fixed_point_sum(F.log("month_ratio") - F.col("log_ratio")) / (
            F.count("*") + shrinkage
        )
        model[level] = keep(
            df.dropna(subset=keys).groupBy(*keys).agg(effect.alias("effect")), level
        )
        df = _add_effect(df, level, model[level])
    return model


def predict(model: Model, df: DataFrame) -> DataFrame:
    """Add ``predicted_ratio``, which depends only on a row's abstraction point, zone, use and month of year."""
    scored = _with_month_of_year(df).withColumn("log_ratio", F.lit(0.0))
    for level in LEVELS:
        scored = _add_effect(scored, level, model[level])
    return scored.select(*df.columns, F.exp("log_ratio").alias("predicted_ratio"))


def add_baseline(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``baseline_ratio``: the mean training ratio per use and month of year, falling back to the overall mean.

    If ``training`` is empty, there is no baseline and the result is empty.
    """
    (overall_mean,) = training.agg(F.avg("month_ratio")).first()
    seasonal_means = (
        _with_month_of_year(training)
        .groupBy(*SEASON_KEY)
        .agg(F.avg("month_ratio").alias("seasonal"))
    )
    baseline = F.coalesce("seasonal", F.lit(overall_mean)).alias("baseline_ratio")
    joined = _with_month_of_year(df).join(seasonal_means, [*SEASON_KEY], "left")
    return joined.select(*df.columns, baseline).dropna(subset="baseline_ratio")


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return a single row with the mean absolute error of the model and of the baseline."""
    prediction_cols = {
        "model_error": "predicted_ratio",
        "baseline_error": "baseline_ratio",
    }
    mae_exprs = (
        F.avg(F.abs(F.col(column) - F.col("month_ratio"))).alias(metric)
        for metric, column in prediction_cols.items()
    )
    return predictions.agg(F.count("*").alias("n_rows"), *mae_exprs)
