"""Region-wide usage jobs that do not depend on a list of flow sites."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.jobs.run import StageDependencies, RunContext, StageResult
from riverflow.plans import consents, usage, usage_model
from riverflow.plans.sites import ZONE_KEY
from riverflow.runtime import materialise, run_concurrently
from riverflow.sources.snapshots import Snapshot

_METER_DEPENDENCIES = StageDependencies(
    ("sites", "dataset_types", "daily_values", "consents", "restrictions"),
    ("period", "consent_statuses", "plausibility"),
)


def run_usage_from_meters(run: RunContext) -> StageResult:
    """Build the monthly ledger from consents, restrictions and meters, and estimate take rates from it."""
    tables, settings = run.tables, run.settings
    tables.check(*_METER_DEPENDENCIES.tables)

    def write_outputs(snapshot: Snapshot) -> None:
        ledger_df = snapshot.add_table(
            "metered_usage", consents.build_metered_ledger(tables, settings)
        )
        screened_df = usage.screen_usage(
            ledger_df.dropna(subset="water_use"), tables["sites"], settings
        )
        ratios_df = usage.fallback_ratios(screened_df)
        totals_df = usage.wap_monthly_totals(
            usage.impute_from_ratios(screened_df, ratios_df)
        )
        run_concurrently(
            run.spark,
            lambda: snapshot.add_csv(
                "usage_from_meters", snapshot.add_table("usage_from_meters", totals_df)
            ),
            lambda: snapshot.add_csv("usage_ratios", ratios_df),
        )

    return run.stage("usage_from_meters", write_outputs, basis=_METER_DEPENDENCIES)


def backtest_ratio_model(run: RunContext, train_until: date) -> DataFrame:
    """Train and save the usage-ratio model on months up to ``train_until``, and predict the later ones.

    Publishes the predictions along with error metrics for the model and a baseline, and returns the predictions.
    """
    run.tables.check("sites", "usage_monthly")
    plausible_df = usage.screen_usage(
        run.tables["usage_monthly"], run.tables["sites"], run.settings
    ).filter("plausible")
    usage_df = materialise(
        plausible_df.select(*usage.ROW_KEY, "water_use", *ZONE_KEY, "month_ratio"),
        "plausible-usage",
    )
    train_df = usage_df.filter(F.col("month_end") <= train_until)
    test_df = usage_df.filter(F.col("month_end") > train_until)

    def write_outputs(snapshot: Snapshot) -> None:
        model = usage_model.train(
            train_df,
            keep=lambda effects_df, level: snapshot.add_table(
                f"{level}_effects", effects_df
            ),
        )
        scored_df = usage_model.predict(
            model, usage_model.add_baseline(test_df, train_df)
        )
        predictions_df = snapshot.add_table(
            "predictions", scored_df.drop("water_use", *ZONE_KEY)
        )
        snapshot.add_csv("errors", usage_model.prediction_errors(predictions_df))

    return (
        run.store("usage_ratio_model")
        .write(run.run_date, write_outputs)
        .table("predictions")
    )


def cross_validate_usage_estimates(run: RunContext) -> DataFrame:
    """Cross-validate trusted volumes, leaving out one point at a time, and publish the estimates and their errors."""
    run.tables.check("sites", "usage_monthly")
    screened_df = usage.screen_usage(
        run.tables["usage_monthly"], run.tables["sites"], run.settings
    )

    def write_outputs(snapshot: Snapshot) -> None:
        snapshot.add_csv(
            "errors",
            usage.summarise_estimate_errors(
                snapshot.add_table(
                    "estimates", usage.estimate_leave_one_out(screened_df)
                )
            ),
        )

    return (
        run.store("usage_estimate_validation")
        .write(run.run_date, write_outputs)
        .table("estimates")
    )
