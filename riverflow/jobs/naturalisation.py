"""The main job, in four stages: upstream takes, usage estimates, flow estimates and natural flow.

Each stage saves its outputs under the run date for later stages to read. Rerunning the job for the same
date reuses completed stages and recomputes the rest. The first stage saves its catchments in a separate
store so that later runs can reuse them.
"""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.jobs.run import (
    StageDependencies,
    RunContext,
    StageResult,
    compute_content_digest,
)
from riverflow.operators.curves import count_days
from riverflow.plans import usage
from riverflow.plans.catchments import (
    Catchments,
    Delineation,
    select_consented_points,
    select_upstream_consents,
)
from riverflow.plans.consents import get_usage_ledger
from riverflow.plans.flow import FlowEstimation, daily_flows, models_to_report
from riverflow.plans.flow_reports import compare_runs
from riverflow.plans.naturalisation import (
    Naturalisation,
    naturalise,
    site_daily_rates,
    site_take_curves,
)
from riverflow.plans.sites import locate_sites, select_requested_sites
from riverflow.runtime import materialise, repartition_by_keys, run_concurrently
from riverflow.sources.sheets import scan_sheets, sink_sheets, to_long, to_wide
from riverflow.sources.snapshots import Snapshot

TAKES_TABLES = ("site_list", "sites", "consents", "reaches", "unit_catchments")
METER_TABLES = ("restrictions", "dataset_types", "daily_values")
FLOW_TABLES = ("site_list", "sites", "dataset_types", "series_summary", "daily_values")
MEASURES = ("flow", "usage_rate", "natural_flow")
SHEETS = {"flow_estimates": ("flow",), "natural_flow": MEASURES}

# Parquet is read in batches of thousands of rows, which is too large when each row holds an entire series.
_VECTORS_PER_FILE = 512


def save_delineation(out: Snapshot, catchments: Catchments) -> None:
    """Save the ``catchments`` layer, storing each polygon once, and the membership table mapping sites to its parts."""
    polygons_df = catchments.polygons()
    run_concurrently(
        polygons_df.sparkSession,
        lambda: out.add_layer("catchments", polygons_df),
        lambda: out.add_table(
            "catchment_members", catchments.members().drop("hops_below")
        ),
    )


def read_delineation(snapshot: Snapshot) -> Delineation:
    """Read a delineation saved by :func:`save_delineation`. Its ``pieces()`` returns all polygons for each site."""
    polygons_df = snapshot.layer("catchments").features.withColumnRenamed(
        "geometry", "rings"
    )
    return Delineation(polygons_df, snapshot.table("catchment_members"))


def _add_table_and_csv(
    out: Snapshot, name: str, df: DataFrame, rounded: tuple[str, ...] = ()
) -> None:
    saved_df = out.add_table(name, df)
    out.add_csv(name, saved_df, rounded, n_rows=saved_df.count())


def _get_usage_table_names(run: RunContext) -> tuple[str, ...]:
    return TAKES_TABLES + (
        METER_TABLES if run.settings.usage_from_meters else ("usage_monthly",)
    )


class NaturalisationJob:
    """The lazily evaluated stages of one run. Accessing a stage also runs or reuses its dependencies.

    The schemas of ``required_tables`` (by default, the inputs of all four stages) are validated before any writes.
    """

    def __init__(self, run: RunContext, required_tables: tuple[str, ...] = ()) -> None:
        run.tables.check(
            *dict.fromkeys(required_tables or _get_usage_table_names(run) + FLOW_TABLES)
        )
        self.run = run.with_filed_sites()

    @cached_property
    def catchments(self) -> StageResult:
        """Stage result with each site's catchment, readable with :func:`read_delineation`."""
        tables = self.run.tables
        deps = StageDependencies(
            ("site_list", "sites", "reaches", "unit_catchments"), ("snap_distance",)
        )
        if self.run.reuse_catchments:
            sites_df = select_requested_sites(
                tables["site_list"], tables["sites"]
            ).select("flow_site", "x", "y")
            deps = StageDependencies(
                (),
                deps.settings,
                compute_content_digest(
                    sites_df, tables["reaches"], tables["unit_catchments"]
                ),
            )
        write = partial(
            save_delineation, catchments=Catchments(tables, self.run.settings)
        )
        return self.run.stage("catchments", write, basis=deps)

    @cached_property
    def takes(self) -> StageResult:
        """Stage result with the abstraction points in the catchments and their consents."""
        deps = StageDependencies(
            ("site_list", "sites", "consents"), ("period", "consent_statuses")
        )
        return self.run.stage(
            "upstream_takes", self.write_takes, self.catchments, basis=deps
        )

    @cached_property
    def usage(self) -> StageResult:
        """Stage result with the usage ratios, imputed usage and monthly rates."""
        deps = StageDependencies(
            _get_usage_table_names(self.run),
            ("period", "consent_statuses", "usage_from_meters", "plausibility"),
        )
        return self.run.stage(
            "usage_estimates", self.write_usage, self.takes, basis=deps
        )

    @cached_property
    def flow(self) -> StageResult:
        """Stage result with the daily flows, the regression report and each site's status."""
        deps = StageDependencies(
            FLOW_TABLES,
            ("period", "min_gaugings", "search_radius", "gap_limit", "calendar_axis"),
        )
        return self.run.stage("flow_estimates", self.write_flow, basis=deps)

    @cached_property
    def natural(self) -> StageResult:
        """Stage result with the daily upstream take and natural flow for each site."""
        input_stages = run_concurrently(
            self.run.spark, lambda: self.usage, lambda: self.flow
        )
        return self.run.stage(
            "natural_flow",
            self.write_natural,
            *input_stages,
            basis=StageDependencies((), ("zero_fill_months",)),
        )

    @cached_property
    def sheets(self) -> StageResult:
        """Stage result with the wide-format :data:`SHEETS`, built from the saved flow and natural flow stages."""
        return self.run.stage(
            "sheets", self.write_sheets, self.natural, basis=StageDependencies((), ())
        )

    def write_takes(self, out: Snapshot) -> None:
        tables = self.run.tables
        settings = self.run.settings
        delineation = read_delineation(self.catchments.snapshot)
        sites_df = locate_sites(tables["site_list"], tables["sites"])

        def write_consents() -> None:
            out.add_layer(
                "upstream_waps",
                delineation.upstream_waps(select_consented_points(tables, settings)),
            )
            consents_df = select_upstream_consents(
                out.layer("upstream_waps").features, tables["consents"], settings
            )
            _add_table_and_csv(out, "upstream_takes", consents_df)

        run_concurrently(
            self.run.spark,
            write_consents,
            lambda: out.add_layer("flow_sites", sites_df.dropna(subset="x")),
            lambda: out.add_csv(
                "sites_without_catchment", delineation.undelineated(sites_df)
            ),
        )

    @cached_property
    def _upstream_waps(self) -> DataFrame:
        return self.takes.snapshot.layer("upstream_waps").features

    def write_usage(self, out: Snapshot) -> None:
        group_sites_df = usage.select_sites_in_upstream_groups(
            self.run.tables["sites"], self._upstream_waps
        )
        screened_df = usage.screen_usage(
            get_usage_ledger(self.run.tables, self.run.settings),
            group_sites_df,
            self.run.settings,
        )
        screened_df = materialise(screened_df, "screened-usage")
        ratios_df = materialise(usage.fallback_ratios(screened_df), "usage-ratios")
        imputed_df = usage.impute_from_ratios(screened_df, ratios_df)
        run_concurrently(
            self.run.spark,
            lambda: _add_table_and_csv(
                out, "usage_estimates", usage.monthly_rates(imputed_df)
            ),
            lambda: out.add_csv("usage_ratios", ratios_df),
            lambda: out.add_csv(
                "completed_usage", imputed_df, n_rows=screened_df.count()
            ),
        )

    def write_flow(self, out: Snapshot) -> None:
        estimation = FlowEstimation(self.run.tables, self.run.settings)
        vectors_df = out.add_table(
            "flow_vectors", estimation.vectors(), maxRecordsPerFile=_VECTORS_PER_FILE
        )
        daily_df = daily_flows(vectors_df, self.run.settings.period)
        n_rows = vectors_df.count() * self.run.settings.period.n_days
        run_concurrently(
            self.run.spark,
            lambda: out.add_csv(
                "flow_estimates", daily_df, rounded=["flow"], n_rows=n_rows
            ),
            lambda: out.add_table("flow_estimates", daily_df),
            lambda: out.add_csv("flow_models", models_to_report(estimation.models())),
            lambda: out.add_csv("flow_site_status", estimation.site_status()),
        )

    def write_natural(self, out: Snapshot) -> None:
        site_takes_df = site_take_curves(
            self.usage.rows(), self._upstream_waps, self.run.settings
        )
        curves_df = materialise(site_takes_df, "site-curves")
        vectors_df = repartition_by_keys(
            self.flow.snapshot.table("flow_vectors"), "flow_site"
        )
        natural_flow_df = naturalise(
            daily_flows(vectors_df, self.run.settings.period).drop("estimated"),
            curves_df,
        )
        run_concurrently(
            self.run.spark,
            lambda: _add_table_and_csv(
                out, "natural_flow", natural_flow_df, rounded=MEASURES
            ),
            lambda: out.add_csv(
                "site_usage_rate",
                site_daily_rates(curves_df),
                n_rows=count_days(curves_df),
            ),
        )

    def write_sheets(self, out: Snapshot) -> None:
        sites_df = self.flow.snapshot.table("flow_vectors").select("flow_site")
        n_rows = sites_df.count() * self.run.settings.period.n_days

        def write(stage: StageResult) -> None:
            wide_df = to_wide(stage.rows(), "flow_site", SHEETS[stage.name], sites_df)
            out.add(stage.name, partial(sink_sheets, wide_df, n_rows=n_rows))

        run_concurrently(
            self.run.spark, partial(write, self.flow), partial(write, self.natural)
        )


def run_upstream_takes(run: RunContext) -> StageResult:
    """Delineate the catchments and list the consented takes in them."""
    return NaturalisationJob(run, TAKES_TABLES).takes


def summarise_takes(run: RunContext) -> DataFrame:
    """Run the first stage and return each catchment's size, abstraction point and take counts, and ``reused`` flag."""
    job = NaturalisationJob(run, TAKES_TABLES)
    sites_df = read_delineation(job.catchments.snapshot).sizes()
    for count_col, df in (
        ("n_waps", job.takes.snapshot.layer("upstream_waps").features),
        ("n_takes", job.takes.rows()),
    ):
        counts_df = df.groupBy("flow_site").agg(F.count("*").alias(count_col))
        sites_df = sites_df.join(counts_df, "flow_site", "left").fillna({count_col: 0})
    summary_df = sites_df.withColumns(
        {"run_date": F.lit(run.run_date), "reused": F.lit(job.catchments.reused)}
    )
    return summary_df.select("run_date", "flow_site", "reused", *sites_df.columns[1:])


def run_usage_estimates(run: RunContext) -> StageResult:
    """Estimate the monthly take rates in the zone groups that overlap the catchments."""
    return NaturalisationJob(run, _get_usage_table_names(run)).usage


def run_flow_estimates(run: RunContext) -> StageResult:
    """Estimate daily flow at the requested sites. This stage does not depend on any other stage."""
    return NaturalisationJob(run, FLOW_TABLES).flow


def run_natural_flow(run: RunContext) -> StageResult:
    """Run all four stages and return the natural flow result. Also publish the sheets if ``run.sheets`` is set."""
    job = NaturalisationJob(run)
    stages = [job.natural, job.sheets] if run.sheets else [job.natural]
    return stages[0]


def describe_sheets(sheets_stage: StageResult) -> DataFrame:
    """Return the count, date range, min, mean and max of the non-null values in each column of the saved sheets."""

    def compute_column_stats(sheet: str) -> DataFrame:
        wide_df = scan_sheets(
            sheets_stage.snapshot.folder.spark, sheets_stage.snapshot.path(sheet)
        )
        daily_df = to_long(wide_df, "flow_site", SHEETS[sheet])
        values_df = daily_df.unpivot(
            ["flow_site", "obs_date"], list(SHEETS[sheet]), "measure", "value"
        ).dropna(subset="value")
        return values_df.groupBy(
            F.lit(sheet).alias("sheet"), "flow_site", "measure"
        ).agg(
            F.count("*").cast("int").alias("n_days"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.min("value").alias("min_value"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )

    flow_stats_df, natural_stats_df = map(compute_column_stats, SHEETS)
    return flow_stats_df.union(natural_stats_df)


def export_sheets(
    run: RunContext, natural_flow_df: DataFrame, sites_df: DataFrame | None = None
) -> DataFrame:
    """Publish natural flow as wide-format sheets and return their contents in long format.

    Passing the distinct sites as ``sites_df`` avoids two passes over the daily rows.
    """
    n_rows = (
        natural_flow_df.count()
        if sites_df is None
        else sites_df.count() * run.settings.period.n_days
    )

    def write(out: Snapshot) -> None:
        out.add(
            "sheets",
            lambda path: sink_sheets(
                to_wide(natural_flow_df, "flow_site", MEASURES, sites_df), path, n_rows
            ),
        )

    snapshot = run.store("natural_flow_sheets").write(run.run_date, write)
    return to_long(
        scan_sheets(run.spark, snapshot.path("sheets")), "flow_site", MEASURES
    )


def compare_with_earlier_run(run: RunContext, earlier_date: date) -> DataFrame:
    """Save the current natural flow and the natural flow as of ``earlier_date``, then compare the two snapshots.

    The earlier run uses only the daily values loaded by that date, and repeats gap filling and model selection
    on them. Both runs add the same takes.
    """
    if earlier_date >= run.run_date:
        raise ValueError(
            f"the earlier run ({earlier_date}) must precede the run date ({run.run_date})"
        )
    store = run.store("natural_flow_history")
    curves_df, earlier_flow_df, current_flow_df = run_concurrently(
        run.spark,
        lambda: Naturalisation(run.tables, run.settings).site_curves,
        FlowEstimation(run.tables.as_of(earlier_date), run.settings).daily,
        FlowEstimation(run.tables, run.settings).daily,
    )
    run_concurrently(
        run.spark,
        lambda: store.save(
            naturalise(earlier_flow_df.drop("estimated"), curves_df), earlier_date
        ),
        lambda: store.save(
            naturalise(current_flow_df.drop("estimated"), curves_df), run.run_date
        ),
    )
    return compare_runs(store.read(earlier_date), store.read(run.run_date))
