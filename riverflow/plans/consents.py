"""Compute monthly allocation and usage per abstraction point and water use from consents, restrictions and meters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions import dates
from riverflow.functions.numeric import finite, coalesce_zero
from riverflow.operators.relational import sum_over_members, with_columns_no_inline
from riverflow.operators.timeseries import summarise_consecutive_runs
from riverflow.plans.datasets import daily_means, select_meter_readings
from riverflow.runtime import materialise, repartition_by_keys
from riverflow.settings import Settings
from riverflow.sources.tables import Tables

CONSENT_COLUMNS = (
    "consent_id",
    "wap",
    "consent_status",
    "water_use",
    "from_date",
    "to_date",
    "annual_volume",
)
RATE_COLUMNS = ("consented_rate", "allowed_rate")
LEDGER_KEY = ("wap", "water_use", "month_end")

_MAX_DAYS_IN_MONTH = 31


def select_consents(consents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return the distinct consent rows that have an accepted status and are active on any day of the period."""
    from_date = F.col("from_date")
    to_date = F.col("to_date")
    is_active = (from_date <= settings.period.end) & (
        to_date.isNull() | (to_date >= from_date) & (to_date >= settings.period.start)
    )
    accepted = consents.filter(
        F.col("consent_status").isin(*settings.consent_statuses) & is_active
    )
    return (
        accepted.withColumn("annual_volume", finite("annual_volume"))
        .select(*CONSENT_COLUMNS)
        .distinct()
    )


def _explode_consent_months(consents: DataFrame, settings: Settings) -> DataFrame:
    """Explode consent rows by month, with the ``first`` and ``last`` active day and the allowed volume ``per_day``."""
    period = settings.period.whole_months()
    active_ranges = (
        repartition_by_keys(
            select_consents(consents, settings).filter(F.col("annual_volume") > 0),
            *CONSENT_COLUMNS,
        )
        .withColumn("first", F.greatest("from_date", F.lit(period.start)))
        .withColumn("last", F.least("to_date", F.lit(period.end)))
    )
    consent_months = active_ranges.withColumn(
        "month",
        F.explode(F.sequence(dates.month_index("first"), dates.month_index("last"))),
    )
    return consent_months.withColumn("month_end", dates.month_end("month")).select(
        "consent_id",
        *LEDGER_KEY,
        F.greatest("first", dates.month_start("month")).alias("first"),
        F.least("last", "month_end").alias("last"),
        (F.col("annual_volume") / dates.days_in_water_year("month_end")).alias(
            "per_day"
        ),
    )


def allocation_series(
    consents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Prorate annual volumes evenly over the days of the water year and sum them by month."""
    allocation = F.sum(
        F.col("per_day") * dates.days_between_inclusive("first", "last")
    ).alias("allocation")
    grouped = _explode_consent_months(consents, settings).groupBy(*LEDGER_KEY)
    return grouped.agg(allocation, F.count_distinct("consent_id").alias("n_consents"))


def select_restricted_days(restrictions: DataFrame) -> DataFrame:
    """Return the days on which each consent was restricted, with the minimum valid allowed ``fraction``."""
    fraction = F.col("allowed_fraction")
    valid_restrictions = restrictions.filter((fraction >= 0) & (fraction < 1))
    return valid_restrictions.groupBy("consent_id", "restr_date").agg(
        F.min(fraction).alias("fraction")
    )


def _join_monthly_restrictions(
    consents: DataFrame, restrictions: DataFrame, settings: Settings
) -> DataFrame:
    """Return monthly consent rows with ``cuts``: an array of the restrictions on active days (at most 31), or null."""
    monthly_restrictions = (
        select_restricted_days(
            restrictions.filter(settings.period.whole_months().contains("restr_date"))
        )
        .groupBy("consent_id", F.last_day("restr_date").alias("month_end"))
        .agg(F.collect_list(F.struct("restr_date", "fraction")).alias("cuts"))
    )
    active_restrictions = F.filter(
        "cuts",
        lambda restriction: restriction["restr_date"].between(
            F.col("first"), F.col("last")
        ),
    )
    consent_months = _explode_consent_months(consents, settings).join(
        monthly_restrictions, ["consent_id", "month_end"], "left"
    )
    return consent_months.withColumn("cuts", active_restrictions)


def restrict_allocation(
    consents: DataFrame, restrictions: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Compute monthly ``allocation`` and restricted allocation (``restr_allo``) without exploding to daily rows."""
    n_days = dates.days_between_inclusive("first", "last")
    unrestricted_days = (n_days - F.size("cuts")).cast("double")
    allowed_days = F.aggregate(
        "cuts",
        unrestricted_days,
        lambda acc, restriction: acc + restriction["fraction"],
    )
    volumes = _join_monthly_restrictions(consents, restrictions, settings).select(
        *LEDGER_KEY,
        (F.col("per_day") * n_days).alias("allocation"),
        (F.col("per_day") * F.coalesce(allowed_days, n_days)).alias("restr_allo"),
    )
    # The later join with monthly metered volumes reuses this partitioning, avoiding another shuffle.
    grouped = repartition_by_keys(volumes, "wap", "month_end").groupBy(*LEDGER_KEY)
    return grouped.agg(
        F.sum("allocation").alias("allocation"), F.sum("restr_allo").alias("restr_allo")
    )


def compute_permitted_rates(
    consents: DataFrame,
    restrictions: DataFrame,
    upstream_waps: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute daily ``consented_rate`` and post-restriction ``allowed_rate`` vectors per site with upstream consents.

    Volumes are summed in wide monthly rows, with one column per day, to avoid shuffling or sorting daily rows.
    """
    per_day = F.col("per_day")
    period = settings.period

    def pad_to_month(active_volumes: Column) -> Column:
        n_before = F.dayofmonth("first") - 1
        n_after = _MAX_DAYS_IN_MONTH - F.dayofmonth("last")
        return F.concat(
            F.array_repeat(F.lit(0.0), n_before),
            active_volumes,
            F.array_repeat(F.lit(0.0), n_after),
        )

    def get_allowed_volume(day: Column) -> Column:
        return per_day * F.coalesce(F.map_from_entries("cuts")[day], F.lit(1.0))

    def with_volumes(months: DataFrame) -> DataFrame:
        consented = F.array_repeat(
            per_day, dates.days_between_inclusive("first", "last")
        )
        restricted = F.when(
            F.array_size("cuts") > 0,
            F.transform(F.sequence("first", "last"), get_allowed_volume),
        )
        volumes = dict(
            zip(
                RATE_COLUMNS,
                map(pad_to_month, (consented, F.coalesce(restricted, consented))),
            )
        )
        return with_columns_no_inline(
            months, {"month": dates.month_index("first"), **volumes}
        )

    def build_rate_vector(name: str) -> Column:
        def get_rates_for_month(month: Column) -> Column:
            rates = F.coalesce(
                F.col("by_month")[month][name],
                F.array_repeat(F.lit(0.0), _MAX_DAYS_IN_MONTH),
            )
            return F.slice(rates, 1, dates.days_in_month(dates.month_start(month)))

        months = F.sequence(
            *(dates.month_index(F.lit(day)) for day in (period.start, period.end))
        )
        return F.slice(
            F.flatten(F.transform(months, get_rates_for_month)),
            period.start.day,
            period.n_days,
        )

    days = range(_MAX_DAYS_IN_MONTH)
    day_cols = {
        f"{name}_{day}": F.get(name, day) for name in RATE_COLUMNS for day in days
    }
    consent_months = _join_monthly_restrictions(
        consents, restrictions, settings
    ).select("wap", "first", "last", "per_day", "cuts")
    site_totals = sum_over_members(
        consent_months,
        upstream_waps,
        "wap",
        "flow_site",
        "month",
        day_cols,
        with_volumes,
    )
    rate_cols = (
        F.array(
            *(F.col(f"{name}_{day}") / dates.SECONDS_PER_DAY for day in days)
        ).alias(name)
        for name in RATE_COLUMNS
    )
    site_rates = site_totals.groupBy("flow_site").agg(
        F.collect_list(F.struct("month", F.struct(*rate_cols))).alias("entries")
    )
    rates_by_month = with_columns_no_inline(
        site_rates, {"by_month": F.map_from_entries("entries")}
    )
    return rates_by_month.select(
        "flow_site", *(build_rate_vector(name).alias(name) for name in RATE_COLUMNS)
    )


def aggregate_monthly_volumes(daily_volumes: DataFrame) -> DataFrame:
    """Return the day count (``n_days``) and total ``volume`` (``metered_volume``) per abstraction point and month."""
    grouped = daily_volumes.groupBy("wap", F.last_day("obs_date").alias("month_end"))
    return grouped.agg(
        F.count("*").cast("int").alias("n_days"),
        F.sum("volume").alias("metered_volume"),
    )


def apportion_metered_volume(allocation: DataFrame, readings: DataFrame) -> DataFrame:
    """Split each abstraction point's monthly metered volume among its water uses, in proportion to allocation.

    A month without readings has a null ``used_volume``, not 0.
    """
    share = F.try_divide(
        "allocation", F.sum("allocation").over(Window.partitionBy("wap", "month_end"))
    )
    metered = aggregate_monthly_volumes(daily_means(readings, ["wap"], "volume"))
    return allocation.join(metered, ["wap", "month_end"], "left").select(
        *LEDGER_KEY,
        "restr_allo",
        (F.col("metered_volume") * share).alias("used_volume"),
        coalesce_zero("n_days").alias("n_days"),
    )


def build_metered_ledger(tables: Tables, settings: Settings = Settings()) -> DataFrame:
    """Build a monthly ledger of restricted allocation and metered usage from the source tables."""
    in_period = tables["daily_values"].filter(
        settings.period.whole_months().contains("obs_date")
    )
    allocation = restrict_allocation(
        tables["consents"], tables["restrictions"], settings
    )
    return apportion_metered_volume(
        allocation, select_meter_readings(in_period, tables["dataset_types"])
    )


def get_usage_ledger(tables: Tables, settings: Settings = Settings()) -> DataFrame:
    """Return the monthly allocation and usage that estimates are based on, from the configured source."""
    if settings.usage_from_meters:
        return materialise(
            build_metered_ledger(tables, settings).dropna(subset="water_use"),
            "metered-ledger",
        )
    return tables["usage_monthly"]


def find_restriction_spells(restrictions: DataFrame) -> DataFrame:
    """Find runs of consecutive restricted days per consent, with the fully restricted day count and mean fraction."""
    days_stopped = F.count_if(F.col("fraction") == 0).cast("int").alias("days_stopped")
    restricted_days = select_restricted_days(restrictions)
    return summarise_consecutive_runs(
        restricted_days,
        ["consent_id"],
        "restr_date",
        days_stopped,
        F.avg("fraction").alias("mean_fraction"),
    )
