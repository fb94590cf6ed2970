"""Data quality checks for input errors that would silently drop or distort rows in a run."""

import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverflow.functions.geometry import is_non_empty_geometry, has_finite_coordinates
from riverflow.functions.numeric import is_finite
from riverflow.operators.relational import flag_known_keys
from riverflow.sources.tables import Tables


class TableChecks(NamedTuple):
    """A table's rows, joined with any lookups, and its failure conditions keyed by check name."""

    rows: DataFrame
    faults: dict[str, Column]


def build_input_checks(tables: Tables) -> dict[str, TableChecks]:
    """Build all data quality checks, keyed by table name."""
    site_ids = tables["sites"].select("site_id")
    is_known = F.col("known")
    mapped_reaches = (
        tables["unit_catchments"]
        .filter(is_non_empty_geometry("rings"))
        .select("reach_id")
        .distinct()
    )
    flagged_reaches = flag_known_keys(
        tables["reaches"],
        "downstream_id",
        tables["reaches"].select("reach_id"),
        "known",
    )
    return {
        "site_list": TableChecks(
            flag_known_keys(tables["site_list"], "site", site_ids, "known"),
            {"list_unknown": ~is_known},
        ),
        "sites": TableChecks(
            tables["sites"],
            {
                "site_position": ~has_finite_coordinates(),
                "site_zone": F.isnull("zone_group") | F.isnull("zone_name"),
            },
        ),
        "daily_values": TableChecks(
            flag_known_keys(
                tables["daily_values"],
                "dataset_id",
                tables["dataset_types"].select("dataset_id"),
                "known",
            ),
            {"value_missing": ~is_finite("reading"), "value_dataset": ~is_known},
        ),
        "usage_monthly": TableChecks(
            flag_known_keys(tables["usage_monthly"], "wap", site_ids, "known"),
            {"usage_wap": ~is_known},
        ),
        "consents": TableChecks(
            flag_known_keys(tables["consents"], "wap", site_ids, "known"),
            {
                "consent_wap": ~is_known,
                "consent_dates": F.isnull("from_date")
                | (F.col("from_date") > F.col("to_date")),
            },
        ),
        "restrictions": TableChecks(
            tables["restrictions"],
            {
                "restriction_range": F.isnull("allowed_fraction")
                | ~F.col("allowed_fraction").between(0, 1)
            },
        ),
        "reaches": TableChecks(
            flag_known_keys(flagged_reaches, "reach_id", mapped_reaches, "mapped"),
            {
                "reach_link": F.isnotnull("downstream_id") & ~is_known,
                "reach_polygon": ~F.col("mapped"),
            },
        ),
    }


def find_failing_rows(tables: Tables, checks: dict[str, TableChecks]) -> DataFrame:
    """Return one row per failure: ``table_name``, ``check_name`` and the ``row`` as JSON. Scans each table once."""

    def find_table_failures(table_name: str, table_checks: TableChecks) -> DataFrame:
        failed_checks = F.array_compact(
            F.array(
                *(
                    F.when(condition, name)
                    for name, condition in table_checks.faults.items()
                )
            )
        )
        return table_checks.rows.filter(
            functools.reduce(lambda a, b: a | b, table_checks.faults.values())
        ).select(
            F.lit(table_name).alias("table_name"),
            F.explode(failed_checks).alias("check_name"),
            F.to_json(
                F.struct(*tables[table_name].columns), {"ignoreNullFields": "false"}
            ).alias("row"),
        )

    return functools.reduce(
        DataFrame.unionByName,
        (
            find_table_failures(name, table_checks)
            for name, table_checks in checks.items()
        ),
    )


def count_failures(
    tables: Tables, checks: dict[str, TableChecks], failures: DataFrame
) -> DataFrame:
    """Return the table's row count (``n_rows``) and the failure count (``n_failed``) for each check."""
    row_counts = (
        tables[name]
        .agg(F.count("*").alias("n_rows"))
        .withColumn("check_name", F.explode(F.lit(list(table_checks.faults))))
        for name, table_checks in checks.items()
    )
    failure_counts = failures.groupBy("check_name").agg(F.count("*").alias("n_failed"))
    return (
        functools.reduce(DataFrame.unionByName, row_counts)
        .join(failure_counts, "check_name", "left")
        .fillna({"n_failed": 0})
    )
