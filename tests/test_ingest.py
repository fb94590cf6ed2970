"""Tests for ingesting large deliveries and validating against a sites table too large to broadcast."""

from collections import Counter
from datetime import date

import pytest

from riverflow.jobs.archive import ingest_delivery
from riverflow.jobs.run import RunContext
from riverflow.sources.snapshots import Snapshot
from tests.support import make_tables, collect_sorted_rows, session_setting

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
N_SITES = 5_000


def make_csv_line(site: str | int, dataset: int = 1, reading: str | int = 1) -> str:
    return f"{site},{dataset},2020-01-01,{reading},2020-01-02T00:00:00Z"


@pytest.fixture
def ingest(spark, tmp_path, monkeypatch):
    """Provide a function that ingests CSV lines and returns the DataFrame passed to the writer and the stored table."""
    sites = [(str(i), None, None, None, None, None) for i in range(N_SITES)]
    run = RunContext(
        make_tables(spark, sites=sites), f"{tmp_path}/results", date(2020, 7, 1)
    )
    captured_dfs = []
    original_add_table = Snapshot.add_table

    def spy_add_table(snapshot, name, df, **options):
        captured_dfs.append(df)
        return original_add_table(snapshot, name, df, **options)

    def ingest_lines(lines):
        (tmp_path / "delivery.csv").write_text(
            "\n".join(["site_id,dataset_id,obs_date,reading,loaded_at", *lines])
        )
        ingest_delivery(run, f"{tmp_path}/delivery.csv", "january")
        return captured_dfs[-1], run.store("deliveries/january").read(name="lines")

    monkeypatch.setattr(Snapshot, "add_table", spy_add_table)
    return ingest_lines


def test_lines_are_not_shuffled_when_sites_exceed_broadcast_threshold(
    spark, ingest, capsys
):
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "8k"):
        validated_df, stored_df = ingest(
            [make_csv_line(site) for site in range(N_SITES + 3)] * 2
        )
        validated_df.explain()
    plan = capsys.readouterr().out
    assert "FileScan csv" in plan and "Exchange hashpartitioning" not in plan
    assert collect_sorted_rows(stored_df.groupBy("outcome").count()) == [
        ("accepted", 2 * N_SITES),
        ("unknown_site", 6),
    ]


def test_partitioned_write_avoids_sort_and_preserves_caller_session_config(
    spark, ingest, tmp_path
):
    with session_setting(spark, "spark.sql.session.timeZone", "Pacific/Auckland"):
        original_conf = spark.conf.getAll
        validated_df, stored_df = ingest(
            ["7,1,2020-01-01,1,2020-01-02T09:00:00", make_csv_line(N_SITES)]
        )
        assert spark.conf.getAll == original_conf
        assert collect_sorted_rows(
            stored_df.selectExpr("status", "hour(loaded_at) AS hour")
        ) == [("accepted", 9), ("quarantined", 13)]
    writer_session = validated_df.sparkSession
    validated_df.createOrReplaceTempView("judged_lines")
    validated_df.write.partitionBy("status").saveAsTable(
        "lines_by_status", path=f"{tmp_path}/by_status"
    )
    (plan,) = writer_session.sql(
        "EXPLAIN INSERT INTO lines_by_status SELECT * FROM judged_lines"
    ).first()
    writer_session.sql("DROP TABLE lines_by_status")
    assert "WriteFiles" in plan and "Sort [status" not in plan
    assert (
        int(writer_session.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        > stored_df.select("status").distinct().count()
    )


@pytest.mark.parametrize(
    "limit, n_strangers", [("10m", 0), ("8k", 0), ("8k", N_SITES), ("-1", 0)]
)
def test_validation_outcomes_are_independent_of_broadcast_threshold(
    spark, ingest, limit, n_strangers
):
    # The edge-case IDs and malformed values in these lines are synthetic.
    unknown_sites = {
        "07": "07",
        " 7": " 7",
        "7 ": "7 ",
        '"7,8"': "7,8",
        '""': "",
        "": None,
    }
    unknown_sites |= {f"stranger-{i}": f"stranger-{i}" for i in range(n_strangers)}
    cases = [
        (make_csv_line(field), site, "unknown_site")
        for field, site in unknown_sites.items()
    ] + [
        (make_csv_line(7), "7", "accepted"),
        (make_csv_line('"8"'), "8", "accepted"),
        (make_csv_line(7, reading=""), "7", "no_reading"),
        (make_csv_line("07", reading=""), "07", "unknown_site"),
        (make_csv_line("07", dataset=99), "07", "unknown_dataset"),
        (make_csv_line("07", reading="fault"), "07", "malformed"),
        ("9,1", "9", "malformed"),
    ]
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, limit):
        _, stored_df = ingest([line for line, _, _ in 2 * cases])
    assert Counter(collect_sorted_rows(stored_df, "site_id", "outcome")) == Counter(
        case[1:] for case in 2 * cases
    )
