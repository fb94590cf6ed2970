"""Tests for dated snapshots and the upsert table, including interrupted writes."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from riverflow.sources.folders import CommitLog, Folder
from riverflow.sources.snapshots import SnapshotStore
from tests.support import make_df, collect_sorted_rows

EARLY, LATE = date(2018, 7, 1), date(2019, 7, 1)


def tallies(spark, *rows):
    return make_df(spark, "site string, day int, n long", rows)


def sum_by_site_and_day(df):
    return df.groupBy("site", "day").agg(F.sum("n").alias("n"))


def inject_failure(df):
    return df.withColumn(
        "n",
        F.when(F.col("day") > 0, F.raise_error("made-up failure")).otherwise(
            F.col("n")
        ),
    )


def test_read_defaults_to_latest_run_date_and_rerun_overwrites_only_its_snapshot(
    spark, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path))
    for run_date, n_rows in ((LATE, 1), (EARLY, 3), (EARLY, 2)):
        store.save(spark.range(n_rows), run_date)
    assert collect_sorted_rows(store.read()) == [(LATE, 0)]
    assert collect_sorted_rows(store.read(EARLY)) == [(EARLY, 0), (EARLY, 1)]


def test_uncommitted_snapshot_is_not_visible(spark, tmp_path):
    def write_then_fail(writer):
        writer.add_table("rows", spark.range(9))
        raise InterruptedError

    store = SnapshotStore(spark, str(tmp_path))
    store.save(spark.range(1), EARLY)
    for run_date in (EARLY, LATE):
        with pytest.raises(InterruptedError):
            store.write(run_date, write_then_fail)
    assert collect_sorted_rows(store.read()) == [(EARLY, 0)]
    with pytest.raises(FileNotFoundError):
        store.read(LATE)


def test_conflicting_commit_is_rejected(spark, tmp_path):
    log = CommitLog(Folder(spark, str(tmp_path)))
    log.commit({"by": "first"}, after=None)
    with pytest.raises(FileExistsError):
        log.commit({"by": "second"}, after=None)
    assert log.latest() == {"by": "first", "version": 1}
