"""Tests that streaming results reflect late data and are independent of micro-batch boundaries and restarts."""

import math
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from riverflow.plans import climate
from riverflow.streaming.climate import StationEto
from riverflow.streaming.meters import MonthlyMeterVolumes, VolumeAlerts
from tests.support import (
    METER,
    assert_same_rows,
    make_tables,
    make_daily_value_rows,
    collect_sorted_rows,
)
from tests.valley import END, SECONDS_PER_MONTH, SETTINGS, START, make_valley_tables

SECOND, THIRD = date(2020, 1, 2), date(2020, 1, 3)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes one file per batch, restarts the job to process pending files, and returns the job."""

    def write_batches_and_run(job_class, *batches):
        for rows in batches:
            batch_df = make_tables(spark, **{job_class.source: rows})[job_class.source]
            batch_df.coalesce(1).write.parquet(f"{tmp_path}/inbox", "append")
        job = job_class(make_valley_tables(spark), f"{tmp_path}/live", SETTINGS)
        job.catch_up(f"{tmp_path}/inbox", files_per_batch=1)
        return job

    return write_batches_and_run


def test_batch_replay_after_failure_is_idempotent(deliver):
    class FailingMeterVolumes(MonthlyMeterVolumes):
        def derive(self, state_df):
            raise InterruptedError

    deliver(
        MonthlyMeterVolumes, make_daily_value_rows("w-low", METER, START, [10, -1, 5])
    )
    with pytest.raises(StreamingQueryException):
        deliver(FailingMeterVolumes, make_daily_value_rows("w-low", METER, START, [40]))
    volumes_df = deliver(
        MonthlyMeterVolumes, make_daily_value_rows("w-new", METER, END, [0])
    ).read()
    assert collect_sorted_rows(volumes_df) == [
        ("w-low", END, 2, 30, SECONDS_PER_MONTH),
        ("w-new", END, 1, 0, None),
    ]


def test_alerts_are_inserted_updated_and_deleted(deliver):
    def ingest_and_collect_alerts(*volumes):
        rows = make_daily_value_rows(
            "w-low", METER, START, volumes
        ) + make_daily_value_rows("w-top", METER, START, [1e9])
        return collect_sorted_rows(deliver(VolumeAlerts, rows).read())

    assert ingest_and_collect_alerts(None, 20, 11) == []
    assert ingest_and_collect_alerts(None, None, 13) == [("w-low", 2020, 31, 32, THIRD)]
    assert ingest_and_collect_alerts(12) == [("w-low", 2020, 31, 44, SECOND)]
    assert ingest_and_collect_alerts(0, 0) == []


def test_streaming_station_eto_matches_batch_after_revisions(spark, deliver):
    def make_temperature_row(statistic, month, day, value, lon=171.0):
        return (
            "s",
            f"mean_{statistic}_temp",
            datetime(2020, month, day),
            value,
            lon,
            -44.0,
            None,
            None,
        )

    min_temp_rows = [
        make_temperature_row("min", month, 9, 4 + month) for month in (1, 2, 4, 6)
    ]
    max_temp_rows = [
        make_temperature_row("max", month, 9, 20) for month in (1, 2, 4, 6)
    ]
    revised_rows = [
        make_temperature_row("max", 6, 1, -5),
        make_temperature_row("max", 1, 1, 25, lon=172.0),
        make_temperature_row("min", 2, 20, 0),
        min_temp_rows[0],
    ]
    assert deliver(StationEto, max_temp_rows, min_temp_rows).read().count() == 6
    job = deliver(StationEto, revised_rows)
    monthly_df = climate.first_monthly_readings(
        make_tables(
            spark, met_observations=min_temp_rows + max_temp_rows + revised_rows
        )["met_observations"]
    )
    assert job.read().count() == 4
    assert_same_rows(job.monthly_values(), monthly_df)
    assert_same_rows(job.read(), climate.estimate_eto(monthly_df))
