"""Select recorder, gauging and meter readings from the archive of daily values."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverflow.functions.numeric import finite, is_finite
from riverflow.operators.relational import filter_by_keys
from riverflow.settings import Period


@dataclass(frozen=True)
class DatasetCodes:
    """Codes to filter datasets by; ``None`` matches any value. The defaults select quality-checked river data."""

    measurement_code: int
    collection_code: int | None = None
    feature_code: int = 1
    data_code: int = 1

    def match(self) -> Column:
        """Return a predicate matching the ``dataset_types`` rows with these codes."""
        codes = {name: code for name, code in asdict(self).items() if code is not None}
        return F.array(*codes) == F.lit(list(codes.values()))


# Measurement codes: 2 = flow, 4 = daily abstraction volume. Collection codes: 1 = recorder, 2 = manual.
RECORDED_FLOW = DatasetCodes(measurement_code=2, collection_code=1)
GAUGED_FLOW = DatasetCodes(measurement_code=2, collection_code=2)
METERED_VOLUME = DatasetCodes(measurement_code=4)
FLOW_KINDS = {"recorder": RECORDED_FLOW, "manual": GAUGED_FLOW}


def classify_datasets(
    dataset_types: DataFrame, kinds: Mapping[str, DatasetCodes]
) -> DataFrame:
    """Return the ``dataset_id`` and ``kind`` of each dataset that matches an entry in ``kinds``."""
    kind = F.coalesce(*(F.when(codes.match(), name) for name, codes in kinds.items()))
    return dataset_types.select("dataset_id", kind.alias("kind")).dropna(subset="kind")


def filter_by_dataset_codes(
    df: DataFrame, dataset_types: DataFrame, codes: DatasetCodes
) -> DataFrame:
    """Keep the rows whose ``dataset_id`` refers to a dataset with the given codes."""
    return filter_by_keys(df, dataset_types.filter(codes.match()).select("dataset_id"))


def select_meter_readings(
    daily_values: DataFrame, dataset_types: DataFrame
) -> DataFrame:
    """Return the finite, non-negative meter readings as ``wap``, ``obs_date`` and ``reading``."""
    valid_readings = daily_values.filter(is_finite("reading") & (F.col("reading") >= 0))
    return filter_by_dataset_codes(
        valid_readings, dataset_types, METERED_VOLUME
    ).select(F.col("site_id").alias("wap"), "obs_date", "reading")


def daily_means(readings: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Average the finite readings per key and ``obs_date``.

    Partial aggregation runs before the shuffle, which limits skew from sites with many readings per day.
    """
    return (
        readings.filter(is_finite("reading"))
        .groupBy(*keys, "obs_date")
        .agg(F.avg("reading").alias(output_col))
    )


def scan_series(
    daily_values: DataFrame,
    dataset_types: DataFrame,
    sites: DataFrame,
    period: Period,
    kinds: Mapping[str, DatasetCodes] = FLOW_KINDS,
) -> DataFrame:
    """Return the period's raw readings for ``sites`` (a single-column DataFrame), labelled by ``kind``."""
    datasets = classify_datasets(dataset_types, kinds)
    readings = filter_by_keys(
        daily_values.filter(period.contains("obs_date")), datasets.select("dataset_id")
    )
    return (
        filter_by_keys(readings, sites.toDF("site_id").distinct())
        .join(datasets, "dataset_id")
        .select(
            "site_id",
            "dataset_id",
            "kind",
            "obs_date",
            finite("reading").alias("reading"),
        )
    )
