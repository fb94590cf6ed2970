"""Access to a study's input tables, independent of the storage backend."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverflow.functions.dates import utc_midnight
from riverflow.runtime import run_concurrently
from riverflow.sources.folders import Folder
from riverflow.sources.schemas import SCHEMAS, SchemaError, find_schema_mismatches


def cast_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match ``schema``. Array columns stored as strings are parsed as JSON."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    columns = []
    for field in StructType.fromDDL(schema):
        if (
            field.dataType.typeName() == "array"
            and actual_types.get(field.name) == "string"
        ):
            columns.append(
                F.from_json(field.name, field.dataType, {"mode": "FAILFAST"}).alias(
                    field.name
                )
            )
        else:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def _source_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint of the DataFrame's logical plan, scoped to its Spark application."""
    return f"{df.sparkSession.sparkContext.applicationId}:{df.semanticHash()}"


class Tables:
    """A catalog of input tables, accessed by name: ``tables["sites"]``.

    Tables are read lazily, so column pruning and predicate pushdown apply at the source.

    Attributes:
        origin: Maps a table name to its source identifier. Saved results are reused only if these match.
    """

    def __init__(
        self,
        spark: SparkSession,
        scan: Callable[[str], DataFrame],
        stored_schema: Callable[[str], StructType] | None = None,
        origin: Callable[[str], str] | None = None,
    ) -> None:
        self.spark = spark
        self._scan = scan
        self._stored_schema = stored_schema or (lambda name: scan(name).schema)
        self.origin = origin or (lambda name: _source_fingerprint(scan(name)))

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> Tables:
        """Read tables from ``<folder>/<name>.parquet``, each a file or a folder of files."""
        return cls(
            spark,
            scan=lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            ),
            stored_schema=lambda name: spark.read.parquet(
                f"{folder}/{name}.parquet"
            ).schema,
            origin=lambda name: Folder(spark, f"{folder}/{name}.parquet").address(),
        )

    @classmethod
    def jdbc(
        cls,
        spark: SparkSession,
        url: str,
        options: Mapping[str, Mapping[str, str]] | None = None,
    ) -> Tables:
        """Read tables over JDBC, casting columns to their declared types.

        ``options`` maps table names to Spark JDBC options, such as ``dbtable`` for a view or a differently
        named table, and ``partitionColumn`` with its bounds to read a large table in parallel.
        """

        def get_options(name: str) -> dict[str, str]:
            return {"url": url, "dbtable": name, **(options or {}).get(name, {})}

        return cls(
            spark,
            scan=lambda name: cast_columns(
                spark.read.load(format="jdbc", **get_options(name)), SCHEMAS[name]
            ),
            # Hash the source identifier, because it is saved with the results and the URL may contain a password.
            origin=lambda name: hashlib.sha256(
                "{url} {dbtable}".format(**get_options(name)).encode()
            ).hexdigest()[:16],
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(
                f"unknown table {name!r}; the tables are {', '.join(SCHEMAS)}"
            )
        return self._scan(name)

    def replacing(self, origin: str | None = None, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames.

        Pass an ``origin``, such as their source path, to identify them across Spark applications.
        """
        return Tables(
            self.spark,
            scan=lambda name: (
                overrides[name] if name in overrides else self._scan(name)
            ),
            stored_schema=lambda name: (
                overrides[name].schema
                if name in overrides
                else self._stored_schema(name)
            ),
            origin=lambda name: (
                (origin or _source_fingerprint(overrides[name]))
                if name in overrides
                else self.origin(name)
            ),
        )

    def as_of(self, cutoff_date: date) -> Tables:
        """Return a copy with ``daily_values`` filtered to rows loaded before 00:00 UTC on ``cutoff_date``."""

        def read_table(name: str) -> DataFrame:
            df = self._scan(name)
            return (
                df.filter(F.col("loaded_at") < utc_midnight(cutoff_date))
                if name == "daily_values"
                else df
            )

        def get_origin(name: str) -> str:
            return (
                f"{self.origin(name)} as of {cutoff_date}"
                if name == "daily_values"
                else self.origin(name)
            )

        return Tables(self.spark, read_table, self._stored_schema, get_origin)

    def check(self, *names: str) -> None:
        """Validate the named tables' schemas, raising a :class:`SchemaError` that lists all mismatches."""
        schemas = run_concurrently(
            self.spark,
            *(functools.partial(self._stored_schema, name) for name in names),
        )
        errors = [
            error
            for name, schema in zip(names, schemas)
            for error in find_schema_mismatches(name, schema)
        ]
        if errors:
            raise SchemaError("; ".join(errors))
