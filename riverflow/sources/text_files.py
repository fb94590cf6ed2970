"""CSV (with a header) and JSON Lines readers and writers. Schemas are never inferred, so IDs remain strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from riverflow.functions.numeric import round_output
from riverflow.functions.text import join_terms
from riverflow.sources.schemas import SCHEMAS

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default formats truncate timestamps to milliseconds.
_FULL_PRECISION_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Exports that exceed the spreadsheet row limit are gzipped.
MAX_PLAIN_ROWS = 1_048_575
# Level 4 compresses this data nearly as well as the default, in a third of the time. Gzip files are not splittable,
# so limit the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": 200_000,
}


def get_compression_options(n_rows: int) -> dict[str, str | int]:
    """Return the Spark writer compression options for an export of approximately ``n_rows`` rows."""
    return dict(_GZIP_OPTIONS) if n_rows > MAX_PLAIN_ROWS else {}


def write_csv(
    df: DataFrame,
    path: str,
    rounded: Sequence[str] = (),
    compression: str = "none",
    n_rows: int = 0,
) -> None:
    """Write CSV files with headers to a new folder, rounding the ``rounded`` columns to three decimal places.

    Each array is written as one comma-separated field. The files are gzipped if ``n_rows``, which may be an estimate,
    exceeds :data:`MAX_PLAIN_ROWS`.
    """
    joined_arrays = {
        name: join_terms(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    export_df = df.withColumns(
        joined_arrays | {name: round_output(name) for name in rounded}
    )
    compression_options = {"compression": compression} | get_compression_options(n_rows)
    export_df.write.options(
        **_CSV_DIALECT, **_FULL_PRECISION_TIMES, **compression_options
    ).csv(path)


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    # Use a null sentinel that never occurs, so an empty field is read as null and a quoted "" as an empty string.
    return spark.read.options(
        **_CSV_DIALECT, multiLine=multiline, enforceSchema=False, nullValue="\0"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    keep_malformed_in: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with an explicit schema. The header must match the schema's column names and order.

    A malformed record fails the read, unless ``keep_malformed_in`` names a corrupt-record column to
    hold its raw text. Disabling ``multiline`` disallows line breaks inside values, which lets Spark split
    a large file across tasks.
    """
    reader = _csv_reader(spark, multiline)
    if keep_malformed_in is None:
        return reader.csv(path, schema, mode="FAILFAST")
    return reader.csv(
        path,
        f"{schema}, {keep_malformed_in} string",
        columnNameOfCorruptRecord=keep_malformed_in,
    )


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV columns as strings, taking their names from the header."""
    return _csv_reader(spark, multiline=True).csv(path, inferSchema=False)


def scan_site_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the requested flow sites from the ``site`` column of a CSV with a header. Other columns are ignored."""
    return read_csv_as_strings(spark, path).select("site")


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines files to a new folder."""
    df.write.options(**_FULL_PRECISION_TIMES).json(path)


def scan_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read climate observations that a sensor service has landed as JSON Lines."""
    return spark.read.json(path, SCHEMAS["met_observations"], mode="FAILFAST")
