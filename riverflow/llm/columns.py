"""Text column expressions and helpers for avoiding name collisions between input and operator columns."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["id_hash", "text_hash"]


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def row_key(doc_id: Column, text: Column) -> dict[str, Column]:
    """Build the ``ROW_KEY`` hash columns, which are never null and distinguish different texts with the same id."""
    return dict(zip(ROW_KEY, (F.xxhash64(doc_id), F.xxhash64(text))))


class AliasedFrame:
    """An input DataFrame with positional column aliases that avoid collisions with intermediate columns."""

    def __init__(self, df: DataFrame) -> None:
        self._names = {
            f"_carried{position}": name for position, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def __getitem__(self, name: str) -> Column:
        """Look up a column by its original ``name``, ignoring case."""
        for alias, original in self._names.items():
            if original.lower() == name.lower():
                return F.col(alias)
        raise ValueError(f"no column {name!r} among {', '.join(self._names.values())}")

    def restore(self, df: DataFrame, **results: Column) -> DataFrame:
        """Select the input columns under their original names and append ``results``, which win any name conflict."""
        result_names = {name.lower() for name in results}
        passthrough_cols = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in result_names
        }
        # Rename after the select so that result expressions cannot resolve against the restored names.
        return df.select(*passthrough_cols, *results.values()).toDF(
            *passthrough_cols.values(), *results
        )


def apply_preserving_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a ``transform`` that reads ``input_cols``, and return only the original columns of ``df``.

    All other columns are temporarily aliased so that the transform cannot overwrite them.
    """
    aliases = [
        name if name in input_cols else f"_aside{position}"
        for position, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*aliases)).select(aliases).toDF(*df.columns)
