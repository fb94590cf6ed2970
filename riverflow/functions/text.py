"""Expressions for label mapping and delimited strings."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverflow.functions import ColumnOrName, as_column

TERM_SEPARATOR = ", "

# Percent-encodings for characters that would terminate a list item, CSV field or line.
_ESCAPES = (("%", "%25"), (",", "%2C"), ('"', "%22"), ("\r", "%0D"), ("\n", "%0A"))


def lookup(label: ColumnOrName, mapping: Mapping[str, Any]) -> Column:
    """Look up the label in ``mapping`` by exact match, returning null for unmapped labels."""
    label = as_column(label)
    return F.coalesce(*(F.when(label == key, value) for key, value in mapping.items()))


def recode(label: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace the label with its value in ``mapping``, leaving unmapped labels unchanged."""
    return F.coalesce(lookup(label, mapping), label)


def escape(text: ColumnOrName) -> Column:
    """Percent-encode characters that are unsafe in a delimited list or header. Typical ids are unchanged."""
    for character, code in _ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def unescape(text: ColumnOrName) -> Column:
    """Decode text encoded by :func:`escape`."""
    for character, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(character))
    return text


def join_terms(terms: ColumnOrName) -> Column:
    """Serialise an array as a comma-separated string. Numbers keep their full precision."""
    return F.array_join(
        F.transform(terms, lambda term: escape(term.cast("string"))), TERM_SEPARATOR
    )


def split_terms(text: ColumnOrName, element_type: str = "string") -> Column:
    """Parse a string written by :func:`join_terms` into an array of ``element_type``."""
    return F.transform(
        F.split(text, TERM_SEPARATOR), lambda term: unescape(term).cast(element_type)
    )
