"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
# Names that collide with the operators' internal columns or need special quoting.
CONFLICTING_COLUMN_NAMES = (
    "_carried0",
    "_place",
    "_range",
    "_salt",
    "a.b",
    "block",
    "count",
    "doc",
    "draw",
    "dropped",
    "encoded",
    "id_hash",
    "lines",
    "node",
    "number",
    "odd `name`",
    "position",
    "rank",
    "row",
    "stratum",
    "text_hash",
    "tilt",
    "weight",
)

_SYLLABLES = "an be cor di en fa gu ho in ké lo mu ne or pa ri st th".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace into lowercased words."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` random synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    full_rows = [
        (doc_id, text, None, (*source, "web")[0], text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, full_rows)


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows covering nulls, empty and very long texts, and duplicate IDs and rows."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "web"),
        (4, generate_text(4, 40_000), "books"),
        (5, generate_text(5, 30), None),
        (5, generate_text(5, 30), None),
        (6, generate_text(6, 30), "web"),
        (6, generate_text(7, 30), "web"),
        (None, generate_text(8, 30), ""),
        (None, None, None),
        (-(2**63), "Ünï\x00code 😀 ÀB", "books"),
        (2**63 - 1, "x" * 20_000, "books"),
    ]


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add the conflicting columns and any `extra_names`, each holding its own name as a literal."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


def collect_and_check_extra_columns(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that column names are unique and the conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows
