"""Corpus-wide word counts, and unigram scoring of texts with add-one (Laplace) smoothing.

A text's tokens are its words, with A-Z lower-cased, followed by an end token, which is counted as the empty string.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    lower_case_words,
    segment_sums,
    iter_text_slices,
)
from riverflow.llm.columns import AliasedFrame
from riverflow.llm.word_steps import WORDS_SLICE_BYTES, WordStep
from riverflow.operators.relational import salted_join
from riverflow.runtime import materialise

N_COMMON_WORDS = 300_000
MAX_COMMON_WORD_BYTES = 48
# Logarithms are summed in fixed point, as integer multiples of this, so the sum is independent of term order.
_LOG_UNIT = 2.0**-32


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of ``word`` and ``count``, with the total numbers of texts, tokens and distinct tokens."""

    table: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def count_words(docs: DataFrame, *, text_column: str = "text") -> WordCounts:
    """Count the tokens in all rows, including duplicate rows. A null or empty text has only the end token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], WORDS_SLICE_BYTES):
                words = lower_case_words(text_slice)
                counts = np.bincount(words.codes, minlength=len(words.distinct))
                yield pa.record_batch({"word": words.distinct, "count": counts})
            yield pa.record_batch(
                {"word": pa.array([""], batch["text"].type), "count": [batch.num_rows]}
            )

    partial_counts = docs.select(
        F.col(text_column).cast("string").alias("text")
    ).mapInArrow(count_partition, "word string, count long")
    totals = F.array(
        F.sum(F.when(F.col("word") == "", F.col("count"))), F.sum("count"), F.count("*")
    )
    table = materialise(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    return WordCounts(table, *(total or 0 for total in table.agg(totals).first()[0]))


def make_lookup_step(counts: WordCounts, n_common: int = N_COMMON_WORDS) -> WordStep:
    """Build a map-side lookup step for the ``n_common`` most frequent words of at most ``MAX_COMMON_WORD_BYTES``.

    The remaining words are listed for :func:`score_words` to join, so scores do not depend on ``n_common``.
    """
    common = _select_most_frequent(
        counts.table.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES), n_common
    ).toArrow()
    common_words = common["word"].combine_chunks()
    common_log_counts = np.append(
        np.rint(np.log10(common["count"].to_numpy() + 1) / _LOG_UNIT), 0
    ).astype(np.int64)

    def look_up(words: TokenizedTexts) -> pa.Array:
        log_counts = common_log_counts[
            pc.fill_null(pc.index_in(words.distinct, common_words), -1).to_numpy()
        ].take(words.codes)
        missing = np.flatnonzero(log_counts == 0)
        rare_words = to_list_array(
            words.distinct.take(words.codes[missing]),
            np.searchsorted(missing, words.offsets),
        )
        columns = [
            np.diff(words.offsets),
            segment_sums(log_counts, words.offsets, np.int64),
            rare_words.value_lengths(),
            rare_words,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "log_sum", "n_others", "others"]
        )

    return WordStep(
        "struct<n_words: long, log_sum: long, n_others: int, others: array<string>>",
        lambda: look_up,
    )


def score_words(df: DataFrame, counts: WordCounts) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (tokens present in ``counts``) and ``base_score`` to rows with ``lookups``.

    The score is the sum over a text's tokens of ``log10((count + 1) / (n_tokens + n_distinct + 1))``, using the totals
    in ``counts``. A null or empty text has only the end token. Rows are scored independently of each other and of
    any other columns.
    """
    aliased = AliasedFrame(df)
    lookups = aliased["lookups"]
    numbered = aliased.rows.withColumn("row", aliased["text_number"])
    rare_words = salted_join(
        numbered.select("row", F.explode(lookups["others"]).alias("word")),
        counts.table,
        ["word"],
    )
    log_count = F.rint(F.log10(F.col("count") + 1) / _LOG_UNIT).cast("long")
    rare_totals = rare_words.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(log_count).alias("rare_sum")
    )
    n_tokens = lookups["n_words"] + 1
    log_numerator = (
        lookups["log_sum"] + F.zeroifnull("rare_sum")
    ) * _LOG_UNIT + math.log10(counts.n_texts + 1)
    return aliased.restore(
        numbered.join(rare_totals, "row", "left"),
        n_tokens=n_tokens,
        n_known=lookups["n_words"]
        - lookups["n_others"]
        + F.zeroifnull("n_rare")
        + min(counts.n_texts, 1),
        base_score=log_numerator
        - n_tokens * math.log10(counts.n_tokens + counts.n_distinct + 1),
    )


def _select_most_frequent(table: DataFrame, limit: int) -> DataFrame:
    """Select the words above the lowest count threshold that keeps at most ``limit``, without sorting the words."""
    histogram = (
        table.groupBy("count")
        .agg(F.count("*").alias("n_words"))
        .orderBy(F.desc("count"))
        .take(limit + 1)
    )
    running_totals = itertools.accumulate(n_words for _, n_words in histogram)
    threshold = next(
        (
            count
            for (count, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        0,
    )
    return table.filter(F.col("count") > threshold)
