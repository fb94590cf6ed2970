"""Run several word-level steps in a single pass over a corpus, tokenizing each text only once."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.llm.arrays import TokenizedTexts, lower_case_words, iter_text_slices
from riverflow.llm.columns import AliasedFrame
from riverflow.runtime import materialise

# Large slices amortise work that is done once per distinct word in a slice.
WORDS_SLICE_BYTES = 8 << 20


class WordStep(NamedTuple):
    """A step that outputs a ``data_type`` column.

    ``start`` is called inside a task and returns the function that computes the column from tokenized texts.
    """

    data_type: str
    start: Callable[[], Callable[[TokenizedTexts], pa.Array]]


def apply_word_steps(
    docs: DataFrame, *, text_column: str = "text", **steps: WordStep
) -> DataFrame:
    """Replace the text column with one column per step, add a unique ``text_number`` and materialise the result.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A null text has no words.
    """

    @F.arrow_udf(", ".join(f"{name} {step.data_type}" for name, step in steps.items()))
    def apply_steps_udf(texts: pa.Array) -> pa.Array:
        step_fns = [step.start() for step in steps.values()]
        slices = map(lower_case_words, iter_text_slices(texts, WORDS_SLICE_BYTES))
        columns = ([step_fn(words) for step_fn in step_fns] for words in slices)
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(values, list(steps)) for values in columns]
        )

    aliased = AliasedFrame(docs)
    results_df = aliased.rows.withColumn(
        "results", apply_steps_udf(aliased[text_column].cast("string"))
    )
    new_columns = {name: F.col("results")[name] for name in steps} | {
        "text_number": F.monotonically_increasing_id()
    }
    return materialise(
        aliased.restore(results_df, **new_columns).drop(text_column), "words"
    )
