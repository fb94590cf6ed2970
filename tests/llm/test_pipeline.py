"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riverflow.runtime import materialise
from tests.llm.corpus import (
    collect_and_check_extra_columns,
    make_documents_df,
    replace_words,
    edge_case_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import sample_folder

TOKEN_COLUMNS = ["doc_id", "n_tokens", "token_ids", "round_trip"]


def load_clean_texts(data_dir):
    """Return distinct sample texts labelled high quality, each truncated to exactly 150 words on one line."""
    labelled = pq.read_table(f"{data_dir}/documents.parquet").join(
        pq.read_table(f"{data_dir}/labels.parquet"), "doc_id"
    )
    word_lists = (
        row["text"].split()
        for row in labelled.sort_by("doc_id").to_pylist()
        if row["quality"] == 1
    )
    return list(
        dict.fromkeys(
            " ".join(words[:150]) for words in word_lists if len(words) >= 150
        )
    )


def test_each_stage_transforms_previous_stage_output(spark):
    data_dir = sample_folder("sf0.01")
    boilerplate, original, *other_texts = load_clean_texts(data_dir)[:42]
    rows = [
        *(
            (100 + n, text, ("a", "b", "c", None)[n % 4])
            for n, text in enumerate(other_texts)
        ),
        (200, f"{original}\n{boilerplate}", "a"),
        (201, f"{boilerplate}\n{replace_words(original, 70)}", "a"),
        (202, boilerplate, "a"),
        (203, original.upper().replace(" ", "!! "), "a"),
        *[(204, other_texts[0], "a")] * 2,
        *(row for row in edge_case_rows() if row[0] != 4),
    ]
    docs_df = input_df = with_clashing_columns(
        make_documents_df(spark, rows),
        "score",
        "n_dropped",
        "kept",
        "size",
        "copies",
        "copy",
    )
    results = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        results.append(collect_and_check_extra_columns(docs_df))
    filtered, line_deduped, doc_deduped, mixed = (
        Counter(row["doc_id"] for row in result) for result in results
    )

    assert 203 not in filtered and filtered.keys() >= {
        *range(100, 140),
        200,
        201,
        202,
        204,
    }
    assert line_deduped == filtered
    texts = {row["doc_id"]: (row["text"], row["n_chars"]) for row in results[1]}
    assert (texts[200], texts[202]) == (
        (original, len(original)),
        (boilerplate, len(boilerplate)),
    )
    assert (
        line_deduped.keys() - doc_deduped.keys() >= {201, 204}
        and doc_deduped[100] == doc_deduped[200] == doc_deduped[202] == 1
    )
    assert mixed.keys() <= doc_deduped.keys() and all(
        n <= 2 * doc_deduped[doc_id] for doc_id, n in mixed.items()
    )
    n_words_before, n_words_after = (
        sum(len(split_words(row["text"])) for row in result) for result in results[2:]
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.05)

    token_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert Counter(row.doc_id for row in token_rows) == mixed and all(
        row.round_trip for row in token_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        schema = pq.read_schema(f"{sample_folder('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokens_df.columns, tokens_df.count()) == (TOKEN_COLUMNS, 0)
