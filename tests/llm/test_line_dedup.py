"""Tests for line deduplication against an in-memory reference implementation."""

import hashlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from riverflow.llm import queries
from riverflow.llm.line_dedup import LineIndex, dedup_lines
from tests.llm.corpus import (
    collect_and_check_extra_columns,
    make_documents_df,
    lower,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, sample_folder, session_setting

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
BOILERPLATE_LINE = "All rights are reserved here"


def reference_line_dedup(rows):
    def normalise(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalise(line)].add((doc_id is not None, doc_id))
    canonical_doc_ids = {
        line: max(docs)[1]
        for line, docs in docs_by_line.items()
        if len(line) >= 20 and len(docs) >= 3
    }
    results = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalise(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_sample_corpus_matches_reference(spark):
    table = pq.read_table(f"{sample_folder('sf0.01')}/documents.parquet").to_pydict()
    expected = [
        (doc_id, n_lines, n_dropped, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text, n_lines, n_dropped in reference_line_dedup(
            list(zip(table["doc_id"], table["text"]))
        )
    ]
    assert collect_sorted_rows(
        queries.deduplicated_lines(spark, sample_folder("sf0.01"))
    ) == sorted(expected)


def test_handles_edge_case_rows_and_borderline_keys_without_broadcast_joins(spark):
    two_doc_line = "this line is in two documents"
    short_line = "😀" * 19
    min_length_line = "😀" * 20
    rows = [
        *edge_case_rows(),
        (None, f"{BOILERPLATE_LINE}\nno id"),
        (
            10,
            f"{BOILERPLATE_LINE}\n{two_doc_line}\n{two_doc_line}\n{short_line}\n{min_length_line}\nÉ differs from its small form",
        ),
        (
            11,
            f"\n \t{BOILERPLATE_LINE.upper()}\r\n{two_doc_line}\n {short_line} \n{min_length_line}\né differs from its small form\n",
        ),
        (11, f"{two_doc_line}\nanother text under the same id\n{BOILERPLATE_LINE}"),
        (
            12,
            f"{short_line}\n{min_length_line}\né differs from its small form\n\xa0{BOILERPLATE_LINE}",
        ),
        *[(13, BOILERPLATE_LINE)] * 3,
        (14, "\n".join([BOILERPLATE_LINE, "between"] * 20_000)),
        (15, f"{BOILERPLATE_LINE}\nthe keeper keeps both\n{BOILERPLATE_LINE}"),
    ]
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        docs_df = with_clashing_columns(make_documents_df(spark, rows), "N_Lines")
        actual = collect_and_check_extra_columns(dedup_lines(docs_df, n_batches=4))
    assert Counter(
        tuple(row[name] for name in RESULT_COLUMNS) for row in actual
    ) == Counter(reference_line_dedup(rows))


def test_dropping_alternate_lines_from_large_document_does_not_hang(spark):
    n = 150_000
    rows = [
        (1, "\n".join([BOILERPLATE_LINE, "between"] * n)),
        (2, BOILERPLATE_LINE),
        (3, BOILERPLATE_LINE),
    ]
    actual = collect_sorted_rows(
        dedup_lines(make_documents_df(spark, rows), n_batches=1), *RESULT_COLUMNS
    )
    assert actual == [
        (1, "\n".join(["between"] * n), 2 * n, n),
        (2, "", 1, 1),
        (3, BOILERPLATE_LINE, 1, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(dedup_lines(make_documents_df(spark, [])), *RESULT_COLUMNS)
        == []
    )


def test_index_persists_out_of_order_batches_and_compacts_by_level(spark, tmp_path):
    rows = [
        (
            n,
            "\n".join(
                [BOILERPLATE_LINE, generate_text(n % 11, 8), generate_text(100 + n, 8)]
            ),
        )
        for n in range(30)
    ]
    assert LineIndex(spark, str(tmp_path)).recurring().count() == 0
    runs_per_level = []
    for start in (12, 0, 24, 0, 6, 18):
        index = LineIndex(spark, str(tmp_path), n_buckets=2)
        index.add(make_documents_df(spark, rows[start : start + 6]), f"from-{start}")
        runs_per_level.append([len(runs) for runs in index.levels])
    assert runs_per_level == [[1], [0, 1], [1, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    assert collect_sorted_rows(
        index.clean(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == reference_line_dedup(rows)

    files = (tmp_path / index.levels[0][0]).glob("*.parquet")
    latest_run_hashes = [pq.read_table(file)["line_hash"].to_pylist() for file in files]
    assert len(latest_run_hashes) == 2 and all(
        hashes == sorted(hashes) for hashes in latest_run_hashes
    )
    assert not any(
        hashlib.md5(BOILERPLATE_LINE.lower().encode()).digest() in hashes
        for hashes in latest_run_hashes
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
    with pytest.raises(ValueError, match="min_docs"):
        LineIndex(spark, str(tmp_path), min_docs=2)
