"""Tests for the Feistel permutation and the sharding built on it."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riverflow.llm import queries
from riverflow.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    collect_and_check_extra_columns,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, sample_folder, session_setting


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_large_permutation_decorrelates_adjacent_indices_and_depends_on_seed():
    indices = np.arange(10_000)
    permutation = FeistelPermutation(10**18)
    positions = permutation.forward(indices)
    assert abs(np.corrcoef(positions[:-1], positions[1:])[0, 1]) < 0.05
    assert positions.mean() == pytest.approx(10**18 / 2, rel=0.03)
    assert (permutation.backward(positions) == indices).all()
    assert (FeistelPermutation(10**18, seed=1).forward(indices) != positions).all()
    with pytest.raises(ValueError):
        FeistelPermutation(5).forward(np.array([5]))


def test_sample_corpus_shard_assignments_match_permutation(spark):
    table = (
        pq.read_table(f"{sample_folder('sf0.01')}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    positions = FeistelPermutation(len(table)).forward(np.arange(len(table)))
    contents = [row["text"].encode() for row in table]
    expected = [
        (
            row["doc_id"],
            len(content) + 1,
            zlib.crc32(content),
            "rows",
            position % 16,
            position // 16,
            None,
            row_index,
        )
        for row_index, (row, content, position) in enumerate(
            zip(table, contents, positions)
        )
    ]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert (
            collect_sorted_rows(queries.shuffled_shards(spark, sample_folder("sf0.01")))
            == expected
        )


def test_edge_case_rows_get_unique_slots_independent_of_order_and_partitioning(spark):
    rows = edge_case_rows() + [(9, "the same", "web")] * 30
    results = []
    for docs_df in (
        make_documents_df(spark, rows),
        make_documents_df(spark, rows[::-1]).repartition(5),
    ):
        extended_df = with_clashing_columns(docs_df, "SLOT").withColumn(
            "tags", F.create_map(F.lit("a"), "doc_id")
        )
        with session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            actual = collect_and_check_extra_columns(assign_shards(extended_df, 4))
        results.append(
            {
                4 * row["slot"]
                + row["shard"]: (row["doc_id"], row["text"], row["source"])
                for row in actual
            }
        )
    assert results[0] == results[1]
    assert sorted(results[0]) == list(range(len(rows)))
    assert Counter(results[0].values()) == Counter(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            assign_shards(make_documents_df(spark, []), 4), "shard", "slot"
        )
        == []
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    texts = {n: generate_text(n, 5) for n in range(50)}
    write_shards(
        assign_shards(make_documents_df(spark, texts.items()), 2),
        f"{tmp_path}/shards",
        rows_per_file=10,
    )
    files = sorted(tmp_path.glob("shards/*/*/*.parquet"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [row["slot"] for row in written_rows] == [*range(25), *range(25)]
    assert {row["doc_id"]: row["text"] for row in written_rows} == texts
