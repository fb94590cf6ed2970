"""Tests for source mixing against independently calculated targets."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from riverflow.llm import queries
from riverflow.llm.mixing import assign_cyclic_weights, plan_mix, explode_copies
from tests.llm.corpus import (
    collect_and_check_extra_columns,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import make_df, collect_sorted_rows, sample_folder, session_setting

WEIGHTS_SCHEMA = "source string, weight double"


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_sample_corpus_meets_source_targets(spark):
    table = pq.read_table(f"{sample_folder('sf0.01')}/documents.parquet").to_pylist()
    actual = queries.source_mix(spark, sample_folder("sf0.01")).toArrow().to_pylist()
    assert {row["doc_id"]: row["size"] for row in actual} == {
        row["doc_id"]: len(split_words(row["text"])) for row in table
    }
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in group_by_source(actual).items()
    }
    for source, target in redistributed_targets(sizes).items():
        rows = group_by_source(actual)[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )


def test_exponentially_tilted_rates_meet_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 6 + ["up", "up", "full", "unweighted"]
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 1 + n // 10), sources[n % 10]) for n in range(600)]
    )
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        {"hot": 1, "up": 2.5, "full": 50, "absent": 9, "unweighted": math.nan}.items(),
    )
    plan_df = plan_mix(docs_df, weights_df, max_copies=3)
    actual = plan_df.toArrow().sort_by("doc_id")
    groups = group_by_source(actual.to_pylist())
    corpus_tenth = 60 * 61 / 2
    # "full" is 10% of the corpus and is capped at three copies. "hot" and "up" split the remaining 70% in a 1:2.5 ratio.
    for source, target in {
        "hot": 2 * corpus_tenth,
        "up": 5 * corpus_tenth,
        "full": 3 * corpus_tenth,
        "unweighted": 0,
    }.items():
        rows = groups[source]
        assert rows[0]["target"] == pytest.approx(target)
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, abs=1
        )
        assert sum(row["copies"] * row["size"] for row in rows) == pytest.approx(
            target, abs=30
        )
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
            for row in rows
        )
        tilts = [
            math.log(row["rate"]) / row["size"] for row in rows if 0 < row["rate"] < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    expected_copies = [
        (row["doc_id"], copy)
        for row in actual.to_pylist()
        for copy in range(row["copies"])
    ]
    assert (
        collect_sorted_rows(explode_copies(plan_df), "doc_id", "copy")
        == expected_copies
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            plan_mix(docs_df.repartition(7), weights_df, max_copies=3)
            .toArrow()
            .sort_by("doc_id")
            .equals(actual)
        )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = make_documents_df(
        spark, [(1, "", source) for source in ("b", None, "😀", "Z", "￿", "", "b")]
    )
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == {
        "": 3,
        "Z": 1,
        "b": 2,
        "￿": 3,
        "😀": 1,
        None: 2,
    }


def test_handles_edge_case_rows(spark):
    actual = collect_and_check_extra_columns(
        queries.plan_default_mix(
            with_clashing_columns(make_documents_df(spark, edge_case_rows()), "Size")
        )
    )
    assert len(actual) == len(edge_case_rows())
    assert all(
        row["size"] == len(split_words(row["text"])) and 0 <= row["copies"] <= 2
        for row in actual
    )
    assert all(row["copies"] == 1 for row in actual if not row["size"])
    assert len({row["copies"] for row in actual if row["doc_id"] == 5}) == 1
    targets = redistributed_targets(
        {row["source"]: row["source_size"] for row in actual}
    )
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_is_not_resampled(spark, rows):
    assert collect_sorted_rows(
        queries.plan_default_mix(make_documents_df(spark, rows)), "target", "copies"
    ) == [(0.0, 1)] * len(rows)
