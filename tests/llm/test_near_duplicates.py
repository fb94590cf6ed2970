"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riverflow.llm import queries
from riverflow.llm.arrays import to_byte_buffer
from riverflow.llm.components import connected_components
from riverflow.llm.minhash import Similarity, prune_candidates, compute_band_matches
from riverflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    collect_and_check_extra_columns,
    make_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import make_df, collect_sorted_rows, sample_folder, session_setting


def shingles(text):
    words = split_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def reference_near_duplicates(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in itertools.combinations(shingle_sets, 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and labels[a] != labels[b]
        ):
            n_shared = len(shingle_sets[a] & shingle_sets[b])
            if 100 * n_shared >= threshold_pct * (min_size + max_size - n_shared):
                min_label, max_label = sorted((labels[a], labels[b]))
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], doc_id == labels[doc_id])
        for doc_id in shingle_sets
    )


def compute_signatures(texts, config):
    return to_byte_buffer(config.sketch(pa.array(texts)).field("signature"))[0].reshape(
        len(texts), -1
    )


def test_sample_corpus_matches_reference(spark):
    table = pq.read_table(f"{sample_folder('sf0.01')}/documents.parquet").to_pydict()
    expected = reference_near_duplicates(list(zip(table["doc_id"], table["text"])), 85)
    assert (
        collect_sorted_rows(
            queries.near_duplicate_groups(spark, sample_folder("sf0.01"))
        )
        == expected
    )


def test_handles_clusters_chains_and_near_misses_in_small_blocks_without_broadcast_joins(
    spark,
):
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 120)
    duplicates = [generate_text(3, 60).upper().replace("É", "é")] * 20 + [
        generate_text(3, 60).replace(" ", "\n ")
    ] * 20
    cluster = [
        replace_words(
            base_text, *rng.sample(range(150), rng.choice([1, 1, 2, 3])), mark=f"m{n}-"
        )
        for n in range(120)
    ]
    chain = [
        " ".join(generate_text(4, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    near_misses = [
        f"{shared_prefix} {generate_text(100 + n, rng.randint(8, 16))}"
        for n in range(40)
    ]
    # Sharing 17 of 20 shingles meets the 85% threshold exactly; 16 of 20 falls below it.
    boundary_cases = [
        generate_text(5, 24),
        generate_text(5, 21),
        generate_text(6, 24),
        generate_text(6, 20),
        "a b",
        "A  b",
        "a b c",
        "b a",
    ]
    texts = duplicates + cluster + chain + near_misses + boundary_cases
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = find_near_duplicates(
            make_documents_df(spark, rows), Similarity(0.85), block_nodes=8
        )
        assert collect_sorted_rows(
            result_df, "doc_id", "n_shingles", "component_id", "kept"
        ) == reference_near_duplicates(rows, 85)


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (7, generate_text(8, 30), "web"),
        (8, replace_words(generate_text(4, 40_000), 9), "web"),
    ]
    actual = collect_and_check_extra_columns(
        find_near_duplicates(
            with_clashing_columns(make_documents_df(spark, rows), "KEPT")
        )
    )
    canonical_ids = {(None, generate_text(8, 30)): 7, rows[-1][:2]: 4}
    assert Counter(
        (row["doc_id"], row["n_shingles"], row["component_id"], row["kept"])
        for row in actual
    ) == Counter(
        (
            doc_id,
            len(shingles(text)),
            canonical_ids.get((doc_id, text), doc_id),
            (doc_id, text) not in canonical_ids,
        )
        for doc_id, text, _ in rows
    )


def test_empty_input_returns_no_rows_and_preserves_schema(spark):
    empty_df = make_documents_df(spark, [])
    deduplicated_df = drop_near_duplicates(empty_df)
    assert (deduplicated_df.dtypes, deduplicated_df.count()) == (empty_df.dtypes, 0)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config, n = Similarity(0.8), 300
    texts = [
        generate_text(seed, length) for length in (104, 84, 54) for seed in range(n)
    ]
    signatures = compute_signatures(texts, config)
    left_indices = np.arange(n)
    assert compute_band_matches(signatures)[left_indices, left_indices + n].all()
    assert (
        len(
            prune_candidates(
                signatures, left_indices, left_indices + n, config.least_matches()
            )[0]
        )
        == n
    )
    assert (
        len(
            prune_candidates(
                signatures,
                left_indices,
                left_indices + 2 * n,
                config.least_matches()[:3],
            )[0]
        )
        < n / 20
    )


def test_signatures_estimate_jaccard_similarity_without_bias():
    signatures = compute_signatures(
        [generate_text(seed, length) for length in (204, 124) for seed in range(100)],
        Similarity(),
    )
    assert (signatures[:100] == signatures[100:]).mean() == pytest.approx(0.6, abs=0.01)


def test_lower_miss_probability_uses_more_bands_and_prunes_less_aggressively():
    lenient = Similarity(miss_probability=1e-2)
    strict = Similarity(miss_probability=1e-8)
    assert lenient.n_bands < strict.n_bands
    assert lenient.least_matches()[0][1] > strict.least_matches()[0][1]


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(400, 500)),
        (600, 601),
        (601, 602),
        (602, 600),
    ]
    components_df = connected_components(
        make_df(spark, "a long, b long", [*edges, (7, 7), (700, 700), edges[0]])
    )
    nodes_by_component = {
        0: range(1, 300),
        400: [*range(401, 500), 999],
        600: [601, 602],
    }
    expected = sorted(
        (node, component_id)
        for component_id, nodes in nodes_by_component.items()
        for node in nodes
    )
    assert collect_sorted_rows(components_df) == expected
