"""Tests for approximate and exact vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from riverflow.llm import queries
from riverflow.llm.prefix_forest import HASH_BITS, PrefixForest, nearest_neighbours
from riverflow.llm.sorted_lists import find_top_k_by_bounds, top_inner_products
from riverflow.llm.vector_blocks import BlockSizes, Vectors
from tests.llm.corpus import EMBEDDINGS_SCHEMA, with_clashing_columns
from tests.support import assert_close, make_df, collect_sorted_rows, sample_folder

INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def reference_top_k(rows, query_rows, k, score_fn):
    hits = []
    for query_id, query in query_rows:
        ranked = sorted(
            (-score_fn(query, vector), row_id)
            for row_id, vector in rows
            if row_id != query_id
        )
        hits += [
            (query_id, rank, row_id, -neg_score)
            for rank, (neg_score, row_id) in enumerate(ranked[:k], 1)
        ]
    return hits


def cosine(a, b):
    return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))


def integer_product(a, b):
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_prefix_forest_reaches_90_percent_recall_with_exact_scores(spark, scale):
    embeddings = pq.read_table(f"{sample_folder(scale)}/embeddings.parquet").to_pydict()
    vectors = {
        row_id: np.array(vector)
        for row_id, vector in zip(embeddings["vec_id"], embeddings["embedding"])
    }
    expected = reference_top_k(
        vectors.items(),
        [item for item in vectors.items() if item[0] % 50 == 0],
        5,
        cosine,
    )
    actual = collect_sorted_rows(
        queries.approximate_neighbours(spark, sample_folder(scale))
    )
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in sorted(expected)]
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)
    for query_id, _, row_id, score in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[row_id]), abs=1e-12
        )


def test_candidates_share_longest_prefix_that_meets_quota():
    vectors = np.random.default_rng(1).normal(size=(400, 6))
    forest = PrefixForest(vectors[:380], n_trees=5, seed=0)
    query_vectors = vectors[370:]
    differing_bits = forest.keys_of(query_vectors)[:, None] ^ forest.keys_of(
        vectors[:380]
    )
    prefix_lengths = HASH_BITS - np.vectorize(int.bit_length)(
        differing_bits.min(axis=2).astype(object)
    )
    for quota in (1, 12, 380):
        depth = np.sort(prefix_lengths, axis=1)[:, -quota, None]
        assert (
            forest.candidates(query_vectors, np.full(len(query_vectors), quota))
            == (prefix_lengths >= depth)
        ).all()


def test_low_effort_search_has_high_recall_on_clustered_vectors_across_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(60, 16)), 20, axis=0) + rng.normal(
        0, 0.1, (1200, 16)
    )
    rows = list(enumerate(vectors.tolist()))
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    result_df = nearest_neighbours(
        df,
        df.filter("vec_id % 40 = 0"),
        5,
        n_trees=16,
        effort=0.2,
        blocks=BlockSizes(400, 10),
    )
    expected = {hit[::2] for hit in reference_top_k(rows, rows[::40], 5, cosine)}
    assert len(
        set(collect_sorted_rows(result_df, "query_id", "vec_id")) & expected
    ) >= 0.9 * len(expected)


def test_nearest_neighbours_handles_invalid_and_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 2.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (4, [-1e300, 0.0]),
    ]
    edge_cases = [(5, [0.0, 0.0]), (6, []), (7, [1.0, 0.0, 0.0])]
    df = with_clashing_columns(
        make_df(
            spark, EMBEDDINGS_SCHEMA, valid_rows + edge_cases + INVALID_VECTOR_ROWS
        ),
        "id",
        "vector",
        "score",
    )
    result_df = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id > 4"), 5)
    assert_close(
        collect_sorted_rows(result_df),
        [
            (0, 1, 2, 0.5**0.5),
            (0, 2, 2, 0.5**0.5),
            (0, 3, 3, 0.5**0.5),
            (0, 4, 4, -1.0),
        ],
    )


def test_top_inner_products_match_brute_force_with_skewed_vectors_across_blocks(spark):
    vectors = np.random.default_rng(3).normal(0, 0.01, (300, 5))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    result_df = top_inner_products(
        df, df.filter("vec_id % 7 = 0"), 5, blocks=BlockSizes(70, 20)
    )
    assert collect_sorted_rows(result_df) == reference_top_k(
        rows, rows[::7], 5, integer_product
    )


def test_top_inner_products_handles_invalid_and_edge_case_vectors(spark):
    valid_rows = [
        (0, [0.0, 0.0]),
        (1, [5e6 + 0.004, -0.001]),
        (2, [5e6 + 0.004, 1.0]),
        (3, [-0.001, 0.5]),
    ]
    duplicates = [valid_rows[3]]
    edge_cases = [(5, []), (6, []), (7, [1.0, 0.0, 0.0]), (8, [3e38, 1.0])]
    df = with_clashing_columns(
        make_df(
            spark,
            EMBEDDINGS_SCHEMA,
            valid_rows + duplicates + edge_cases + INVALID_VECTOR_ROWS,
        ),
        "id",
        "score",
    )
    expected = reference_top_k(
        valid_rows + duplicates, valid_rows, 5, integer_product
    ) + [(5, 1, 6, 0), (6, 1, 5, 0)]
    assert collect_sorted_rows(top_inner_products(df, df, 5)) == expected


@pytest.mark.parametrize("seed", range(30))
def test_top_k_by_bounds_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(-3, 4, (rng.integers(1, 60), rng.integers(1, 7)))
    vectors = Vectors(np.arange(len(values)), values)
    query_indices, row_indices, _ = find_top_k_by_bounds(vectors, vectors, 3)
    rows = list(enumerate(values))
    assert sorted(zip(query_indices, row_indices)) == sorted(
        hit[::2] for hit in reference_top_k(rows, rows, 3, np.dot)
    )


def test_scan_terminates_early_when_a_few_rows_dominate():
    values = np.random.default_rng(4).integers(0, 10, (1000, 8))
    values[[10, 20, 30]] += 100
    _, row_indices, scanned_fraction = find_top_k_by_bounds(
        Vectors(np.arange(1000), values),
        Vectors(np.array([-1]), np.ones((1, 8), int)),
        3,
    )
    assert (sorted(row_indices), scanned_fraction) == ([10, 20, 30], 1 / 64)


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_empty_inputs_and_self_matches_return_no_hits(spark, search):
    single_row_df = make_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, EMBEDDINGS_SCHEMA, [])
    for corpus_df, queries_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        result_df = search(corpus_df, queries_df, 5)
        assert (result_df.columns, result_df.count()) == (
            ["query_id", "rank", "vec_id", "score"],
            0,
        )
