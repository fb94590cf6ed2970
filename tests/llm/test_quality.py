"""Tests for the byte-level quality classifier: gradients, input coverage and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riverflow.llm import byte_network, queries
from riverflow.llm.arrays import to_byte_buffer
from riverflow.llm.byte_network import OVERLAP_BYTES, split_into_chunks, predict_proba
from riverflow.llm.quality import (
    TrainingConfig,
    train_quality_classifier,
    filter_by_quality,
    score_quality,
)
from tests.llm.corpus import (
    collect_and_check_extra_columns,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows, sample_folder

LABELS_SCHEMA = "doc_id long, quality int"
SHORT_TRAINING = TrainingConfig(n_steps=60)


def make_low_quality_text(seed):
    return generate_text(seed, 40).upper().replace(" ", "!! ")


def test_classifies_held_out_documents_accurately(spark):
    actual = queries.quality_scores(spark, sample_folder("sf0.1")).toArrow()
    assert (
        actual.num_rows
        == pq.read_metadata(f"{sample_folder('sf0.1')}/documents.parquet").num_rows
    )
    for row in actual.to_pylist():
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labelled = actual.join(
        pq.read_table(f"{sample_folder('sf0.1')}/labels.parquet"),
        "doc_id",
        join_type="inner",
    )
    positive_rates = (
        labelled.to_pandas().query("held_out").groupby("quality")["predicted"].mean()
    )
    assert positive_rates[1] >= 0.99 and positive_rates[0] <= 0.1


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 120, 121, 1000])
def test_overlapping_chunks_cover_every_byte(length):
    text = generate_text(length, 400).encode()[:length]
    chunks = split_into_chunks(*to_byte_buffer(pa.array([b"before", text, b"after"])))
    first, *rest = (
        bytes(chunks.content[n, : chunks.lengths[n]])
        for n in range(*chunks.offsets[1:3])
    )
    assert first + b"".join(chunk[OVERLAP_BYTES:] for chunk in rest) == text


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    weights = {
        name: w + rng.normal(0, 0.1, w.shape)
        for name, w in byte_network.init_weights(rng).items()
    }
    chunks = split_into_chunks(
        *to_byte_buffer(
            pa.array([generate_text(1, 30), make_low_quality_text(2), "short"])
        )
    )

    def compute_loss(overrides):
        probability = predict_proba(weights | overrides, chunks)
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in byte_network.gradients(weights, chunks, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_training_ignores_invalid_labels_duplicates_and_oversized_texts(spark):
    rows = [
        (n, generate_text(n, 40) if n % 2 else make_low_quality_text(n))
        for n in range(100, 140)
    ]
    labels = [(n, n % 2) for n, _ in rows]
    config = TrainingConfig(n_steps=60, max_bytes=30_000)
    clean_weights = train_quality_classifier(
        make_documents_df(spark, rows), make_df(spark, LABELS_SCHEMA, labels), config
    )
    invalid_labels = [(None, 1), (1, None), (2, 7), (4, 0), (5, 0), (5, 1), (999, 0)]
    docs_df = with_clashing_columns(
        make_documents_df(spark, edge_case_rows() + rows + rows[:5]), "label", "quality"
    ).repartition(3)
    noisy_weights = train_quality_classifier(
        docs_df,
        make_df(spark, LABELS_SCHEMA, invalid_labels + labels + labels[:3]),
        config,
    )
    assert all(
        np.array_equal(clean_weights[name], noisy_weights[name])
        for name in clean_weights
    )
    assert collect_sorted_rows(
        filter_by_quality(
            make_documents_df(
                spark, [(1, generate_text(1, 50)), (2, make_low_quality_text(2))]
            ),
            clean_weights,
        ),
        "doc_id",
    ) == [(1,)]


def test_edge_case_scores_depend_only_on_full_text(spark):
    rows = [
        *edge_case_rows(),
        (7, generate_text(4, 40_000) + make_low_quality_text(1), "books"),
        (8, make_low_quality_text(8), None),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "Score", "predicted"
    )
    weights = train_quality_classifier(
        docs_df,
        make_df(spark, LABELS_SCHEMA, [(1, 0), (4, 1), (5, 1), (6, 1), (8, 0)]),
        SHORT_TRAINING,
    )
    actual = collect_and_check_extra_columns(score_quality(docs_df, weights))
    scores = {row["doc_id"]: row["score"] for row in actual}
    assert len(actual) == len(rows) and all(0 <= row["score"] <= 1 for row in actual)
    assert scores[1] == pytest.approx(scores[2]) and scores[7] < scores[4]
    assert score_quality(make_documents_df(spark, []), weights).collect() == []


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    assert collect_sorted_rows(
        score_quality(
            docs_df,
            train_quality_classifier(
                docs_df, make_df(spark, LABELS_SCHEMA, []), SHORT_TRAINING
            ),
        ),
        "score",
    ) == [(0.5,), (0.5,)]
