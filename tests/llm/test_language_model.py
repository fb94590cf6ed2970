"""Tests for the attention model and unigram baseline, using reference calculations and held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from riverflow.llm import queries
from riverflow.llm.arrays import lengths_to_offsets
from riverflow.llm.attention import (
    ForwardPass,
    split_into_windows,
    init_weights,
    build_softmax_tree,
)
from riverflow.llm.language_model import (
    LanguageModelConfig,
    score_subwords,
    make_subword_step,
    train_language_model,
)
from riverflow.llm.word_encoder import WordEncoder
from riverflow.llm.word_frequency import count_words, make_lookup_step, score_words
from riverflow.llm.word_steps import apply_word_steps
from riverflow.runtime import materialise
from tests.llm.corpus import (
    collect_and_check_extra_columns,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    assert_close,
    collect_sorted_rows,
    sample_folder,
    session_setting,
)

N_IDS, WINDOW = 50, 6


def add_subwords(docs_df, encoder):
    return apply_word_steps(docs_df, subwords=make_subword_step(encoder))


def reference_unigram_scores(training_texts, texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    n_tokens = counts.total()
    for text in texts:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        log_prob = math.fsum(
            math.log10((count + 1) / (n_tokens + len(counts) + 1))
            for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), n_tokens, log_prob


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    softmax_tree = build_softmax_tree(rng.integers(0, 100, N_IDS))
    weights = init_weights(softmax_tree, 4, WINDOW, rng)
    weights = {
        name: values + rng.normal(0, 0.3, values.shape)
        for name, values in weights.items()
    }
    return weights, softmax_tree, rng.integers(N_IDS, size=(3, WINDOW + 1))


def test_predictions_sum_to_one_and_are_causal(network):
    weights, softmax_tree, tokens = network
    variants = np.repeat(tokens[:1], N_IDS, axis=0)
    variants[:, 3] = np.arange(N_IDS)
    log_probs = ForwardPass(weights, softmax_tree, variants).log_probabilities
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1)
    assert (
        np.ptp(log_probs[:, :2], axis=0).max() < 1e-12
        and np.ptp(log_probs[:, 3:], axis=0).min() > 1e-3
    )


def test_untrained_network_predicts_smoothed_unigram_probabilities():
    counts = np.arange(N_IDS) % 7
    weights = init_weights(
        build_softmax_tree(counts), 4, N_IDS, np.random.default_rng(0)
    )
    log_probs = ForwardPass(
        weights, build_softmax_tree(counts), np.arange(-1, N_IDS)[None]
    ).log_probabilities
    np.testing.assert_allclose(
        np.exp(log_probs[0]), (counts + 1) / (counts + 1).sum(), rtol=1e-5
    )


def test_gradients_match_finite_differences(network):
    weights, softmax_tree, tokens = network
    rng = np.random.default_rng(1)
    loss_mask = rng.random((len(tokens), WINDOW)) < 0.8
    gradients, ids = ForwardPass(weights, softmax_tree, tokens).gradients(loss_mask)

    def compute_loss(overrides):
        return (
            -ForwardPass(weights | overrides, softmax_tree, tokens)
            .log_probabilities[loss_mask]
            .sum()
        )

    for name, values in weights.items():
        step = rng.normal(0, 1e-6, values.shape)
        loss_delta = compute_loss({name: values + step}) - compute_loss(
            {name: values - step}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradients[name] * (step[ids] if name == "tokens" else step)).sum(),
            rel=1e-4,
        )


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_windows_score_each_token_once_and_mask_overlap(overlap):
    offsets = lengths_to_offsets(np.arange(2, 30))
    windows = split_into_windows(np.arange(offsets[-1]), offsets, WINDOW, overlap)
    for text_index, (start, end) in enumerate(
        zip(windows.offsets, windows.offsets[1:])
    ):
        targets = windows.tokens[start:end, 1:][windows.counted[start:end]]
        assert targets.tolist() == list(
            range(offsets[text_index] + 1, offsets[text_index + 1])
        )
        assert not windows.counted[start + 1 : end, :overlap].any()


def test_sample_corpus_baselines_match_reference_and_model_beats_subword_unigram_on_held_out(
    spark,
):
    table = (
        pq.read_table(f"{sample_folder('sf0.01')}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in table["doc_id"]]
    )
    baselines = reference_unigram_scores(
        np.array(table["text"], object)[~held_out], table["text"]
    )
    actual = collect_sorted_rows(
        queries.language_model_scores(spark, sample_folder("sf0.01"))
    )
    expected = [
        (doc_id, is_held_out, *baseline)
        for doc_id, is_held_out, baseline in zip(table["doc_id"], held_out, baselines)
    ]
    assert_close([row[:6] for row in actual], expected)

    docs_df = add_subwords(
        queries.read_table(spark, sample_folder("sf0.01"), "documents"), WordEncoder()
    )
    ids = np.array(
        [
            np.frombuffer(packed, "<u2")[1:]
            for _, packed in collect_sorted_rows(docs_df, "doc_id", "subwords")
        ],
        object,
    )
    counts = (
        np.bincount(np.concatenate(ids[~held_out]), minlength=WordEncoder().size) + 1
    )
    unigram_score = np.log10(counts / counts.sum())[np.concatenate(ids[held_out])].sum()
    assert 0.93 * unigram_score < sum(row[6] for row in actual if row[1]) < 0


def test_model_averaging_learns_dependency_that_requires_attention(spark):
    # The second animal repeats the first and cannot be predicted from the word between them.
    animals = ["cat", "dog", "fish", "bird"]
    encoder = WordEncoder()
    rows = [(n, f"{animals[n % 4]} and {animals[n % 4]} {n}") for n in range(15_000)]
    corpus_df = materialise(
        add_subwords(make_documents_df(spark, rows), encoder).repartition(3), "corpus"
    )
    model = train_language_model(
        corpus_df, encoder, LanguageModelConfig(batch_windows=8)
    )
    eval_df = make_documents_df(spark, [(1, "dog and dog 77"), (2, "dog and cat 77")])
    (_, match_score), (_, mismatch_score) = collect_sorted_rows(
        score_subwords(add_subwords(eval_df, encoder), model), "doc_id", "score"
    )
    assert match_score > mismatch_score + 1


def test_scores_edge_case_rows_when_most_lookups_fall_back_to_join(spark):
    rows = [*edge_case_rows(), (20, generate_text(20, 50) + " unseen ÜNÏ")]
    encoder = WordEncoder()
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows),
        "Score",
        "n_known",
        "word",
        "lookups",
        "text_number",
    )
    is_training = "doc_id IS DISTINCT FROM 20"
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        counts = count_words(docs_df.filter(is_training))
        steps = {
            "subwords": make_subword_step(encoder),
            "lookups": make_lookup_step(counts, n_common=30),
        }
        encoded_df = apply_word_steps(
            docs_df.withColumn("original", docs_df["text"]), **steps
        )
        model = train_language_model(encoded_df.filter(is_training), encoder)
        actual = collect_and_check_extra_columns(
            score_words(score_subwords(encoded_df, model), counts)
        )
    expected = reference_unigram_scores(
        [text for _, text, _ in edge_case_rows()], [row["original"] for row in actual]
    )
    assert len(actual) == len(rows)
    baselines = [
        (row["n_tokens"], row["n_known"], counts.n_tokens, row["base_score"])
        for row in actual
    ]
    assert_close(baselines, list(expected))
    assert all(-math.inf < row["score"] < 0 for row in actual)
    blank_text_scores = [row["score"] for row in actual if row["n_subwords"] == 1]
    assert blank_text_scores == pytest.approx([blank_text_scores[0]] * 4)


def test_empty_corpus_trains_uniform_models_and_empty_input_returns_no_scores(spark):
    encoder = WordEncoder()
    counts = count_words(make_documents_df(spark, []))
    steps = {
        "subwords": make_subword_step(encoder),
        "lookups": make_lookup_step(counts),
    }
    empty_df, docs_df = (
        apply_word_steps(make_documents_df(spark, rows), **steps)
        for rows in ([], [(1, "the the")])
    )
    model = train_language_model(empty_df, encoder)
    actual = collect_sorted_rows(
        score_subwords(score_words(docs_df, counts), model),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert_close(actual, [(3, 0, 0.0, -3 * math.log10(encoder.size))], atol=1e-4)
    assert score_subwords(score_words(empty_df, counts), model).collect() == []
