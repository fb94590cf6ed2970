"""Train a causal self-attention model on a full corpus and score texts with it.

Each text is lowercased, split into subwords and terminated with an end token. Training runs one epoch of local
SGD (Stich, 2019): in each phase, every task starts from the shared weights and trains on its own partition, then
Spark averages the updates. Only weights are shuffled, never the corpus.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    to_byte_buffer,
    iter_batch_bounds,
    segment_sums,
)
from riverflow.llm.attention import (
    ForwardPass,
    TokenWindows,
    split_into_windows,
    init_weights,
    build_softmax_tree,
)
from riverflow.llm.optimiser import Adam, Weights
from riverflow.llm.word_encoder import WordEncoder
from riverflow.llm.word_steps import WordStep

_ID_TYPE = np.dtype("<u2")
_IDS_PER_BATCH = 1 << 21
_SCORING_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model and training hyperparameters.

    Attributes:
        width: The embedding and hidden layer dimension.
        window: The attention window size, in tokens.
        overlap: The number of tokens repeated from the previous window as context when scoring.
        phases: Cumulative fractions of the texts after which weights are averaged, in addition to the final average.
            Early phases are short so that tasks agree on a shared representation before their weights diverge.
        batch_windows: The number of windows per gradient step.
        learning_rate: The initial learning rate. Phase ``n`` uses ``learning_rate / n``.
        seed: The random seed for initialising weights, assigning texts to phases and shuffling windows.
    """

    width: int = 12
    window: int = 16
    overlap: int = 4
    phases: tuple[float, ...] = (1 / 16, 1 / 4)
    batch_windows: int = 256
    learning_rate: float = 0.03
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window:
            raise ValueError("the overlap must be shorter than the window")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its config (``recipe``), corpus ``counts`` per token id, and ``weights``.

    Model size depends on the vocabulary and config, not on the size of the corpus.
    """

    recipe: LanguageModelConfig
    counts: np.ndarray
    weights: Weights


def make_subword_step(encoder: WordEncoder) -> WordStep:
    """Create the step that produces ``subwords``: a start id, the subword ids and an end id, packed as uint16."""
    if encoder.size > np.iinfo(_ID_TYPE).max + 1:
        raise ValueError("the vocabulary's ids must fit two bytes")

    def encode_and_pack(
        encode: Callable[[TokenizedTexts], pa.Array], words: TokenizedTexts
    ) -> pa.Array:
        ids = encode(words)
        offsets = ids.offsets.to_numpy()
        special_ids = np.tile([encoder.start_id, encoder.end_id], len(ids))
        tokens = np.insert(
            ids.values.to_numpy().astype(_ID_TYPE),
            np.repeat(offsets, 2)[1:-1],
            special_ids,
        )
        return to_binary_array(
            tokens, _ID_TYPE.itemsize * (offsets + 2 * np.arange(len(offsets)))
        ).cast(pa.binary())

    return WordStep(
        "binary", lambda: functools.partial(encode_and_pack, encoder.start())
    )


def train_language_model(
    df: DataFrame,
    encoder: WordEncoder,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> LanguageModel:
    """Train on every token in the ``subwords`` column. Duplicate rows are kept and nulls are skipped.

    Empty input gives a uniform distribution over ids. Training is deterministic for the same rows and partitioning.
    """
    sequences_df = df.select("subwords").dropna()
    counts = _count_token_ids(sequences_df, encoder.size)
    weights = init_weights(
        build_softmax_tree(counts),
        config.width,
        config.window,
        np.random.default_rng(config.seed),
    )
    hash_fraction = F.pmod(F.xxhash64(F.lit(config.seed), "subwords"), 1 << 30) / (
        1 << 30
    )
    for phase, (low, high) in enumerate(itertools.pairwise((0, *config.phases, 1)), 1):
        phase_df = sequences_df.filter((hash_fraction >= low) & (hash_fraction < high))
        weights = _train_phase(
            phase_df,
            LanguageModel(config, counts, weights),
            config.learning_rate / phase,
        )
    return LanguageModel(config, counts, weights)


def score_subwords(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the log10 probability (``score``) and count (``n_subwords``) of the ``subwords``, including the end token.

    Texts are scored independently and never truncated, so duplicate rows get the same score and nulls in other
    columns have no effect. An empty text is scored on its end token alone. Null ``subwords`` produce null outputs.
    """
    config = model.recipe

    @F.arrow_udf("double")
    def score(sequences: pa.Array) -> pa.Array:
        scores = []
        tree = build_softmax_tree(model.counts)
        batch_size = max(1, _SCORING_BATCH_SIZE // config.window)
        for tokens, loss_mask, offsets in _iter_windows(
            sequences, config.window, config.overlap
        ):
            log_probs = np.zeros(loss_mask.shape, np.float32)
            first_windows = offsets[:-1]
            for n_context, window_indices in (
                (0, first_windows),
                (config.overlap, np.delete(np.arange(len(log_probs)), first_windows)),
            ):
                for start in range(0, len(window_indices), batch_size):
                    batch_indices = window_indices[start : start + batch_size]
                    forward = ForwardPass(
                        model.weights, tree, tokens[batch_indices], n_context
                    )
                    log_probs[batch_indices, n_context:] = forward.log_probabilities
            scores.append(
                segment_sums(
                    np.where(loss_mask, log_probs, 0).ravel(),
                    offsets * config.window,
                    np.float64,
                )
            )
        return pc.if_else(
            sequences.is_valid(), np.concatenate(scores) / math.log(10), None
        )

    n_subwords = (F.octet_length("subwords") / _ID_TYPE.itemsize - 1).cast("long")
    return df.withColumns({"score": score("subwords"), "n_subwords": n_subwords})


def _iter_windows(
    sequences: pa.Array, window_size: int, overlap: int
) -> Iterator[TokenWindows]:
    """Yield token windows from packed sequences in batches of bounded size."""
    data, offsets = to_byte_buffer(sequences)
    ids = data.view(_ID_TYPE)
    offsets = offsets // _ID_TYPE.itemsize
    for start, end in iter_batch_bounds(offsets, _IDS_PER_BATCH):
        batch_offsets = offsets[start : end + 1]
        yield split_into_windows(
            ids[batch_offsets[0] : batch_offsets[-1]],
            batch_offsets - batch_offsets[0],
            window_size,
            overlap,
        )


def _sum_partition_vectors(
    sequences_df: DataFrame,
    size: int,
    partition_fn: Callable[[Iterator[pa.Array]], np.ndarray],
) -> np.ndarray:
    """Map each partition to a vector of length ``size`` using ``partition_fn``, and sum the vectors in Spark."""

    def emit_sparse_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batch["subwords"] for batch in batches)
        yield pa.record_batch(
            {"slot": np.flatnonzero(vector), "value": vector[vector != 0]}
        )

    sums = (
        sequences_df.mapInArrow(emit_sparse_entries, "slot long, value double")
        .groupBy("slot")
        .agg(F.sum("value"))
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _count_token_ids(sequences_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Count how often each token id occurs as a prediction target. The start id is never a target."""

    def count_partition(batches: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(vocab_size)
        for batch in batches:
            data, offsets = to_byte_buffer(batch)
            ids = data.view(_ID_TYPE)
            for start in range(0, len(ids), _IDS_PER_BATCH):
                counts += np.bincount(
                    ids[start : start + _IDS_PER_BATCH], minlength=vocab_size
                )
            counts -= np.bincount(
                ids[offsets[:-1] // _ID_TYPE.itemsize], minlength=vocab_size
            )
        return counts

    return _sum_partition_vectors(sequences_df, vocab_size, count_partition)


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate(
        [values.ravel() for values in weights.values()], dtype=np.float64
    )


def _train_phase(
    sequences_df: DataFrame, model: LanguageModel, learning_rate: float
) -> Weights:
    """Train on each partition independently and average the resulting weights, weighted by token count."""
    config = model.recipe
    batch_size = model.recipe.batch_windows

    def train_partition(batches: Iterator[pa.Array]) -> np.ndarray:
        weights = {name: values.copy() for name, values in model.weights.items()}
        tree = build_softmax_tree(model.counts)
        optimiser = Adam(weights)
        rng = np.random.default_rng(config.seed)
        n_tokens = 0
        for batch in batches:
            for tokens, loss_mask, _ in _iter_windows(batch, config.window, 0):
                n_tokens += int(loss_mask.sum())
                for batch_indices in np.split(
                    rng.permutation(len(tokens)),
                    range(batch_size, len(tokens), batch_size),
                ):
                    gradients, ids = ForwardPass(
                        weights, tree, tokens[batch_indices]
                    ).gradients(loss_mask[batch_indices])
                    optimiser.step(gradients, learning_rate, {"tokens": ids})
        return n_tokens * np.append(
            _flatten_weights(weights) - _flatten_weights(model.weights), 1
        )

    initial_weights = _flatten_weights(model.weights)
    sums = _sum_partition_vectors(
        sequences_df, len(initial_weights) + 1, train_partition
    )
    averaged_weights = np.split(
        initial_weights + sums[:-1] / max(sums[-1], 1),
        np.cumsum([w.size for w in model.weights.values()]),
    )
    return {
        name: new.astype(old.dtype).reshape(old.shape)
        for (name, old), new in zip(model.weights.items(), averaged_weights)
    }
