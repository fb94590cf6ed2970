"""A byte-level quality classifier, trained on a bounded sample of labelled documents and applied without a shuffle."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverflow.llm import byte_network
from riverflow.llm.arrays import to_byte_buffer, lengths_to_offsets, iter_text_slices
from riverflow.llm.byte_network import (
    CHUNK_BYTES,
    split_into_chunks,
    sample_chunks,
    predict_proba,
)
from riverflow.llm.optimiser import Adam, Weights
from riverflow.runtime import materialise


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    Attributes:
        max_documents: The maximum number of labelled documents, sampled by a hash of their ids.
        max_bytes: The maximum total text size of the sample. Documents that do not fit are skipped, not truncated.
        n_steps: The number of gradient steps.
        batch_documents: The number of documents per batch.
        batch_chunks: The maximum number of chunks per document in a batch; longer documents are resampled each time.
        learning_rate: The initial learning rate, which decays linearly to zero.
        weight_decay: The weight decay for the filters and the hidden and output layers, scaled by the learning rate.
        seed: The random seed for sampling, weight initialisation and batch selection.
    """

    max_documents: int = 8_000
    max_bytes: int = 32 << 20
    n_steps: int = 1_000
    batch_documents: int = 96
    batch_chunks: int = 3
    learning_rate: float = 0.02
    weight_decay: float = 0.2
    seed: int = 0


def train_quality_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Weights:
    """Train a binary classifier that predicts the label from the text alone.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are excluded. Documents are deduplicated by id,
    keeping the text that sorts last, and null text is treated as empty. With no training data, every score is 0.5.
    """
    texts_df = docs_df.select(
        id_column, F.coalesce(text_column, F.lit("")).cast("binary")
    ).toDF("doc", "text")
    doc_labels_df = labels_df.select(
        F.col(id_column).alias("doc"), F.col(label_column).cast("double").alias("label")
    )
    sample, labels = _sample_training_data(texts_df, doc_labels_df, config)
    rng = np.random.default_rng(config.seed)
    weights = byte_network.init_weights(rng)
    if not len(labels):
        return weights

    # Oversample the minority class. The output bias is corrected for the resulting shift in log-odds after training.
    class_weights = (np.bincount(labels, minlength=2) + 1) ** -0.5
    sampling_probs = class_weights[labels] / class_weights[labels].sum()
    optimiser = Adam(weights)
    for step, batch_indices in enumerate(
        rng.choice(
            len(labels), (config.n_steps, config.batch_documents), p=sampling_probs
        )
    ):
        batch = sample_chunks(*sample, batch_indices, config.batch_chunks, rng)
        if not step:
            byte_network.centre_filters(weights, batch)
        learning_rate = config.learning_rate * (1 - step / config.n_steps)
        optimiser.step(
            byte_network.gradients(weights, batch, labels[batch_indices]), learning_rate
        )
        for name in ("filters", "hidden", "output"):
            weights[name] *= 1 - learning_rate * config.weight_decay
    weights["output_bias"] += np.log(class_weights[0] / class_weights[1])
    return weights


def score_quality(
    docs_df: DataFrame,
    weights: Weights,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    The score uses the full text and no other input, so duplicate texts get the same score and nulls in other columns
    have no effect. Null text is treated as empty.
    """
    scored_df = docs_df.withColumn(
        "score", quality_probability(F.col(text_column), weights)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs_df: DataFrame,
    weights: Weights,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, without adding columns."""
    return docs_df.filter(quality_probability(F.col(text_column), weights) >= threshold)


def quality_probability(text: Column, weights: Weights) -> Column:
    """Return the predicted probability that the text has label 1."""

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        scores = [
            predict_proba(weights, split_into_chunks(*to_byte_buffer(batch)))
            for batch in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(scores))

    return predict_quality(text.cast("string"))


def _sample_training_data(
    texts_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Collect the training sample to the driver as ``((bytes, offsets), labels)``, ordered by sampling hash."""
    mean_labels_df = (
        labels_df.filter(F.col("label").isin(0, 1))
        .groupBy("doc")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels_df = mean_labels_df.filter(F.col("label").isin(0, 1)).join(
        texts_df.select("doc").distinct(), "doc", "left_semi"
    )
    sampled_labels_df = valid_labels_df.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "doc")
    )
    sampled_labels_df = sampled_labels_df.orderBy("draw").limit(config.max_documents)
    joined_df = (
        texts_df.join(F.broadcast(sampled_labels_df), "doc")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    sample_df = materialise(
        joined_df.withColumn("n_bytes", F.octet_length("text")), "quality-sample"
    )

    remaining_bytes = config.max_bytes
    selected_rows = []
    for row in sorted(sample_df.select("draw", "n_bytes", "label").collect()):
        if row.n_bytes <= remaining_bytes:
            remaining_bytes -= row.n_bytes
            selected_rows.append(row)

    # Stream the texts into a preallocated buffer so that the driver holds only one copy.
    offsets = lengths_to_offsets(
        np.array([row.n_bytes for row in selected_rows], np.int64)
    )
    data = np.zeros(offsets[-1] + CHUNK_BYTES, np.uint8)
    starts = {row.draw: offset for row, offset in zip(selected_rows, offsets)}
    for row in sample_df.filter(
        f"draw IN ({', '.join(f'{draw}L' for draw in starts) or 'NULL'})"
    ).toLocalIterator():
        data[starts[row.draw] :][: row.n_bytes] = np.frombuffer(row.text, np.uint8)
    return (data, offsets), np.array([row.label for row in selected_rows], int)
