"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm import (
    language_model,
    line_dedup,
    mixing,
    personal_data,
    quality,
    sharding,
    subwords,
    word_frequency,
)
from riverflow.llm.minhash import Similarity
from riverflow.llm.near_duplicates import find_near_duplicates
from riverflow.llm.optimiser import Weights
from riverflow.llm.pieces import load_vocabulary
from riverflow.llm.prefix_forest import nearest_neighbours
from riverflow.llm.sorted_lists import top_inner_products
from riverflow.llm.word_encoder import WordEncoder
from riverflow.llm.word_steps import apply_word_steps

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2
N_SHARDS = 16
N_NEIGHBOURS = 5
QUERY_ID_MODULUS = 50
DUPLICATE_THRESHOLD = 0.85
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def plan_default_mix(docs_df: DataFrame) -> DataFrame:
    """Plan a data mix 1.5 times the size of ``docs_df``, with at most two copies of each document."""
    weights = mixing.assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs_df, weights, volume=MIX_VOLUME, max_copies=MAX_COPIES)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string equals ``fold`` modulo ``n_folds``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_classifier_holdout() -> Column:
    return _in_fold(5, 0)


def train_default_classifier(spark: SparkSession, data_dir: str) -> Weights:
    """Train the quality classifier on ``documents`` and ``labels``, holding out a fifth of the ids."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_is_classifier_holdout())
    return quality.train_quality_classifier(
        read_table(spark, data_dir, "documents"), labels_df
    )


def _load_vectors_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    vectors_df = read_table(spark, data_dir, "embeddings")
    return vectors_df, vectors_df.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan_df = plan_default_mix(read_table(spark, data_dir, "documents"))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "rate",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under attention and word-frequency models trained on 6 of 7 folds."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(7, 2).alias("held_out")
    )
    counts = word_frequency.count_words(docs_df.filter(~F.col("held_out")))
    vocabulary = WordEncoder()
    prepared_df = apply_word_steps(
        docs_df,
        subwords=language_model.make_subword_step(vocabulary),
        lookups=word_frequency.make_lookup_step(counts),
    )
    model = language_model.train_language_model(
        prepared_df.filter(~F.col("held_out")), vocabulary
    )
    train_tokens = F.lit(counts.n_tokens).cast("long").alias("train_tokens")
    return word_frequency.score_words(
        language_model.score_subwords(prepared_df, model), counts
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top five neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    return nearest_neighbours(*_load_vectors_and_queries(spark, data_dir), N_NEIGHBOURS)


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five neighbours by integer inner product for each embedding whose id is divisible by 50."""
    return top_inner_products(*_load_vectors_and_queries(spark, data_dir), N_NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking pairs that share at least 85% of their shingles."""
    components_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(DUPLICATE_THRESHOLD)
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return components_df.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def encode_documents(docs_df: DataFrame) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    return subwords.encode(docs_df, load_vocabulary(), verify=True).select(
        "doc_id", "n_tokens", "token_ids", "round_trip"
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the ``documents`` table as SentencePiece ids, with a round-trip check."""
    return encode_documents(read_table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of the shuffled corpus with each document's shard, slot, size and checksum.

    The size includes one byte for a separator. Null text is treated as empty, so its checksum is 0.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest_df, N_SHARDS).select(
        *manifest_df.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return each one's dropped line count and a hash of its remaining text."""
    deduplicated_df = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's PII: counts and a digest for the four most common types, plus a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    common_kinds = ("email", "ip", "card", "phone")
    return personal_data.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in common_kinds
        ),
        F.sha2(format_spans(filter_spans(*common_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = quality.score_quality(
        docs_df, train_default_classifier(spark, data_dir), threshold=QUALITY_THRESHOLD
    )
    return scored_df.select(
        "doc_id", _is_classifier_holdout().alias("held_out"), "score", "predicted"
    )
