"""Pipeline from raw documents to training tokens: quality filtering, deduplication, source mixing and tokenisation.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage
except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm import queries
from riverflow.llm.columns import apply_preserving_columns
from riverflow.llm.line_dedup import dedup_lines
from riverflow.llm.mixing import explode_copies
from riverflow.llm.near_duplicates import drop_near_duplicates
from riverflow.llm.quality import filter_by_quality
from riverflow.runtime import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return filter_by_quality(
        docs,
        queries.train_default_classifier(spark, sf_dir),
        threshold=queries.QUALITY_THRESHOLD,
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in at least three documents, keeping each in only one document.

    No rows are dropped, even if the text is null or ends up empty. ``n_chars`` is recomputed when the text changes.
    """

    def dedup_and_update_length(df: DataFrame) -> DataFrame:
        n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        return dedup_lines(df).withColumn("n_chars", n_chars)

    return apply_preserving_columns(
        docs, ["doc_id", "text", "n_chars"], dedup_and_update_length
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Documents with null or empty text are not clustered and are kept, one row per id.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights (null is a source). Documents with no words are kept once."""
    return apply_preserving_columns(
        docs,
        ["doc_id", "text", "source"],
        lambda df: explode_copies(queries.plan_default_mix(df)),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including copies, as SentencePiece ids and verify by decoding. Null text yields no tokens."""
    return queries.encode_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_recurring_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return training tokens for the ``documents`` table in ``sf_dir``, materialising each stage as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
