"""SentencePiece encoding and decoding by suffix-array matching, without a shuffle.

Each task processes its texts in batches of bounded size. It builds one suffix array over a batch's concatenated
distinct words, and finds the occurrences of every piece by binary search. These are the edges of a lattice, which
:mod:`riverflow.llm.pieces` sorts by position and relaxes. Each batch's ids are emitted before the next is encoded.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.llm.arrays import lengths_to_offsets, iter_batch_bounds, iter_text_slices
from riverflow.llm.columns import AliasedFrame
from riverflow.llm.pieces import Vocabulary

BATCH_BYTES = 8 << 20
_IDS_PER_SLAB = 1 << 18


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    verify: bool = False,
    text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, matching SentencePiece's output without BOS or EOS ids, and ``n_tokens``.

    ``verify`` decodes the ids and adds ``round_trip``, which is true if the result equals the original text. This
    holds unless the text contains U+2581, which SentencePiece cannot distinguish from a space.

    Every row is encoded independently and without truncation, so duplicate rows get identical results and nulls in
    other columns have no effect. A null text is treated as empty, and an empty text has no tokens.
    """

    def encode_slice(texts: pa.Array) -> Iterator[pa.Array]:
        id_lists = vocabulary.encode(texts)
        for start, end in _iter_id_batch_bounds(id_lists, _IDS_PER_SLAB):
            ids = id_lists[start:end]
            is_match = (
                pc.equal(vocabulary.decode(ids), texts[start:end])
                if verify
                else pa.nulls(len(ids), pa.bool_())
            )
            yield pa.StructArray.from_arrays([ids, is_match], ["ids", "round_trip"])

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts, BATCH_BYTES):
                yield from encode_slice(text_slice)

    aliased = AliasedFrame(docs)
    return aliased.restore(
        aliased.rows.withColumn(
            "encoded", encode_udf(aliased[text_column].cast("string"))
        ),
        token_ids=F.col("encoded.ids"),
        n_tokens=F.size("encoded.ids").cast("long"),
        **({"round_trip": F.col("encoded.round_trip")} if verify else {}),
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from the token ids, or null for a null list.

    Null ids and control ids produce no text. Out-of-vocabulary ids and invalid UTF-8 decode to U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start, end in _iter_id_batch_bounds(id_lists, _IDS_PER_SLAB):
                ids = id_lists[start:end]
                yield pc.if_else(ids.is_valid(), vocabulary.decode(ids), None)

    return df.withColumn("decoded", decode_udf(F.col(ids_column)))


def _iter_id_batch_bounds(id_lists: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Yield the bounds of batches of whole lists with at most ``limit`` ids, unless a single list is longer."""
    return iter_batch_bounds(
        lengths_to_offsets(pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()),
        limit,
    )
