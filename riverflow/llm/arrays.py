"""Executor-side NumPy and Arrow helpers for ragged arrays, stored as flat values plus offsets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_batch_bounds(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Yield sequence index bounds for batches of up to ``max_elements``. A longer sequence gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_elements, "right"))
            - 1,
        )
        yield start, end
        start = end


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array. Nulls are treated as empty."""
    texts = (
        pc.fill_null(texts.cast(pa.large_binary()), b"")
        if texts.null_count
        else texts.cast(pa.large_binary())
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and byte offsets. The inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of whole texts, up to ``max_bytes`` each unless a single text is longer. Nulls become empty."""
    byte_lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    for start, end in iter_batch_bounds(lengths_to_offsets(byte_lengths), max_bytes):
        batch = texts[start:end]
        yield pc.fill_null(batch, "") if batch.null_count else batch
    pa.default_memory_pool().release_unused()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: the ``distinct`` words, their ``codes`` in text order, and per-text ``offsets``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lower_case_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. ``texts`` must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums
