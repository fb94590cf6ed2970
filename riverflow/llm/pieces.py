"""A SentencePiece vocabulary and a lattice search that segments batches of words into its pieces.

A sequence of pieces is the byte-pair encoding (BPE) of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, 2023). So of all the pieces that end at a position, only one is
compatible with the last piece on the path to its start. Relaxing the lattice edges in position order therefore
yields the same ids as applying the BPE merges.
"""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from riverflow.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    iter_batch_bounds,
)
from riverflow.llm.suffix_array import TERMINATOR, SuffixArray

SPACE_MARK = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
LATTICE_BYTES = 1 << 18

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Relaxation is vectorised across segments up to this offset; the few longer segments continue one edge at a time.
_MAX_VECTORISED_BYTES = 128
# Detects unsupported normalisers: a model must prepend a space to this text and otherwise leave it unchanged.
_PROBE_TEXT = " Twö  ﬁles,\t１ é\n\U0010fffd "


class Vocabulary:
    """The pieces of a BPE model, indexed by id.

    Args:
        surfaces: The bytes that each id decodes to, with plain spaces; empty for control ids.
        scores: The merge priority of each normal piece by id. The highest merges first; ties go to the leftmost pair.
        byte_ids: The 256 byte-fallback ids, used for out-of-vocabulary characters.
        start_id: The beginning-of-sequence (BOS) id.
        end_id: The end-of-sequence (EOS) id.
    """

    def __init__(
        self,
        surfaces: list[bytes],
        scores: dict[int, float],
        byte_ids: list[int],
        start_id: int,
        end_id: int,
    ) -> None:
        self.size = len(surfaces)
        self.start_id = start_id
        self.end_id = end_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._lengths = np.array([len(surface) for surface in surfaces], np.int32)
        self._byte_ids = np.array(byte_ids, np.int32)
        ids = {surfaces[piece_id].decode(): piece_id for piece_id in scores}
        if any(" " in text.lstrip(" ") or not ids.keys() >= set(text) for text in ids):
            raise ValueError(
                "pieces must not span words, and each of their characters must be a piece"
            )
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {
            text: rank_by_score[scores[piece_id]] for text, piece_id in ids.items()
        }

        histories = [
            np.array([(piece_id, piece_id, _NO_MERGE_RANK)], np.int32).tobytes()
            for piece_id in range(self.size)
        ]
        for text, piece_id in ids.items():
            history = [
                (ids[first], ids[last], rank)
                for first, last, rank in _trace_merges(text, ranks)
            ]
            histories[piece_id] = np.array(history, np.int32).tobytes()
        states = np.frombuffer(b"".join(histories), np.int32).reshape(-1, 3)
        self._leftmost, self._rightmost, self._next_rank = states.T.copy()
        last_state = np.flatnonzero(self._next_rank == _NO_MERGE_RANK)
        self._first_state = np.r_[0, last_state[:-1] + 1]
        # Skip pieces that the merges never produce, since they cannot appear in any encoding.
        reachable = (
            piece_id
            for piece_id in scores
            if self._leftmost[last_state[piece_id]] == piece_id
        )
        self._searched = np.array(sorted(reachable, key=surfaces.__getitem__), np.int32)

        splits = ((text[:i], text[i:]) for text in ids for i in range(1, len(text)))
        merges = (
            (ids[a] * self.size + ids[b], ranks[a + b])
            for a, b in splits
            if a in ids and b in ids
        )
        pairs = np.fromiter(
            itertools.chain(merges, [(self.size**2, _NO_MERGE_RANK)]), (np.int64, 2)
        )
        self._pairs, self._pair_ranks = pairs[pairs[:, 0].argsort()].T.copy()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids. Texts must not be null."""
        return self.encode_words(_pretokenize(texts))

    def encode_words(self, words: TokenizedTexts) -> pa.Array:
        """Encode pre-tokenized texts whose words include their leading spaces. Each distinct word is segmented once."""
        data, offsets = to_byte_buffer(words.distinct)
        encoded_batches = [
            self._cut(
                data[offsets[start] : offsets[end]],
                offsets[start + 1 : end + 1] - offsets[start],
            )
            for start, end in iter_batch_bounds(offsets, LATTICE_BYTES)
        ]
        ids_by_word = (
            pa.chunked_array(encoded_batches, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.codes)
        )
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[words.offsets]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text. Null and control ids are skipped; unknown ids and invalid UTF-8 become U+FFFD."""
        ids = pc.fill_null(id_lists.flatten(), self.start_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self._byte_ids[TERMINATOR])
        data, offsets = to_byte_buffer(self._surfaces.take(ids))
        list_offsets = lengths_to_offsets(
            pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
        )
        joined = to_binary_array(data, offsets[list_offsets])
        joined = pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )

    def _cut(self, data: np.ndarray, word_ends: np.ndarray) -> pa.Array:
        """Segment each of the words concatenated in ``data`` into a list of piece ids."""
        text = np.insert(data, word_ends, TERMINATOR)
        terminators = word_ends + np.arange(len(word_ends))
        starts, piece_ids = self._edges(text)
        ends = starts + self._lengths[piece_ids]
        # A position that no edge crosses lies on every path, so the segments between such boundaries are independent.
        is_boundary = _count_interval_coverage(starts + 1, ends, len(text)) == 0
        boundaries = np.flatnonzero(is_boundary)
        last_piece = self._relax(
            starts,
            ends,
            piece_ids,
            ends - boundaries[np.cumsum(is_boundary) - 1][starts],
            len(text),
        )

        on_path = np.zeros(len(text) + 1, bool)
        positions = boundaries[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
            positions = positions[~is_boundary[positions]]
        on_path[terminators + 1] = False
        piece_ends = np.flatnonzero(on_path)
        return to_list_array(
            last_piece[piece_ends],
            np.r_[0, np.searchsorted(piece_ends, terminators, "right")],
        )

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece occurrence, plus byte-fallback edges for uncovered bytes."""
        index = SuffixArray(text, int(self._lengths.max()))
        pattern_indices, starts = index.occurrences(
            *to_byte_buffer(self._surfaces.take(self._searched))
        )
        piece_ids = self._searched[pattern_indices]
        uncovered = np.flatnonzero(
            _count_interval_coverage(
                starts, starts + self._lengths[piece_ids], len(text)
            )[:-1]
            == 0
        )
        return (
            np.r_[starts, uncovered],
            np.r_[piece_ids, self._byte_ids[text[uncovered]]],
        )

    def _relax(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        piece_ids: np.ndarray,
        depths: np.ndarray,
        n_bytes: int,
    ) -> np.ndarray:
        """Return the last piece on the path to each position. ``depths`` holds each edge's end offset in its segment."""
        last_piece = np.full(n_bytes + 1, self.start_id, np.int32)
        levels = np.minimum(depths, _MAX_VECTORISED_BYTES + 1).astype(np.uint8)
        level_ends = np.cumsum(np.bincount(levels, minlength=_MAX_VECTORISED_BYTES + 2))
        *edges_by_level, deep_edges = np.split(
            np.argsort(levels, kind="stable"), level_ends[:-1]
        )
        for edges in filter(len, edges_by_level):
            codes, pairs = pd.factorize(
                last_piece[starts[edges]].astype(np.int64) * self.size
                + piece_ids[edges]
            )
            valid_edges = edges[self._may_follow(*np.divmod(pairs, self.size))[codes]]
            last_piece[ends[valid_edges]] = piece_ids[valid_edges]

        is_compatible = functools.cache(
            lambda left, right: self._may_follow(np.array([left]), np.array([right]))[0]
        )
        for edge in deep_edges[np.argsort(ends[deep_edges])]:
            if is_compatible(last_piece.item(starts[edge]), piece_ids.item(edge)):
                last_piece[ends[edge]] = piece_ids[edge]
        return last_piece

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check for each pair that both pieces are fully merged before any merge across their boundary would apply."""
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = self._first_state[left]
        right = self._first_state[right]
        while len(active):
            pairs = (
                self._rightmost[left].astype(np.int64) * self.size
                + self._leftmost[right]
            )
            pair_indices = np.searchsorted(self._pairs, pairs)
            cross_rank = np.where(
                self._pairs[pair_indices] == pairs,
                self._pair_ranks[pair_indices],
                _NO_MERGE_RANK,
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            merges_across = (cross_rank < left_rank) & (cross_rank <= right_rank)
            is_compatible[active[merges_across]] = False
            still_active = ~merges_across & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left_first = left_rank <= right_rank
            active = active[still_active]
            left = (left + left_first)[still_active]
            right = (right + ~left_first)[still_active]
        return is_compatible


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    It must be a BPE model with byte fallback and no text normalisation. Only the driver
    needs the file and the ``sentencepiece`` package.
    """
    return _read_model(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@functools.cache
def _read_model(model_file: str) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, byte_ids)) or min(model.bos_id(), model.eos_id()) < 0:
        raise ValueError(
            f"{model_file} lacks byte fallback, or ids for the start and end of a text"
        )
    surfaces = [b""] * model.get_piece_size()
    scores = {}
    for piece_id in range(len(surfaces)):
        if model.is_byte(piece_id):
            surfaces[piece_id] = bytes([byte_ids.index(piece_id)])
        elif model.is_unknown(piece_id):
            surfaces[piece_id] = model.decode([piece_id]).encode()
        elif not model.is_control(piece_id):
            surfaces[piece_id] = (
                model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            )
            scores[piece_id] = model.get_score(piece_id)
    vocabulary = Vocabulary(surfaces, scores, byte_ids, model.bos_id(), model.eos_id())

    normal_pieces = [surfaces[piece_id].decode() for piece_id in scores]
    probes = [
        _PROBE_TEXT,
        *map(
            "".join, itertools.pairwise(normal_pieces[:: len(normal_pieces) // 500 + 1])
        ),
    ]
    if vocabulary.encode(pa.array(probes)).to_pylist() != model.encode(
        probes, num_threads=1
    ):
        raise ValueError(
            f"{model_file} is not a byte-pair model that leaves text unnormalised"
        )
    return vocabulary


def _trace_merges(text: str, ranks: dict[str, int]) -> list[tuple[str, str, int]]:
    """Run BPE on ``text``, recording (first symbol, last symbol, next merge rank) before each merge and at the end."""
    symbols, history = list(text), []
    while True:
        candidates = [
            (ranks.get(a + b, _NO_MERGE_RANK), i)
            for i, (a, b) in enumerate(itertools.pairwise(symbols))
        ]
        rank, i = min(candidates, default=(_NO_MERGE_RANK, 0))
        history.append((symbols[0], symbols[-1], rank))
        if rank == _NO_MERGE_RANK:
            return history
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


def _count_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Count the half-open intervals that cover each position from 0 to ``n_bytes``."""
    return np.cumsum(
        np.bincount(starts, minlength=n_bytes + 1)
        - np.bincount(ends, minlength=n_bytes + 1)
    )


def _pretokenize(texts: pa.Array) -> TokenizedTexts:
    """Prepend a space to each non-empty text and split it before every run of spaces."""
    if pc.any(pc.match_substring_regex(texts, SPACE_MARK)).as_py():
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
    texts = pc.if_else(
        pc.equal(pc.binary_length(texts), 0),
        texts,
        pc.binary_replace_slice(texts, 0, 0, b" "),
    )
    data, offsets = to_byte_buffer(texts)
    is_start = np.append(data == ord(" "), False)
    is_start[1:] &= ~is_start[:-1]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    encoded = to_binary_array(data, starts).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
