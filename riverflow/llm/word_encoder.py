"""Byte-pair encoding (BPE) of lower-cased words with tiktoken, for the language model."""

import base64
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from riverflow.llm.arrays import (
    TokenizedTexts,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


class WordEncoder:
    """A BPE encoder for a tiktoken rank file, with token ids in lexicographic order after the end and start ids.

    The file is read on the driver only. It defaults to ``DEFAULT_RANKS_FILE`` in the directory given by the
    ``TOKENIZER_DIR`` environment variable.
    """

    end_id, start_id = 0, 1

    def __init__(self, ranks_file: str | None = None) -> None:
        with open(
            ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE),
            "rb",
        ) as lines:
            self._ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        tokens = sorted(self._ranks)
        self.size = len(tokens) + 2
        self._lengths = np.array([0, 0, *map(len, tokens)], np.int32)
        self._ids = np.zeros(
            max(self._ranks.values()) + 1, np.min_scalar_type(self.size - 1)
        )
        self._ids[[self._ranks[token] for token in tokens]] = np.arange(2, self.size)

    def start(self) -> Callable[[TokenizedTexts], pa.Array]:
        """Return a function that maps each text to a list of token ids, encoding each distinct word only once."""
        encoding = tiktoken.Encoding(
            "words", pat_str=" [^ ]*", mergeable_ranks=self._ranks, special_tokens={}
        )

        def encode(words: TokenizedTexts) -> pa.Array:
            data, offsets = to_byte_buffer(
                pc.binary_replace_slice(words.distinct, 0, 0, b" ")
            )
            ids = self._ids[encoding.encode_to_numpy(data.tobytes().decode())]
            ids_by_word = to_list_array(
                ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
            ).take(words.codes)
            return to_list_array(
                ids_by_word.values, ids_by_word.offsets.to_numpy()[words.offsets]
            )

        return encode
