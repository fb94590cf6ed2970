"""A suffix array over the words of a batch, for finding every occurrence of many short patterns."""

import numpy as np

from riverflow.llm.arrays import concat_ranges

# Terminates each word. UTF-8 never uses this byte, so no pattern matches across it.
TERMINATOR = 0xFF
_LIMB_BYTES = 8


def _limbs(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each position, including the end, into a uint64 that preserves lexicographic order."""
    padded = np.concatenate([data, np.full(_LIMB_BYTES, TERMINATOR, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=1).astype(np.uint64)


class SuffixArray:
    """The suffixes of terminated words, sorted by at least ``depth`` bytes or up to the word's end if sooner."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._limbs = _limbs(text)
        self.order = np.argsort(self._limbs[:-1])
        self._first_limbs = keys = self._limbs[self.order]
        word_ends = np.flatnonzero(text == TERMINATOR)
        bytes_to_word_end = np.repeat(
            word_ends, np.diff(word_ends, prepend=-1)
        ) - np.arange(len(text))

        # Break ties on the next eight bytes, for suffixes that have not reached the end of their word.
        indices = np.arange(len(text))
        tie_groups = np.zeros(len(text), np.int64)
        for prefix_len in range(_LIMB_BYTES, depth, _LIMB_BYTES):
            is_active = bytes_to_word_end[self.order[indices]] >= prefix_len
            indices = indices[is_active]
            tie_groups = tie_groups[is_active]
            keys = keys[is_active]
            if not len(indices):
                break
            tie_groups = np.cumsum(
                np.r_[
                    False, (tie_groups[1:] != tie_groups[:-1]) | (keys[1:] != keys[:-1])
                ]
            )
            keys = self._limbs[self.order[indices] + prefix_len]
            sort_order = np.lexsort((keys, tie_groups))
            self.order[indices], keys = (
                self.order[indices[sort_order]],
                keys[sort_order],
            )

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and position of every match of the non-empty patterns concatenated in ``data``."""
        limbs, lengths = _limbs(data), np.diff(offsets)
        low = np.zeros(len(lengths), np.int64)
        high = np.full(len(lengths), len(self.order))
        for prefix_len in range(0, lengths.max(initial=0), _LIMB_BYTES):
            active = np.flatnonzero((lengths > prefix_len) & (low < high))
            pad_bits = (
                8 * np.maximum(_LIMB_BYTES + prefix_len - lengths[active], 0)
            ).astype(np.uint64)
            pad_mask = (np.uint64(1) << pad_bits) - np.uint64(1)
            limb = limbs[offsets[active] + prefix_len]
            low[active] = self._bisect(
                low[active], high[active], prefix_len, limb & ~pad_mask
            )
            high[active] = self._bisect(
                low[active], high[active], prefix_len, (limb | pad_mask) + np.uint64(1)
            )
        return (
            np.repeat(np.arange(len(lengths)), high - low),
            self.order[concat_ranges(low, high - low)],
        )

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, prefix_len: int, keys: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each range whose suffix, after ``prefix_len`` bytes, is at least the key."""
        if not prefix_len:
            return np.searchsorted(self._first_limbs, keys)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_below = self._limbs[self.order[mid] + prefix_len] < keys[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
        return low
