"""Vectorized hashing of characters, words and word shingles over batches of texts."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

SPACE = ord(" ")
CODE_POINT_BITS = 21


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(
        np.r_[True, sorted_values[1:] != sorted_values[:-1]][: len(sorted_values)]
    )
    return starts, np.diff(starts, append=len(sorted_values))


def count_unique_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts, counts = find_runs(sorted_values)
    return sorted_values[starts], counts


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array with a space around each text, and those spaces' offsets."""
    joined = " ".join(["", *texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), np.cumsum(
        [0, *(len(text) + 1 for text in texts)]
    )


@cache
def in_categories(initials: str) -> np.ndarray:
    """Return a mask of the code points whose Unicode category starts with one of ``initials``."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in initials for category in categories), bool)


class WordSpans:
    """Word spans (runs of ``word_mask``) in ``to_code_points`` output, each with a ``text_no``."""

    def __init__(
        self, code_points: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ):
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        self._before = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.per_text = np.diff(np.searchsorted(self._before, text_offsets))
        self.text_no = np.repeat(np.arange(len(self.per_text)), self.per_text)
        starts = np.r_[0, self._before]
        positions = np.arange(len(code_points)) - np.repeat(
            starts, np.diff(starts, append=len(code_points))
        )
        self._sums = np.cumsum(mix_hash64(positions << CODE_POINT_BITS | code_points))

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, truncated to ``prefix_length`` characters if given."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return self._sums[self._before + lengths] - self._sums[self._before]

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted distinct hashes of each text's ``width``-word shingles.

        A text with fewer words uses all of them as a single shingle.
        """
        word_hashes = np.r_[self.hashes(), np.zeros(width, np.uint64)]
        remaining = np.cumsum(self.per_text)[self.text_no] - np.arange(
            len(self.text_no)
        )
        shingles = np.zeros(len(remaining), np.uint64)
        for offset in range(width):
            shingles = mix_hash64(
                shingles
                + word_hashes[offset : offset + len(remaining)] * (remaining > offset)
            )
        is_complete = remaining >= np.minimum(self.per_text, width)[self.text_no]
        counts = np.bincount(self.text_no[is_complete], minlength=len(self.per_text))
        hashes_by_text = np.split(
            shingles[is_complete].view(np.int64), np.cumsum(counts)[:-1]
        )
        return [_distinct(hashes) for hashes in hashes_by_text]


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
