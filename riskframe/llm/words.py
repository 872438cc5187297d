"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from riskframe.llm.columns import WHITE_SPACE

SPACES = WHITE_SPACE.encode()
SPACES_AND_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` covers the word range ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    separators: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: Sequence[bytes], separators: bytes = SPACES, lower: bool = False
    ) -> Words:
        """Split UTF-8 texts on ASCII separators, which must include the space. ``lower`` lowercases A-Z only."""
        # The padding lets ``hashes`` read eight bytes from any word.
        data = b" ".join([b"", *texts, b" " * 8])
        in_word = np.frombuffer(data.translate(_word_byte_table(separators)), np.bool_)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[0::2] + 1
        bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts]), side="right"
        )
        return cls(
            data.lower() if lower else data,
            separators,
            starts,
            edges[1::2] - edges[0::2],
            bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = lengths_to_offsets(self.lengths), self.data.translate(
            None, self.separators
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary of distinct words."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return (
                mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
                + lengths.view(np.uint64) * _GOLDEN_RATIO_64
            )

        hashes = hash_chunks(self.starts, self.lengths)
        long_indices = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            mix64(
                hash_chunks(
                    self.starts[word_indices] + offsets,
                    self.lengths[word_indices] - offsets,
                )
            ),
        )
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each row across the given unsigned integer columns."""
    hashes = np.zeros(1, np.uint64)
    for column in columns:
        hashes = mix64(hashes + _GOLDEN_RATIO_64 + column)
    return hashes


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a hash of every complete n-gram of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        hashes *= _GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), np.bool_)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. Spans that are only adjacent are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, np.bool_)
    is_gap[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


@cache
def _word_byte_table(separators: bytes) -> bytes:
    return bytes(code not in separators for code in range(256))
