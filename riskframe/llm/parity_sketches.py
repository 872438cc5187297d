"""Shingle sets, parity sketches and filtering bounds for an exact set-similarity join.

A sketch hash-partitions a set's shingles into blocks and XORs each block. When two sketches are compared, shared
shingles cancel out and each shingle unique to one set affects a single position. The Hamming distance between
the sketches is therefore at most the size of the sets' symmetric difference.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from riskframe.llm.words import (
    Words,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)


@dataclass(frozen=True)
class Similarity:
    """Match criterion: a Jaccard similarity of at least ``percent`` percent on ``shingle_words``-word shingles."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles have at least one word, and the percentage lies between 1 and 100"
            )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle of all its words. A text with no words yields none.
        """
        words = Words.split(texts, lower=True)
        starts = lengths_to_offsets(words.counts + self.shingle_words - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        shingles = ngram_hashes(padded, self.shingle_words)
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        sorted_hashes = (
            np.sort(shingles[start : start + n])
            for start, n in zip(starts.tolist(), counts.tolist())
        )
        return [hashes[run_starts(hashes)] for hashes in sorted_hashes]

    def links(self, intersection_size: int, union_size: int) -> bool:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * union_size

    def allowed_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two similar sets whose sizes sum to ``total_size``."""
        return (100 - self.percent) * total_size // (100 + self.percent)

    def bands(self, size: int) -> range:
        """Return the size bands a set is joined in. Each pair is compared in the band of its smaller set.

        Band ``b`` covers the sizes with bit length ``b``.
        """
        min_match_size = -(-size * self.percent // 100)
        return range(min_match_size.bit_length(), size.bit_length() + 1)

    def spare_blocks(self, band: int) -> int:
        """Return how many of its most frequent signatures a set may drop. Similar sets share more than this many."""
        return self._reach(2**band) // 5 + 8

    def signatures(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return join keys that each encode the index and value of one block of the set's sketch.

        Similar sets differ in at most ``_reach`` blocks. By the pigeonhole principle they share more than
        ``spare_blocks`` of their first ``_reach + spare_blocks + 1`` blocks, under any ordering that depends only on
        block index and contents. Blocks with the most shingles come first, as they are least likely to match by chance.
        """
        if not len(shingles):
            return np.empty(0, np.int64)
        min_overlap = self.spare_blocks(band) + 1
        blocks, block_sizes = _xor_into_blocks(
            shingles, shingles, self._reach(2**band) + min_overlap
        )
        prefix_ids = np.argsort(-block_sizes, kind="stable")[
            : self._reach(len(shingles)) + min_overlap
        ]
        return (
            blocks[prefix_ids] ^ mix64((64 * prefix_ids + band).view(np.uint64))
        ).view(np.int64)

    def bit_sketch(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Build a sketch in which each shingle flips one bit, sized so that few differences cancel out."""
        bits = np.uint64(1) << (shingles & np.uint64(63))
        return _xor_into_blocks(shingles, bits, self._reach(2**band) // 4 + 1)[0]

    def _reach(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any similar set."""
        return (100 - self.percent) * size // self.percent


def _xor_into_blocks(
    shingles: np.ndarray, values: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XOR and count of the values in each block. Blocks are ranges of the sorted shingle hashes."""
    block_ids = (shingles >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)
    block_sizes = np.bincount(block_ids.view(np.int64), minlength=n_blocks)
    prefix_xor = np.zeros(len(values) + 1, np.uint64)
    np.bitwise_xor.accumulate(values, out=prefix_xor[1:])
    boundary_xor = prefix_xor[lengths_to_offsets(block_sizes)]
    return boundary_xor[1:] ^ boundary_xor[:-1], block_sizes
