"""An FM-index over sequences of word IDs, with search vectorized across many texts.

The index stores neither the text nor a suffix array. It keeps only the Burrows-Wheeler transform (BWT) and each
suffix's document rank as wavelet trees, plus the longest common prefix (LCP) array used to shorten a failed match
(Ohlebusch, Gog and Kügel,
"Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text Indexes", 2010).
"""

from __future__ import annotations

import numpy as np

from riskframe.llm.words import lengths_to_offsets, concat_ranges

SEPARATOR = 0

_LANE_LENGTH = 256


class WaveletTree:
    """A sequence of small integers stored as one bit vector per bit level, in the pointerless wavelet matrix layout."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        self._above_all = int(values.max()) + 1
        for bit in reversed(range(self._above_all.bit_length())):
            is_set = (values >> bit & 1).astype(np.bool_)
            words = np.packbits(
                np.pad(is_set, (0, 64 - len(values) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(words))
            self._levels.append(
                (bit, words, ones_before, len(values) - ones_before[-1])
            )
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's occurrence count before its position, plus a constant per-symbol offset."""
        for bit, words, ones_before, n_zeros in self._levels:
            ones = _rank(words, ones_before, positions)
            positions = np.where(symbols >> bit & 1, n_zeros + ones, positions - ones)
        return positions

    def count_below(self, limits: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Count the values below each limit in the index range ``[spans[0], spans[1])``."""
        counts = np.zeros(len(limits), np.int64)
        limits = np.minimum(limits, self._above_all)
        for bit, words, ones_before, n_zeros in self._levels:
            ones = _rank(words, ones_before, spans)
            zeros, is_set = spans - ones, limits >> bit & 1
            counts += is_set * (zeros[1] - zeros[0])
            spans = np.where(is_set, n_zeros + ones, zeros)
        return counts


class FMIndex:
    """An index for checking whether patterns of up to ``max_depth`` symbols occur in a lower-ranked document.

    ``text`` holds passages of positive symbols, each terminated by ``SEPARATOR``, and ``doc_ranks`` gives the rank
    of each symbol's document. Suffixes only need to be sorted by their first ``max_depth`` symbols.
    """

    def __init__(self, text: np.ndarray, doc_ranks: np.ndarray, max_depth: int) -> None:
        suffix_array, self._common = _sort_suffixes(text, max_depth)
        self._depth = max_depth
        self._all_rows = np.array([[0], [len(text)]])
        self._enclosing = _lcp_intervals(self._common)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._ranks = WaveletTree(doc_ranks[suffix_array])
        bucket_starts = lengths_to_offsets(np.bincount(text))
        alphabet = np.arange(len(bucket_starts))
        self._shift = bucket_starts - self._transform.descend(
            alphabet, np.zeros_like(alphabet)
        )

    def matching_statistics(
        self, text: np.ndarray, doc_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position, capped at ``max_depth``.

        ``text`` has the same format as the indexed text. Its passages are split into overlapping lanes that are
        scanned right to left in lockstep. Each lane extends its match by one backward search step if possible,
        and otherwise truncates it from the right.
        """
        text = np.minimum(text, len(self._shift) - 1)
        ends = np.flatnonzero(text == SEPARATOR)
        starts = np.append(0, ends[:-1] + 1)
        n_lanes = -((starts - ends) // _LANE_LENGTH)
        stops = np.repeat(starts, n_lanes) + _LANE_LENGTH * concat_ranges(0, n_lanes)
        pos = np.minimum(
            stops + _LANE_LENGTH + self._depth - 1, np.repeat(ends, n_lanes)
        )
        lengths = np.zeros_like(pos)
        intervals = np.repeat(self._all_rows, len(pos), axis=1)
        statistics = np.zeros(len(text), np.int32)

        while len(pos):
            symbols = text[pos - 1]
            extended = (
                self._transform.descend(symbols, intervals) + self._shift[symbols]
            )
            matched = self._ranks.count_below(doc_ranks[pos - 1], extended) > 0
            pos = pos - (matched | (lengths == 0))
            intervals = np.where(matched, extended, intervals)
            lengths = lengths + matched
            matched_in_lane = matched & (pos < stops + _LANE_LENGTH)
            statistics[pos[matched_in_lane]] = lengths[matched_in_lane]

            intervals, lengths = self._shorten(intervals, lengths, matched)
            active = pos > stops
            pos = pos[active]
            stops = stops[active]
            lengths = lengths[active]
            intervals = intervals.compress(active, 1)
        return statistics

    def _shorten(
        self, intervals: np.ndarray, lengths: np.ndarray, matched: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Truncate failed matches to their parent LCP interval, and maximum-length matches by one symbol."""
        boundary = np.where(
            self._common[intervals[0]] >= self._common[intervals[1]],
            intervals[0],
            intervals[1],
        )
        parent_lengths = self._common[boundary]
        lengths = np.where(
            matched, np.minimum(lengths, self._depth - 1), parent_lengths
        )
        return (
            np.where(
                lengths == parent_lengths,
                self._enclosing.take(boundary, axis=1),
                intervals,
            ),
            lengths,
        )


def _rank(
    words: np.ndarray, ones_before: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word = positions >> 6
    return ones_before.take(word) + np.bitwise_count(
        words.take(word) & (~(-1 << (positions & 63))).view(np.uint64)
    )


def _sort_suffixes(text: np.ndarray, max_depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and its LCP array capped at ``max_depth``."""
    size = len(text)
    # Distinct sentinels stop every comparison at the end of the text.
    sentinels = np.arange(2 * max_depth, dtype=np.int32)
    ranks = [np.concatenate([text + len(sentinels), sentinels], dtype=np.int32)]
    suffix_array = np.argsort(text)
    while (width := 2 ** (len(ranks) - 1)) < max_depth:
        pairs = (
            ranks[-1][:size].astype(np.int64) << 32 | ranks[-1][width : width + size]
        )
        suffix_array = np.argsort(pairs)
        ranks.append(ranks[-1].copy())
        ranks[-1][suffix_array] = len(sentinels) + np.cumsum(
            np.diff(pairs[suffix_array], prepend=-1) != 0
        )

    lcp = np.zeros(size - 1, np.int32)
    for level in reversed(range(len(ranks))):
        lcp += (
            ranks[level][suffix_array[:-1] + lcp]
            == ranks[level][suffix_array[1:] + lcp]
        ) * np.int32(2**level)
    return suffix_array, np.pad(np.minimum(lcp, max_depth), 1).astype(
        np.min_scalar_type(max_depth)
    )


def _lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return, for each boundary between adjacent suffixes, the interval of all suffixes with their common prefix."""
    intervals = np.repeat(np.array([[0], [len(lcp) - 1]], np.int32), len(lcp), axis=1)
    for length in np.flatnonzero(np.bincount(lcp))[1:]:
        boundaries = np.flatnonzero(lcp == length)
        shorter = np.flatnonzero(lcp < length)
        next_shorter = np.searchsorted(shorter, boundaries)
        intervals[:, boundaries] = shorter[next_shorter - 1], shorter[next_shorter]
    return intervals
