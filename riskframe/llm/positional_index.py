"""A positional inverted index of a corpus, with phrase and proximity search.

The index is a table of *segments*, each holding the term dictionary and postings for a few megabytes of
whole documents. This keeps posting lists short even for frequent terms, and neither indexing nor
searching needs a shuffle. Words are runs of ASCII letters, digits and non-ASCII characters, and are
matched exactly after ASCII lowercasing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    concat_ws,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from riskframe.llm.columns import doc_id, row_key, text_bytes
from riskframe.llm.runtime import (
    Columns,
    map_partitions,
    map_texts,
    save,
    slice_by_size,
)
from riskframe.llm.words import (
    SPACES_AND_PUNCTUATION,
    Words,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)
from riskframe.operators.columns import union_all

SEGMENT_BYTES = 4 * 2**20
QUERY_BLOCK_BYTES = 2 * 2**20

_SEGMENT_SCHEMA = "doc_ids array<long>, keys array<binary>, doc_words array<long>, terms binary, frequencies binary, positions binary"
_STORAGE_DTYPE = np.dtype("<u4")
# Postings are encoded as term_id * _STRIDE + position, so sorting makes each posting list contiguous.
_STRIDE = 2**32
_CANDIDATE_BATCH_SIZE = 2**19


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the index segments for a corpus. Store them as a regular table and append segments for new documents."""

    def build_segment(batch: pa.RecordBatch) -> Columns:
        words = Words.split(
            batch["text"].to_pylist(), SPACES_AND_PUNCTUATION, lower=True
        )
        term_ids, terms = words.numbered()
        postings = np.sort(
            term_ids.astype(np.int64) * _STRIDE + np.arange(len(term_ids))
        )
        row = (
            batch["doc_id"].to_pylist(),
            batch["key"].to_pylist(),
            words.counts,
            b" ".join(terms.to_numpy(zero_copy_only=False)),
            np.bincount(term_ids).astype(_STORAGE_DTYPE).tobytes(),
            (postings % _STRIDE).astype(_STORAGE_DTYPE).tobytes(),
        )
        return [[value] for value in row]

    return map_texts(
        docs.select(doc_id(), row_key(), text_bytes()),
        build_segment,
        _SEGMENT_SCHEMA,
        segment_bytes,
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_id``, row ``key`` and ``n_words`` of every indexed row."""
    return index.select(inline(arrays_zip("doc_ids", "keys", "doc_words"))).toDF(
        "doc_id", "key", "n_words"
    )


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int | None = None,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Search the index for phrases from ``items`` (``item_id``, ``text``).

    Each run of ``window`` consecutive words in an item is a phrase. The whole item is used if it is shorter or no
    window is given, and items with no words are skipped. A phrase's words must occur in order, with at most ``slop``
    intervening words in total. Returns ``doc_id``, ``key``, ``item_id`` and the half-open word span from ``start``
    to ``end``. Most overlapping matches of an item are merged; the union of the spans covers exactly the matches.

    Items are split by size into blocks of about ``block_bytes``. Each block is broadcast and needs one index scan.
    """
    if slop < 0 or (window is not None and window < 1):
        raise ValueError("A window has at least one word, and the slop is not negative")
    items = items.select("item_id", text_bytes()).distinct()
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = max(1, math.ceil(n_bytes / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return union_all(
        [
            _search(index, items.filter(block_id == i), window, slop)
            for i in range(n_blocks)
        ]
    )


def _search(
    index: DataFrame, items: DataFrame, window: int | None, slop: int
) -> DataFrame:
    broadcast_phrases = index.sparkSession.sparkContext.broadcast(
        _Phrases.of(items.toArrow(), window)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from _Segment(**batch.slice(row, 1).to_pylist()[0]).search(
                    broadcast_phrases.value, slop
                )

    schema = f"doc_id long, key binary, item_id {items.schema['item_id'].dataType.simpleString()}, start long, end long"
    try:
        return save(map_partitions(index, search_partition, schema))
    finally:
        broadcast_phrases.destroy()


@dataclass(frozen=True)
class _Phrases:
    """Query phrases. Phrase ``i`` is ``words[starts[i] : starts[i] + lengths[i]]`` and belongs to item ``items[i]``."""

    item_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int | None) -> _Phrases:
        words = Words.split(
            items["text"].to_pylist(), SPACES_AND_PUNCTUATION, lower=True
        )
        term_ids, terms = words.numbered()
        lengths = words.counts if window is None else np.minimum(words.counts, window)
        n_phrases = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_idx = np.repeat(np.arange(len(items)), n_phrases)
        starts = concat_ranges(words.bounds[:-1], n_phrases)
        return cls(
            items["item_id"].combine_chunks(),
            terms,
            term_ids,
            item_idx,
            starts,
            lengths[item_idx],
        )


class _Segment:
    """One index row, deserialized for searching. Positions are relative to the segment, not to each document."""

    def __init__(
        self,
        doc_ids: list,
        keys: list,
        doc_words: list,
        terms: bytes,
        frequencies: bytes,
        positions: bytes,
    ) -> None:
        self._doc_ids = pa.array(doc_ids, pa.int64())
        self._keys = pa.array(keys, pa.binary())
        self._doc_starts = lengths_to_offsets(doc_words)
        self._terms = Words.split([terms]).strings()
        self._frequencies = np.frombuffer(frequencies, _STORAGE_DTYPE).astype(np.int64)
        self._list_starts = lengths_to_offsets(self._frequencies)
        self._positions = np.frombuffer(positions, _STORAGE_DTYPE)
        postings = (
            np.repeat(np.arange(len(self._terms)) * _STRIDE, self._frequencies)
            + self._positions
        )
        self._postings = np.append(postings, (len(self._terms) + 1) * _STRIDE)

    def search(self, phrases: _Phrases, slop: int) -> Iterator[Columns]:
        """Yield this segment's results for :func:`find_matches`, processing candidates in bounded batches."""
        segment_to_query = (
            pc.index_in(self._terms, phrases.terms).fill_null(-1).to_numpy()
        )
        query_to_segment = np.full(len(phrases.terms), -1)
        query_to_segment[segment_to_query[segment_to_query >= 0]] = np.flatnonzero(
            segment_to_query >= 0
        )
        term_ids = query_to_segment[phrases.words]
        missing_cumsum = lengths_to_offsets(term_ids < 0)
        has_all_terms = (
            missing_cumsum[phrases.starts + phrases.lengths]
            == missing_cumsum[phrases.starts]
        )

        for length in np.unique(phrases.lengths[has_all_terms]):
            candidates = np.flatnonzero(has_all_terms & (phrases.lengths == length))
            terms = term_ids[phrases.starts[candidates, None] + np.arange(length)]
            for batch in slice_by_size(
                self._frequencies[terms].min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
            ):
                phrase_idx, starts, ends = self._occurrences(terms[batch], slop)
                yield self._spans(
                    phrases.item_ids,
                    phrases.items[candidates[batch][phrase_idx]],
                    starts,
                    ends,
                )

    def _occurrences(
        self, terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect each phrase's posting lists, rarest term first, after subtracting each term's offset."""
        rarest_first = np.argsort(self._frequencies[terms], axis=1, kind="stable").T
        rarest = terms[np.arange(len(terms)), rarest_first[0]]
        phrase_idx = np.repeat(np.arange(len(terms)), self._frequencies[rarest])
        starts = (
            self._positions[
                concat_ranges(self._list_starts[rarest], self._frequencies[rarest])
            ]
            - rarest_first[0][phrase_idx]
        )
        for offsets in rarest_first[1:]:
            expected = starts + offsets[phrase_idx]
            in_range = (
                self._next_position(
                    terms[phrase_idx, offsets[phrase_idx]], expected - slop
                )
                <= expected + slop
            )
            phrase_idx = phrase_idx[in_range]
            starts = starts[in_range]
        if slop:
            candidate_starts = starts[:, None] - np.arange(slop + 1)
            return self._in_order(
                terms, np.repeat(phrase_idx, slop + 1), candidate_starts.ravel(), slop
            )
        return phrase_idx, starts, starts + terms.shape[1]

    def _in_order(
        self, terms: np.ndarray, phrase_idx: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidates whose terms occur in order from their start within ``slop``, with their earliest end."""
        ends = starts
        for offset in range(terms.shape[1]):
            ends = self._next_position(terms[phrase_idx, offset], ends) + 1
            within_slop = ends - starts <= offset + 1 + (slop if offset else 0)
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop]
        return phrase_idx, starts, ends

    def _next_position(
        self, terms: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value far past the segment if none."""
        bases = terms * _STRIDE
        return (
            self._postings[
                np.searchsorted(self._postings, bases + np.maximum(min_positions, 0))
            ]
            - bases
        )

    def _spans(
        self,
        item_ids: pa.Array,
        item_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Columns:
        in_one_document = (
            ends
            <= self._doc_starts[np.searchsorted(self._doc_starts, starts, side="right")]
        )
        bases = item_idx[in_one_document] * _STRIDE
        starts, ends = merge_spans(
            bases + starts[in_one_document], bases + ends[in_one_document]
        )
        item_idx = starts // _STRIDE
        starts = starts % _STRIDE
        ends = ends % _STRIDE
        doc_idx = np.searchsorted(self._doc_starts, starts, side="right") - 1
        doc_offsets = self._doc_starts[doc_idx]
        doc_columns = self._doc_ids.take(doc_idx), self._keys.take(doc_idx)
        return (
            *doc_columns,
            item_ids.take(item_idx),
            starts - doc_offsets,
            ends - doc_offsets,
        )
