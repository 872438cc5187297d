"""Substring deduplication: remove long passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so text is sharded by content. A window's *anchor*
is its minimizer, the minimum hash of its n-grams. Identical windows have the same anchor, so a passage is only
sent to the shard of its anchors, and text with unique anchors is skipped. Each shard indexes its passages,
computes their matching statistics against earlier documents and emits the matches that are at least a window long.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskframe.llm.columns import doc_id, fingerprint, row_key, text_bytes
from riskframe.llm.fm_index import SEPARATOR, FMIndex
from riskframe.llm.runtime import (
    Columns,
    rows_to_columns,
    map_groups,
    map_texts,
    save,
    hint_shuffle_hash,
)
from riskframe.llm.words import (
    Words,
    ngram_hashes,
    merge_spans,
    concat_ranges,
    run_starts,
)
from riskframe.sources.folders import temporary_folder

WINDOW = 50

# Neighbouring anchors share a shard if they are assigned to the same chunk of this many windows of a text. This
# keeps a long duplicate in a few passages while bounding how much of it a single shard receives.
_CHUNK_SIZE = 1024
_SKEWED_CHUNK_SIZE = 64
_SPANS = "array<struct<start:long,end:long>>"


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW, shard_words: int = 2**19, crowd: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the deduplicated ``text`` and the removed word ``spans`` per row.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a smaller id.
    Duplicates within a document or between rows with the same id are kept, and rows with a null id are excluded
    from matching. The remaining words are joined with single spaces. ``shard_words`` and ``crowd`` only affect
    performance; see :func:`find_duplicate_spans`.
    """

    def remove_spans(batch: pa.RecordBatch) -> Iterator[tuple]:
        for document_id, text, spans in zip(
            *(batch[name].to_pylist() for name in ("doc_id", "text", "spans"))
        ):
            words = text.split()
            kept_words = []
            removed_spans = []
            prev_end = 0
            for span in spans or ():
                if not removed_spans or span["start"] > prev_end:
                    kept_words += words[prev_end : span["start"]]
                    removed_spans.append(span)
                prev_end = removed_spans[-1]["end"] = max(prev_end, span["end"])
            kept_words += words[prev_end:]
            yield document_id, len(words), len(words) - len(kept_words), b" ".join(
                kept_words
            ), removed_spans

    spans = find_duplicate_spans(docs, window, shard_words, crowd)
    rows = docs.select(row_key(), doc_id(), text_bytes()).join(
        hint_shuffle_hash(spans), "key", "left"
    )
    schema = f"doc_id long, n_words long, n_removed long, text binary, spans {_SPANS}"
    cleaned = map_texts(
        rows, lambda batch: rows_to_columns(remove_spans(batch)), schema
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW, shard_words: int = 2**19, crowd: int = 128
) -> DataFrame:
    """Return the row ``key`` and the sorted, possibly overlapping ``spans`` of each document with duplicate text.

    ``crowd`` is the skew threshold: an anchor with more occurrences would overload its shard. Its passages are
    repartitioned with full windows as anchors, which trims their unique ends so that they deduplicate to a few
    distinct passages. Each shard holds about ``shard_words`` words.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    full_texts = docs.select(
        row_key(), doc_id(), lit(0).cast("long").alias("start"), text_bytes()
    ).dropna()
    with temporary_folder(docs.sparkSession, "passages") as folder:
        partitioned = _partition_passages(
            full_texts, window, math.ceil(window * 3 / 8), _CHUNK_SIZE, crowd, folder
        )
        repartitioned = _partition_passages(
            partitioned.filter("home IS NULL"),
            window,
            window,
            _SKEWED_CHUNK_SIZE,
            None,
            folder,
        )
        passages = partitioned.filter("home IS NOT NULL").union(repartitioned)

        distinct_passages = passages.groupBy("home", "content", "n_words", "text").agg(
            F.min("doc_id").alias("first_id")
        )
        matches = save(
            _search_shards(save(distinct_passages, folder), window, shard_words), folder
        )

        # If an earlier document has an identical passage, the entire passage is a duplicate.
        full_span = array(struct(lit(0), "n_words")).cast(_SPANS)
        relative_spans = when(col("doc_id") > col("first_id"), full_span).otherwise(
            col("intervals")
        )
        span = struct(
            *(
                (col("start") + col("within")[field]).alias(field)
                for field in ("start", "end")
            )
        )
        return save(
            passages.join(matches, ["home", "content"])
            .select("key", "start", explode(relative_spans).alias("within"))
            .groupBy("key")
            .agg(sort_array(collect_set(span)).alias("spans"))
        )


def _partition_passages(
    texts: DataFrame,
    window: int,
    anchor_words: int,
    chunk_size: int,
    crowd: int | None,
    folder: str,
) -> DataFrame:
    """Extract passages with repeated anchors and assign the same partition key, ``home``, to those sharing an anchor.

    A text is identified by its document's ``key`` and its ``start`` offset. Skewed anchors get a null ``home``.
    """
    with temporary_folder(texts.sparkSession, "anchors") as anchor_folder:
        schema = "key binary, start long, anchor long, first int, last int"
        keyed_texts = texts.select("key", "start", "text")
        anchors = save(
            map_texts(
                keyed_texts,
                lambda batch: _anchor_runs(batch, window, anchor_words),
                schema,
            ),
            anchor_folder,
        )
        chunk_hash = xxhash64("key", floor((col("start") + col("first")) / chunk_size))
        within_skew_limit = lit(True) if crowd is None else col("n_runs") <= crowd
        partition_keys = (
            anchors.groupBy("anchor")
            .agg(F.min(chunk_hash).alias("home"), count("*").alias("n_runs"))
            .filter("n_runs > 1")
            .select("anchor", when(within_skew_limit, col("home")).alias("home"))
        )
        runs = (
            anchors.join(save(partition_keys, anchor_folder), "anchor")
            .groupBy("key", "start")
            .agg(sort_array(collect_set(struct("first", "last", "home"))).alias("runs"))
        )
        runs = hint_shuffle_hash(save(runs, anchor_folder))
        candidates = texts.select("key", "doc_id", "start", "text").join(
            runs, ["key", "start"]
        )
        schema = (
            "key binary, doc_id long, start long, n_words long, home long, text binary"
        )
        passages = map_texts(
            candidates,
            lambda batch: rows_to_columns(_extract_passages(batch, window)),
            schema,
        )
        return save(passages.withColumn("content", fingerprint(col("text"))), folder)


def _anchor_runs(batch: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    """Return the runs of consecutive windows, ``first`` to ``last``, that share an anchor."""
    words = Words.split(batch["text"].to_pylist())
    min_hashes = ngram_hashes(words.hashes(), anchor_words)
    width = 1
    while step := min(width, window - anchor_words + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    n_windows = np.maximum(words.counts - window + 1, 0)
    rows = np.repeat(np.arange(len(n_windows)), n_windows)
    positions = concat_ranges(0, n_windows)
    anchors = min_hashes[words.bounds[rows] + positions]
    first_indices = run_starts(rows, anchors)
    last_indices = np.append(first_indices, len(anchors))[1:] - 1
    key_columns = (batch[name].take(rows[first_indices]) for name in ("key", "start"))
    return (
        *key_columns,
        anchors[first_indices].view(np.int64),
        positions[first_indices].astype(np.int32),
        positions[last_indices].astype(np.int32),
    )


def _extract_passages(batch: pa.RecordBatch, window: int) -> Iterator[tuple]:
    for row in batch.to_pylist():
        words, merged = row["text"].split(), []
        for run in row["runs"]:
            if merged and (merged[-1]["last"] + 1, merged[-1]["home"]) == (
                run["first"],
                run["home"],
            ):
                merged[-1]["last"] = run["last"]
            else:
                merged.append(run)
        for run in merged:
            passage = words[run["first"] : run["last"] + window]
            yield row["key"], row["doc_id"], row["start"] + run["first"], len(
                passage
            ), run["home"], b" ".join(passage)


def _search_shards(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Find the ``intervals`` of each distinct passage that occur in a document with an id below its ``first_id``."""

    def search(shard: pa.Table) -> Columns:
        words = Words.split(shard["text"].to_pylist())
        text = np.insert(words.numbered()[0] + 1, words.bounds[1:], SEPARATOR)
        ranks = np.repeat(
            np.unique(shard["first_id"], return_inverse=True)[1].astype(np.int32),
            words.counts + 1,
        )
        match_starts = np.flatnonzero(
            FMIndex(text, ranks, window).matching_statistics(text, ranks) >= window
        )

        starts, ends = merge_spans(match_starts, match_starts + window)
        passage_starts = words.bounds + np.arange(len(words.bounds))
        bounds = np.searchsorted(starts, passage_starts)
        base_offsets = np.repeat(passage_starts[:-1], np.diff(bounds))
        intervals = pa.StructArray.from_arrays(
            [starts - base_offsets, ends - base_offsets], ["start", "end"]
        )
        key_columns = (
            shard[name].combine_chunks() for name in ("home", "content", "first_id")
        )
        return *key_columns, pa.ListArray.from_arrays(bounds, intervals)

    n_shards = max(
        1, math.ceil((passages.agg(F.sum("n_words")).first()[0] or 0) / shard_words)
    )
    shards = passages.withColumn("shard", pmod("home", lit(n_shards))).groupBy("shard")
    return map_groups(
        shards, search, f"home long, content binary, first_id long, intervals {_SPANS}"
    )
