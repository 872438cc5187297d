"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

:func:`split_into_pieces` encodes and splits the documents, :func:`assign_to_sequences` assigns each piece to a
sequence, and :func:`assemble_sequences` builds the padded sequences. Documents that fit in one context window
are never split.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from riskframe.llm.columns import doc_id, text_bytes
from riskframe.llm.runtime import Columns, rows_to_columns, map_groups, map_texts, save
from riskframe.llm.tokenizing import ENCODING_BATCH_BYTES, make_text_encoder

WINDOW = 4096
END_ID = 2
ID_TYPE = np.dtype("<u4")


def pack(
    docs: DataFrame,
    window: int = WINDOW,
    vocabulary: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Run the full packing pipeline on ``docs`` and return the output of :func:`assemble_sequences`."""
    return assemble_sequences(
        assign_to_sequences(
            split_into_pieces(docs, window, vocabulary, end_id), window
        ),
        window,
    )


def split_into_pieces(
    docs: DataFrame,
    window: int = WINDOW,
    vocabulary: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Encode each document, append ``end_id``, and split the token IDs into full windows and a remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers) and ``doc_tokens``. A null or empty text produces one piece containing only
    ``end_id``. Duplicate rows each produce their own pieces.
    """
    if window < 1:
        raise ValueError("A window holds at least one token")
    encode = make_text_encoder(docs.sparkSession, vocabulary)

    def split_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for document_id, encoded in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())
        ):
            token_ids = np.append(encoded.values.to_numpy(), end_id).astype(ID_TYPE)
            for start in range(0, len(token_ids), window):
                piece = token_ids[start : start + window]
                yield document_id, start, len(piece), piece.tobytes(), len(token_ids)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    texts = docs.select(doc_id(), text_bytes())
    return map_texts(
        texts,
        lambda batch: rows_to_columns(split_batch(batch)),
        schema,
        ENCODING_BATCH_BYTES,
    )


def assign_to_sequences(
    pieces: DataFrame, window: int = WINDOW, windows_per_shard: int = 2048
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``start`` and ``length``.

    Pieces are distributed evenly across shards of about ``windows_per_shard`` windows. Shards are packed
    independently, at a cost of about one partially filled window each. Pieces of equal length are ordered by
    ``doc_id`` and ``start``. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    """
    # Salt by row position to spread out even exact duplicates. Materialize to keep salts stable across task retries.
    salt = xxhash64(monotonically_increasing_id()).alias("draw")
    pieces = save(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("piece"), salt)
    )
    n_tokens, max_length = pieces.agg(
        F.sum("piece.length"), F.max("piece.length")
    ).first()
    if max_length is not None and max_length > window:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit a window of {window}"
        )
    n_shards = max(1, math.ceil((n_tokens or 0) / (window * windows_per_shard)))

    def pack_shard(shard: pa.Table) -> Columns:
        rows = shard["piece"].combine_chunks()
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        rows = rows.take(pc.sort_indices(rows, sort_keys=sort_keys))
        capacity_tree = WindowCapacityTree(window)
        window_ids, offsets = np.array(
            [capacity_tree.add(length) for length in rows.field("length").to_pylist()]
        ).T
        return rows, window_ids * n_shards + shard["shard"][0].as_py(), offsets

    shards = pieces.select("piece", pmod("draw", lit(n_shards)).alias("shard")).groupBy(
        "shard"
    )
    schema = f"{pieces.select('piece').schema.toDDL()}, sequence_id long, offset long"
    return map_groups(shards, pack_shard, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    assigned_pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces`` sorted by offset.

    Token IDs are padded to the window size unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    n_padding = when(bit_count("n_tokens") == 1, 0).otherwise(window - col("n_tokens"))
    padding = unhex(
        repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), n_padding.cast("int"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            concat(token_ids, padding).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


class WindowCapacityTree:
    """A segment tree that indexes one shard's windows by remaining capacity.

    Each node stores the largest remaining capacity of any window in its subtree, so finding the best-fit
    window for a piece takes ``O(log(window))`` time regardless of how many windows are open.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._n_leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._n_windows = 0

    def add(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fit window, opening a new one if none fits. Return the window ID and offset."""
        if self._largest[1] >= max(length, 1):
            capacity = self._tightest(max(length, 1))
            window_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            window_id = self._n_windows
            self._n_windows += 1
        if capacity > length:
            self._with_room[capacity - length].append(window_id)
            self._refresh(capacity - length)
        return window_id, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._n_leaves

    def _refresh(self, capacity: int) -> None:
        node = self._n_leaves + capacity
        self._largest[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
