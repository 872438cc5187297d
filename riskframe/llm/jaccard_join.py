"""An exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Each document is sketched per size band, and the blocks of its sketch become join keys.
2. The pigeonhole join matches documents that share one of their rarer blocks. Matches are stored as
   *candidate groups*, with one edge per document and block instead of one per pair.
3. Within a group, pairs are pruned by the Hamming distance of their bit sketches, and the rest are verified on
   their shingle sets. Identical texts are verified once, and large groups are partitioned into bounded-size tiles.
4. A group connected only transitively through shared blocks is split again on the blocks that span multiple
   clusters, so that distant members are never compared.

No similar pair is missed. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskframe.llm.columns import doc_id, fingerprint, row_key, text, text_bytes
from riskframe.llm.components import connected_components
from riskframe.llm.parity_sketches import Similarity
from riskframe.llm.runtime import (
    Columns,
    rows_to_columns,
    map_groups,
    map_texts,
    save,
    hint_shuffle_hash,
)
from riskframe.operators.columns import union_all
from riskframe.sources.folders import temporary_folder

TEXTS_PER_CHUNK = 256

# When sizing chunks, a text's weight increases by one for each multiple of this many bytes.
_BYTES_PER_TEXT = 16 * 2**10
_N_BANDS = 33
# Each chunk outside a group's largest cluster replicates the group once. Above this limit, splitting it is cheaper.
_MAX_OPEN_CHUNKS = 16


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    texts_per_chunk: int = TEXTS_PER_CHUNK,
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size``, ``class_key`` and ``key`` for each row.
    ``component_id`` is the minimum ID in the row's connected component, including its own. Rows with null IDs form
    edges but never supply a component ID. A text without words matches nothing, not even an identical text, and has
    a null ``class_key``. The cost for a dense cluster or a chain of near-duplicates is linear in its size, plus the
    cost of comparing a dense cluster with texts that share its blocks but do not match it.
    """
    with temporary_folder(docs.sparkSession, "jaccard") as folder:
        rows, candidates = _find_candidates(docs, similarity, folder)
        roots = save(
            _find_verified_components(
                candidates, similarity, texts_per_chunk, folder
            ).toDF("text_key", "root"),
            folder,
        )
        class_key = when(col("n_shingles") > 0, coalesce("root", "text_key")).alias(
            "class_key"
        )
        clustered = save(
            rows.join(roots, "text_key", "left").select(
                "doc_id", "n_shingles", class_key, "key"
            )
        )
    clusters = clustered.groupBy("class_key").agg(
        F.min("doc_id").alias("least_id"), count("*").alias("size")
    )
    return clustered.join(
        save(clusters.filter("size > 1")), "class_key", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("least_id", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        "class_key",
        "key",
    )


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    texts_per_chunk: int = TEXTS_PER_CHUNK,
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id``, ``other_id``, ``n_shared`` and ``n_either``.

    The counts are the intersection and union sizes of the shingle sets. Each text is represented by its minimum ID.
    Output size is quadratic in the size of a near-duplicate cluster, unlike :func:`cluster_near_duplicates`.
    """

    def find_pairs(tile: pa.Table) -> Iterator[tuple]:
        ids = tile["doc_id"].to_pylist()
        for left, right, n_shared, n_union in _Tile(tile, similarity).links():
            yield *sorted(
                (ids[left], ids[right]), key=lambda value: (value is None, value)
            ), n_shared, n_union

    with temporary_folder(docs.sparkSession, "jaccard") as folder:
        _, candidates = _find_candidates(docs, similarity, folder)
        tiles = _tiles(
            _assign_chunks(candidates, lit(False), texts_per_chunk, folder),
            _chunk_range("n_chunks"),
        )
        schema = "doc_id long, other_id long, n_shared long, n_either long"
        return save(
            map_groups(tiles, lambda tile: rows_to_columns(find_pairs(tile)), schema)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate documents, keeping one row with the minimum ID per cluster and all rows without words."""
    clustered = save(
        cluster_near_duplicates(docs, similarity).filter("component_size > 1")
    )
    order = struct(col("doc_id").isNull(), "doc_id", "key")
    canonical = (
        clustered.groupBy("class_key")
        .agg(min_by("key", order).alias("key"))
        .selectExpr("key", "true AS wins")
    )
    key_status = save(
        clustered.groupBy("key")
        .agg(count("*").alias("n_rows"))
        .join(canonical, "key", "left")
    )

    rows = docs.select(row_key(), struct("*").alias("document"))
    deduplicated = rows.join(
        hint_shuffle_hash(key_status.filter("wins IS NULL OR n_rows > 1")),
        "key",
        "left_anti",
    )
    repeated_canonical = key_status.filter("wins AND n_rows > 1")
    if not repeated_canonical.isEmpty():
        deduplicated = deduplicated.union(
            rows.join(repeated_canonical, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("document.*")


def _find_candidates(
    docs: DataFrame, similarity: Similarity, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return all rows without their text, and the distinct candidate texts with their ``group``."""
    keyed = docs.select(
        doc_id(), row_key(), fingerprint(text()).alias("text_key"), text_bytes()
    )
    with temporary_folder(docs.sparkSession, "sketches") as sketch_folder:
        sketches = save(_build_sketches(keyed, similarity), sketch_folder)
        rows = save(
            sketches.filter("is_own_band").select(
                "doc_id", "key", "text_key", "n_shingles"
            ),
            folder,
        )
        rare_blocks = _select_rare_blocks(sketches, similarity, sketch_folder)
        min_nodes = save(
            rare_blocks.groupBy("signature").agg(F.min("node").alias("least")),
            sketch_folder,
        )
        groups = connected_components(
            rare_blocks.join(min_nodes, "signature").select("node", "least")
        )
    candidates = (
        keyed.select(_node_id(), "doc_id", "text")
        .join(hint_shuffle_hash(groups.toDF("node", "group")), "node")
        .groupBy("group", "text")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("text_key", fingerprint(col("text")))
    )
    return rows, save(candidates, folder)


def _node_id() -> Column:
    """Hash ``key`` to a compact node ID. A collision only puts the rows in the same candidate group."""
    return xxhash64("key").alias("node")


def _build_sketches(keyed: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per document and band, with its sketch signatures."""

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        id_rows = zip(
            *(batch[name].to_pylist() for name in ("doc_id", "key", "text_key"))
        )
        for ids, shingles in zip(
            id_rows, similarity.shingle_sets(batch["text"].to_pylist())
        ):
            bands = similarity.bands(len(shingles))
            for band in bands:
                yield *ids, len(shingles), band, band == bands[
                    -1
                ], similarity.signatures(shingles, band)

    id_schema = "doc_id long, key binary, text_key binary"
    schema = f"{id_schema}, n_shingles long, band int, is_own_band boolean, signatures array<long>"
    return map_texts(keyed, lambda batch: rows_to_columns(sketch_batch(batch)), schema)


def _select_rare_blocks(
    sketches: DataFrame, similarity: Similarity, folder: str
) -> DataFrame:
    """Return (``signature``, ``node``) rows for the pigeonhole join. Any two similar documents share a signature.

    Each document's most frequent blocks are skipped, up to the number its band allows. A document that shares
    only a header or a quotation with others has no blocks left and is filtered out.
    """
    blocks = sketches.select(_node_id(), "band", "signatures").select(
        "node", "band", explode("signatures").alias("signature")
    )
    shared = save(
        blocks.groupBy("signature")
        .agg(count("*").alias("n_holders"))
        .filter("n_holders > 1"),
        folder,
    )
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("n_holders"), "signature"
    )
    n_to_skip = get(
        lit([similarity.spare_blocks(band) for band in range(_N_BANDS)]), col("band")
    )
    return save(
        blocks.join(hint_shuffle_hash(shared), "signature")
        .withColumn("rank", dense_rank().over(frequency_window))
        .filter(col("rank") > n_to_skip)
        .select("signature", "node"),
        folder,
    )


def _find_verified_components(
    candidates: DataFrame, similarity: Similarity, texts_per_chunk: int, folder: str
) -> DataFrame:
    """Return the connected components of verified pairs as ``node`` and ``root`` text keys.

    The first pass compares every chunk in a group with chunk 0, which resolves single-chunk groups and merges
    most of a large group. The second pass compares only the texts outside the group's largest cluster with all
    others. If there are many such texts, the group is split first.
    """

    def build_star_edges(tiles: GroupedData) -> DataFrame:
        return map_groups(
            tiles,
            lambda tile: _Tile(tile, similarity).stars(),
            "node binary, root binary",
        )

    chunked = _assign_chunks(candidates, lit(False), texts_per_chunk, folder)
    first_pass_partners = when(col("chunk") == 0, _chunk_range("n_chunks")).otherwise(
        array(lit(0))
    )
    roots = connected_components(build_star_edges(_tiles(chunked, first_pass_partners)))

    large_groups = chunked.filter("n_chunks > 1").select(*candidates.columns)
    if large_groups.isEmpty():
        return roots
    clustered = large_groups.join(roots.toDF("text_key", "root"), "text_key", "left")
    clustered = save(clustered.withColumn("root", coalesce("root", "text_key")), folder)
    chunked = _chunk_by_largest_cluster(clustered, texts_per_chunk, folder)
    needs_split = col("n_open") > _MAX_OPEN_CHUNKS
    parts = [chunked.filter(~needs_split)]
    if not chunked.filter(needs_split).isEmpty():
        subgroups = _split_groups(
            chunked.filter(needs_split), similarity, texts_per_chunk, folder
        )
        parts.append(_chunk_by_largest_cluster(subgroups, texts_per_chunk, folder))
    partners = when(col("is_settled"), _chunk_range("n_open")).otherwise(
        _chunk_range("n_chunks")
    )
    edges = [
        build_star_edges(_tiles(part.filter("n_open > 0"), partners)) for part in parts
    ]
    return connected_components(union_all([roots, *edges]))


def _split_groups(
    clustered: DataFrame, similarity: Similarity, texts_per_chunk: int, folder: str
) -> DataFrame:
    """Split groups into smaller, overlapping ones so that similar texts from different clusters still share a group.

    Blocks confined to one cluster cannot merge clusters and are skipped. Texts sharing any other block are grouped
    under their minimum node ID. Only blocks shared by more than ``texts_per_chunk`` texts are merged transitively,
    which avoids replicating dense clusters.
    """
    texts = clustered.select(
        "doc_id", col("text_key").alias("key"), "text_key", "text", "root"
    ).select(_node_id(), "*")
    with temporary_folder(clustered.sparkSession, "sketches") as sketch_folder:
        blocks = _select_rare_blocks(
            save(_build_sketches(texts, similarity), sketch_folder),
            similarity,
            sketch_folder,
        )
        cross_cluster_blocks = (
            blocks.join(hint_shuffle_hash(texts.select("node", "root")), "node")
            .groupBy("signature")
            .agg(
                F.min("node").alias("group"),
                (count("*") > texts_per_chunk).alias("is_crowded"),
                (F.min("root") != F.max("root")).alias("is_open"),
            )
            .filter("is_open")
        )
        edges = save(
            blocks.join(save(cross_cluster_blocks, sketch_folder), "signature"),
            sketch_folder,
        )
        hot_key_groups = connected_components(
            edges.filter("is_crowded").select("node", "group")
        )
        members = (
            edges.filter("NOT is_crowded")
            .select("node", "group")
            .union(hot_key_groups)
            .distinct()
        )
        return save(
            texts.join(hint_shuffle_hash(members), "node").drop("node", "key"), folder
        )


def _chunk_by_largest_cluster(
    clustered: DataFrame, texts_per_chunk: int, folder: str
) -> DataFrame:
    """Apply :func:`_assign_chunks`, marking the texts with each group's most common ``root`` as ``is_settled``."""
    sizes = clustered.groupBy("group", "root").count()
    largest = save(
        sizes.groupBy("group").agg(
            max_by("root", struct("count", "root")).alias("largest")
        ),
        folder,
    )
    return _assign_chunks(
        clustered.join(largest, "group"),
        col("root") == col("largest"),
        texts_per_chunk,
        folder,
    )


def _assign_chunks(
    texts: DataFrame, is_settled: Column, texts_per_chunk: int, folder: str
) -> DataFrame:
    """Hash-partition each group of two or more texts into ``n_chunks`` chunks.

    Unresolved texts go in the first ``n_open`` chunks, and texts marked ``is_settled`` go in the rest.
    """
    texts = texts.withColumn("is_settled", is_settled)
    chunk_fraction = (
        1 + floor(octet_length("text") / _BYTES_PER_TEXT)
    ) / texts_per_chunk

    def count_chunks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, chunk_fraction).otherwise(0))).cast("int")

    sizes = texts.groupBy("group").agg(
        count_chunks(~col("is_settled")).alias("n_open"),
        count_chunks(col("is_settled")).alias("n_settled"),
        count("*").alias("n_texts"),
    )
    key_hash = F.hash("text_key")
    chunk = when(
        col("is_settled"), col("n_open") + pmod(key_hash, "n_settled")
    ).otherwise(pmod(key_hash, "n_open"))
    return texts.join(save(sizes.filter("n_texts > 1"), folder), "group").withColumns(
        {"chunk": chunk, "n_chunks": col("n_open") + col("n_settled")}
    )


def _chunk_range(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _tiles(chunked: DataFrame, partners: Column) -> GroupedData:
    """Replicate each text once per chunk in ``partners`` and group the rows into one tile per chunk pair."""
    replicated = chunked.select(
        "group",
        "chunk",
        "doc_id",
        "text_key",
        "text",
        explode(partners).alias("partner"),
    )
    tile_keys = {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
    return replicated.withColumns(tile_keys).groupBy("group", "low", "high")


class _Tile:
    """Verifies candidate pairs between two chunks of a candidate group, or within a single chunk."""

    def __init__(self, rows: pa.Table, similarity: Similarity) -> None:
        self._similarity = similarity
        self._keys = rows["text_key"].to_pylist()
        self._sets = similarity.shingle_sets(rows["text"].to_pylist())
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        is_single_chunk = rows["low"][0] == rows["high"][0]
        self._sides = (
            np.arange(len(rows)) if is_single_chunk else rows["chunk"].to_numpy()
        )
        self._classes = np.arange(len(rows))

    def links(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield the row indices, intersection size and union size of similar pairs not yet in the same cluster."""
        rows_by_band = defaultdict(list)
        for row in np.argsort(self._sizes, kind="stable").tolist():
            for band in self._similarity.bands(len(self._sets[row])):
                rows_by_band[band].append(row)
        for band, rows in rows_by_band.items():
            for left, right in self._close_sketches(band, np.array(rows)):
                if self._classes[left] != self._classes[right]:
                    n_shared = len(
                        np.intersect1d(
                            self._sets[left], self._sets[right], assume_unique=True
                        )
                    )
                    n_union = len(self._sets[left]) + len(self._sets[right]) - n_shared
                    if self._similarity.links(n_shared, n_union):
                        yield left, right, n_shared, n_union

    def stars(self) -> Columns:
        """Return star edges from each text key to the minimum key in its connected component within the tile."""
        for left, right, _, _ in self.links():
            new_root, old_root = sorted(
                (self._classes[left], self._classes[right]), key=self._keys.__getitem__
            )
            self._classes[self._classes == old_root] = new_root
        return self._keys, [self._keys[root] for root in self._classes]

    def _close_sketches(self, band: int, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield a band's pairs that pass the Hamming distance filter. ``rows`` must be sorted by ascending set size."""
        sketches = np.stack(
            [self._similarity.bit_sketch(self._sets[row], band) for row in rows]
        )
        for i, left in enumerate(rows[:-1].tolist()):
            if len(self._sets[left]).bit_length() > band:
                return
            larger = rows[i + 1 :]
            is_candidate = (self._sides[larger] != self._sides[left]) & (
                self._classes[larger] != self._classes[left]
            )
            candidates = larger[is_candidate]
            distances = np.bitwise_count(
                sketches[i + 1 :][is_candidate] ^ sketches[i]
            ).sum(axis=1, dtype=np.int64)
            max_distances = self._similarity.allowed_difference(
                self._sizes[candidates] + self._sizes[left]
            )
            yield from (
                (left, right)
                for right in candidates[distances <= max_distances].tolist()
            )
