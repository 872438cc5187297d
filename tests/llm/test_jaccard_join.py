"""Test the sketch-based Jaccard similarity join against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from riskframe.llm import jaccard_join
from riskframe.llm.components import connected_components
from riskframe.llm.parity_sketches import Similarity
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def get_shingles(text, size):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(rows, similarity):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for _, text in rows]
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        n_union = len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        if n_shared and 100 * n_shared >= similarity.percent * n_union:
            yield i, j, n_shared, n_union


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def make_near_duplicate_rows():
    """Return near-duplicates around the threshold, a chain of edits that crosses a band boundary, and short texts."""
    texts = [
        apply_random_edits(generate_text(1, 120), seed, seed % 7) for seed in range(70)
    ] + [generate_text(2, 66)]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], step, 1) + f" x{step}")
    texts += ["a b", "A  B", "a b c", "a b c d", "a b c d a b c d", "a b c d a b c d a"]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(20, 100), st.integers(1, 600), st.floats(0, 1), st.integers(0, 2**32)
)
def test_shared_signatures_exceed_spare_blocks_at_threshold(
    percent, n_shared, split_fraction, seed
):
    similarity = Similarity(percent=percent)
    n_unshared = n_shared * 100 // percent - n_shared
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + n_unshared, np.uint64
    )
    n_left_only = int(split_fraction * n_unshared)
    left = np.sort(hashes[: n_shared + n_left_only])
    right = np.sort(hashes[n_left_only:])
    band = min(len(left), len(right)).bit_length()
    assert band in similarity.bands(len(left)) and band in similarity.bands(len(right))
    shared_signatures = np.intersect1d(
        similarity.signatures(left, band), similarity.signatures(right, band)
    )
    assert len(shared_signatures) > similarity.spare_blocks(band)
    hamming_distance = np.bitwise_count(
        similarity.bit_sketch(left, band) ^ similarity.bit_sketch(right, band)
    ).sum()
    assert (
        hamming_distance
        <= n_unshared
        <= similarity.allowed_difference(len(left) + len(right))
    )


@pytest.mark.parametrize(
    "similarity, texts_per_chunk", [(Similarity(4, 85), 5), (Similarity(), 256)]
)
def test_clusters_match_brute_force(spark, similarity, texts_per_chunk):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    components = find_connected_components(
        range(len(rows)), find_similar_pairs(rows, similarity)
    )
    expected = [
        (
            doc_id,
            len(get_shingles(text, similarity.shingle_words)),
            min(
                (
                    rows[member][0]
                    for member in components[i]
                    if rows[member][0] is not None
                ),
                default=None,
            ),
            len(components[i]),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    actual = jaccard_join.cluster_near_duplicates(
        make_documents(spark, rows), similarity, texts_per_chunk
    )
    assert_same_rows(
        actual.select("doc_id", "n_shingles", "component_id", "component_size"),
        expected,
    )


def test_long_chain_and_sparse_cluster_stay_connected_without_all_pairs_comparison(
    spark, monkeypatch
):
    words = generate_text(3, 8000, 10**6).split()
    # Each text is similar only to its two neighbours; a larger stride every 100 steps breaks the chain.
    starts = [8 * step + 4 * (step // 100) for step in range(900)]
    texts = [" ".join(words[start : start + 84]) for start in starts]
    rows = list(
        enumerate(
            texts
            + [apply_random_edits(texts[450], seed, 1 + seed % 3) for seed in range(60)]
        )
    )
    original_tiles = jaccard_join._tiles
    replicated_row_counts = []

    def tiles_spy(chunked_df, partners):
        replicated_row_counts.append(chunked_df.select(explode(partners)).count())
        return original_tiles(chunked_df, partners)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    actual = jaccard_join.cluster_near_duplicates(
        make_documents(spark, rows), texts_per_chunk=12
    )
    components = find_connected_components(
        range(len(rows)), find_similar_pairs(rows, Similarity())
    )
    assert_same_rows(
        actual.select("doc_id", "component_id"),
        [(node, min(components[node])) for node in components],
    )
    assert sum(replicated_row_counts) < len(rows) ** 2 / 12 / 5


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark):
    deduped = sorted(
        {
            text: (doc_id, text)
            for doc_id, text in reversed(make_near_duplicate_rows())
        }.values()
    )
    expected = [
        (deduped[i][0], deduped[j][0], *sizes)
        for i, j, *sizes in find_similar_pairs(deduped, Similarity())
    ]
    assert_same_rows(
        jaccard_join.similar_pairs(
            make_documents(spark, make_near_duplicate_rows()), texts_per_chunk=16
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = make_documents(spark, make_edge_case_rows())
    deduped = jaccard_join.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected_ids = [
        9001,
        9002,
        9003,
        9004,
        9005,
        9006,
        9007,
        9008,
        9008,
        None,
        -(2**63),
    ]
    assert_same_rows(deduped.select("doc_id"), [(doc_id,) for doc_id in expected_ids])


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join.cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(40)] + [
        (999, node) for node in range(100, 140)
    ]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(150)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame([*edges, (7, 7), (500, None)], "one long, other long")
    )
    assert_same_rows(
        actual, [(node, min(members)) for node, members in components.items()]
    )
