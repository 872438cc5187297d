"""Test the FM-index and substring deduplication against brute-force searches."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import substring_dedup
from riskframe.llm.fm_index import SEPARATOR, FMIndex
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)

PASSAGES = st.lists(
    st.tuples(st.integers(0, 5), st.lists(st.integers(1, 4), max_size=30)),
    min_size=1,
    max_size=6,
)


def as_arrays(passages):
    text = [symbol for _, symbols in passages for symbol in [*symbols, SEPARATOR]]
    return np.array(text, np.int32), np.array(
        [rank for rank, symbols in passages for _ in range(len(symbols) + 1)]
    )


@settings(deadline=None, max_examples=200)
@given(PASSAGES, PASSAGES, st.integers(1, 9))
def test_matching_statistics_match_brute_force(indexed, queries, depth):
    def longest_match_length(rank, suffix):
        earlier = [
            bytes(symbols) for other_rank, symbols in indexed if other_rank < rank
        ]
        return sum(
            any(bytes(suffix[:n]) in text for text in earlier)
            for n in range(1, min(depth, len(suffix)) + 1)
        )

    actual = FMIndex(*as_arrays(indexed), depth).matching_statistics(
        *as_arrays(queries)
    )
    expected = [
        longest_match_length(rank, symbols[i:])
        for rank, symbols in queries
        for i in range(len(symbols) + 1)
    ]
    assert actual.tolist() == expected


def brute_force(rows, window):
    def iter_ngrams(words):
        return (
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        )

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in iter_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(iter_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize("window", [50, 7])
def test_near_duplicates_frequent_spans_and_edge_cases_match_brute_force(spark, window):
    texts = [
        apply_random_edits(generate_text(1, 2500), seed, 6 * seed) for seed in range(4)
    ]
    texts += [
        f"{generate_text(seed, seed)}\n{generate_text(2, 80)}\t{generate_text(-seed, 9)}"
        for seed in range(10, 40)
    ]
    texts += [
        f"{generate_text(size, 20)} {generate_text(3, size)} {generate_text(size + 9, 20)}"
        for size in (49, 50, 51)
    ]
    texts += [generate_text(seed, 200, 2) for seed in range(6)] + [
        "a " * 3000,
        "a " * 60,
        "b " + "a " * 49,
    ]
    random.Random(0).shuffle(texts)
    rows = make_edge_case_rows() + list(enumerate(texts))
    deduped_df = substring_dedup.remove_duplicate_spans(
        make_documents(spark, rows), window, shard_words=2000, crowd=8
    )
    assert_same_rows(deduped_df.drop("spans"), brute_force(rows, window))


def test_empty_corpus_returns_no_rows(spark):
    assert substring_dedup.remove_duplicate_spans(make_documents(spark, [])).isEmpty()
