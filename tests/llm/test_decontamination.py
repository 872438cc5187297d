"""Test phrase and proximity search against a brute-force scan."""

import re

import pytest

from riskframe.llm import decontamination, positional_index
from riskframe.llm.runtime import save
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)

QUESTION = generate_text(50, 30)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, "w1, W2; w1!"),
    (10, "one"),
    (3, None),
    (4, "?!"),
    (None, "nameless item"),
]


def make_benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items], "item_id long, text string, doc_id string"
    )


def split_normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_matched_positions(text, item, window, slop):
    """Return the word positions in ``text`` covered by any n-gram of ``item``, ending each match as early as possible."""
    words = split_normalised_words(text)
    item_words = split_normalised_words(item)
    positions = set()
    size = min(window, len(item_words))
    for phrase in (
        item_words[start : start + size]
        for start in range(len(item_words) - size + 1)
        if size
    ):
        for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
            n_matched = 0
            for pos, word in enumerate(words[start : start + size + slop], start):
                n_matched += word == phrase[n_matched]
                if n_matched == size:
                    positions.update(range(start, pos + 1))
                    break
    return positions


def test_edge_case_documents_and_items_match_brute_force(spark):
    words = QUESTION.split()
    rows = make_edge_case_rows() + [
        (1, f"{generate_text(1, 247)} {'--'.join(words[3:16]).upper()}"),
        (2, f"{generate_text(2, 248)} {' '.join(words[3:16])}"),
        (3, " ".join(words[:12])),
        (4, " ".join(words[12:24])),
        (5, f"w1 w2 w1 w2 w1 {QUESTION} one"),
        (6, "a nameless item"),
    ]
    expected = []
    for doc_id, text in rows:
        hits = [
            (item_id, find_matched_positions(text, item, 13, 0))
            for item_id, item in BENCHMARK_ITEMS
        ]
        n_words = len(split_normalised_words(text))
        n_matched = len(set().union(*(positions for _, positions in hits)))
        item_ids = sorted(
            {
                item_id
                for item_id, positions in hits
                if positions and item_id is not None
            }
        )
        expected.append(
            (
                doc_id,
                n_words,
                n_matched,
                item_ids,
                n_matched > 0 and 20 * n_matched >= n_words,
            )
        )
    docs = make_documents(spark, rows)
    assert_same_rows(
        decontamination.measure_contamination(
            docs, make_benchmark(spark, BENCHMARK_ITEMS)
        ).drop("key"),
        expected,
    )
    clean_rows = [
        row for row, metrics in zip(docs.collect(), expected) if not metrics[-1]
    ]
    assert_same_rows(
        decontamination.drop_contaminated(docs, make_benchmark(spark, BENCHMARK_ITEMS)),
        clean_rows,
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_matches_are_independent_of_segment_and_block_boundaries(spark, slop):
    rows = [(seed, generate_text(seed, 3 * seed, 5)) for seed in range(40)]
    items = [(seed, generate_text(100 + seed, 1 + seed % 8, 5)) for seed in range(16)]
    index = save(
        positional_index.build_index(make_documents(spark, rows), segment_bytes=700)
    )
    matches = positional_index.find_matches(
        index, make_benchmark(spark, items), window=5, slop=slop, block_bytes=150
    )
    actual = {
        (row.doc_id, row.item_id, pos)
        for row in matches.collect()
        for pos in range(row.start, row.end)
    }
    assert actual == {
        (doc_id, item_id, pos)
        for doc_id, text in rows
        for item_id, item in items
        for pos in find_matched_positions(text, item, 5, slop)
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert decontamination.measure_contamination(
        make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    docs = make_documents(spark, [(1, None), (2, "one")])
    assert (
        decontamination.drop_contaminated(docs, make_benchmark(spark, [])).count() == 2
    )
