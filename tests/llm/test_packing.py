"""Test tokenisation and sequence packing against the reference tokenizer and a naive best-fit search."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import packing, queries, tokenizing
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text

TOKENIZER = Tokenizer.from_file(tokenizing.default_vocabulary())
ENCODER = tokenizing.Encoder(Path(tokenizing.default_vocabulary()).read_bytes())
FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\u00a0",
        "\x1f",
        "'s",
        "Σ",
        "İ",
        "e",
        "\u0301",
        "<|endoftext|>",
        "12",
        "!",
    ]
)


def get_token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(st.lists(st.text() | st.lists(FRAGMENTS).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.ignores_spacing
    assert ENCODER.encode([text.encode() for text in texts]).to_pylist() == [
        get_token_ids(text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
    for seed in range(5):
        assert ENCODER.encode([generate_text(seed, 200, 300).encode()]).to_pylist() == [
            get_token_ids(generate_text(seed, 200, 300))
        ]


def test_whitespace_sensitive_tokenizer_encodes_full_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  spaces,\n\nand lines"
    encoded = tokenizing.Encoder(Path(path).read_bytes()).encode([text.encode()])
    assert encoded.to_pylist() == [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_capacity_tree_selects_best_fit_window(case):
    window, lengths = case
    tree, free_capacities = packing.WindowCapacityTree(window), []
    for length in lengths:
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length),
            default=window,
        )
        window_index, offset = tree.add(length)
        free_capacities += [window] * (window_index == len(free_capacities))
        assert free_capacities[window_index] == best_fit == window - offset
        free_capacities[window_index] -= length


def test_sequences_preserve_all_pieces_of_edge_case_documents(spark):
    rows = make_edge_case_rows() + [(i, generate_text(i, i)) for i in range(60)]
    window = 64
    assignments = packing.assign_to_sequences(
        packing.split_into_pieces(make_documents(spark, rows), window),
        window,
        windows_per_shard=500,
    )
    actual = Counter()
    for sequence in packing.assemble_sequences(assignments, window, pad_id=7).collect():
        ids, n_tokens = np.frombuffer(sequence.ids, packing.ID_TYPE).tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == n_tokens
            n_tokens += piece.length
            actual[piece.doc_id, piece.start, tuple(ids[piece.offset : n_tokens])] += 1
        assert n_tokens == sequence.n_tokens <= window
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (window - n_tokens)
        )
    encoded = [(doc_id, [*get_token_ids(text), 2]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + window]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), window)
    )


def test_packs_entire_corpus_with_high_utilisation(spark, small_dir):
    ids_by_doc = {
        row.doc_id: [*get_token_ids(row.text), 2]
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    }
    sequence_lengths = defaultdict(int)
    tokens_per_doc = Counter()
    for piece in queries.pack_documents(spark, small_dir).orderBy("offset").collect():
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids),
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        tokens_per_doc[piece.doc_id] += piece.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 4096 and tokens_per_doc.total() > 0.99 * 4096 * len(sequence_lengths)


def test_empty_input_returns_no_sequences(spark):
    assert packing.pack(make_documents(spark, [])).isEmpty()


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="does not fit"):
        packing.assign_to_sequences(
            packing.split_into_pieces(
                make_documents(spark, [(1, generate_text(1, 50))])
            ),
            window=8,
        )
