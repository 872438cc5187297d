"""Test the sharded Kneser-Ney model against an in-memory reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from riskframe.llm import language_model, queries
from riskframe.llm.hash_arrays import HashTable
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)

START, END = " start", " end"


def tokenize_text(text):
    return [*split_words(lower_ascii(text)), END]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        raw_counts = Counter()
        for tokens in ([START, *tokenize_text(text)] for text in texts):
            for end in range(2, len(tokens) + 1):
                raw_counts.update(
                    tuple(tokens[start:end])
                    for start in range(max(end - order, 0), end)
                )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.order = order
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in raw_counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted_count
            counts_of_counts[len(ngram) - 1][adjusted_count] += 1
        self.discounts = {
            size: [0, *language_model.discounts([n[k] for k in range(5)])]
            for size, n in counts_of_counts.items()
        }
        self.sums = {
            context: (
                sum(counts.values()),
                sum(self.discounts[len(context)][min(n, 3)] for n in counts.values()),
            )
            for context, counts in self.followers.items()
        }

    def probability(self, context, word):
        backoff_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if context not in self.sums:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[context].get(word, 0),
            self.sums[context],
        )
        return (
            count
            - self.discounts[len(context)][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def score(self, text):
        tokens = [START, *tokenize_text(text)]
        contexts = (
            tuple(tokens[max(pos - self.order + 1, 0) : pos])
            for pos in range(1, len(tokens))
        )
        return sum(
            math.log10(self.probability(context, word))
            for context, word in zip(contexts, tokens[1:])
        )


def test_discounts_are_estimated_from_counts_of_counts():
    assert language_model.discounts([0, 100, 50, 20, 10, 5]) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert language_model.discounts([0, 3, 0, 0, 0, 0]) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize("order, fan_out_bits", [(1, 10), (3, 2), (4, 10)])
def test_scores_match_reference_model(spark, tmp_path, order, fan_out_bits):
    train_rows = make_edge_case_rows() + [
        (seed, generate_text(seed, seed % 40, 3 + seed % 20)) for seed in range(200)
    ]
    rows = train_rows + [
        (500 + seed, generate_text(500 + seed, seed, 30) + " W1 unseen w2")
        for seed in range(20)
    ]
    language_model.fit_language_model(
        make_documents(spark, train_rows), str(tmp_path), order, 5000, fan_out_bits
    )
    scores = language_model.LanguageModel.load(spark, str(tmp_path)).score(
        make_documents(spark, rows)
    )

    reference = ReferenceNgramModel([text for _, text in train_rows], order)
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    for context in [(START,), ("w1",), ("w1", "w2"), ("unseen", "w2")]:
        assert sum(
            reference.probability(context, word) for word in [*counts, "unseen"]
        ) == pytest.approx(1)
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokenize_text(text)),
            sum(token in counts for token in tokenize_text(text)),
            sum(
                math.log10((counts[token] + 0.1) / denominator)
                for token in tokenize_text(text)
            ),
            reference.score(text),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(scores.drop("perplexity"), expected)


def test_sharded_scoring_matches_memory_mapped_scoring(spark, tmp_path, monkeypatch):
    train_rows = (
        make_edge_case_rows()
        + [(seed, generate_text(seed, seed % 40, 20)) for seed in range(100)]
        + [(7, "the same row")] * 60
    )
    rows = train_rows + [(500, "W1 unseen w2")]
    corpus = make_documents(spark, train_rows)
    docs = make_documents(spark, rows)
    with monkeypatch.context() as patch:
        patch.setattr(
            HashTable,
            "reader",
            lambda *_: pytest.fail("A whole table was sent to the executors"),
        )
        model = language_model.fit_language_model(
            corpus, str(tmp_path), shard_tokens=2000, max_mapped_bytes=0
        )
        sharded_scores = model.score(docs, max_mapped_bytes=0)
    reference = ReferenceNgramModel([text for _, text in train_rows], 3)
    assert_same_rows(
        sharded_scores.select("doc_id", "score"),
        [(doc_id, reference.score(text)) for doc_id, text in rows],
    )
    assert_same_rows(sharded_scores, model.score(docs))


def test_mixed_sharded_and_memory_mapped_scoring_handles_empty_shards(spark, tmp_path):
    model = language_model.fit_language_model(
        make_documents(spark, [(1, "a b " * 20)]), str(tmp_path), 2, shard_tokens=2
    )
    max_mapped_bytes = max(table.n_bytes for table in model.tables) - 1
    docs = make_documents(
        spark, [(1, "b a a b b"), (2, f"a {generate_text(2, 50)} b"), (3, None)]
    )
    assert_same_rows(model.score(docs, max_mapped_bytes), model.score(docs))
    assert model.score(make_documents(spark, []), max_mapped_bytes).isEmpty()


def test_model_in_remote_storage_is_copied_to_executors(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    docs = make_documents(spark, [(1, "a b a")])
    model = language_model.fit_language_model(
        docs, "viewfs://models/all/model", order=2
    )
    assert model.score(docs).first().score == pytest.approx(
        ReferenceNgramModel(["a b a"], 2).score("a b a")
    )


def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark, tmp_path):
    model = language_model.fit_language_model(make_documents(spark, []), str(tmp_path))
    assert model.score(make_documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(make_documents(spark, [])).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    held_out = (
        queries.language_model_scores(spark, small_dir).filter("held_out").collect()
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
