"""Test histogram-based token totals, quantiles and truncation against per-document lengths."""

import numpy as np

from riskframe.llm import token_counts
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text
from tests.llm.test_packing import get_token_ids


def test_suffix_sums_give_exact_truncated_totals_and_quantiles(spark):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, doc_id % 17, 9)) for doc_id in range(80)
    ]
    lengths = np.array([len(get_token_ids(text)) for _, text in rows])
    suffix_sums = token_counts.with_suffix_sums(
        token_counts.length_histogram(make_documents(spark, rows))
    ).checkpoint()

    def expected_totals(limit):
        return limit, (lengths > limit).sum(), np.minimum(lengths, limit).sum()

    assert {row.length: row.n_docs for row in suffix_sums.collect()} == dict(
        zip(*np.unique(lengths, return_counts=True))
    )
    for row in suffix_sums.collect():
        assert (row.length, row.docs_over, row.truncated_tokens) == expected_totals(
            row.length
        )
        assert (row.total_docs, row.total_tokens) == (len(rows), lengths.sum())
        assert row.tokens_over == lengths.sum() - row.truncated_tokens

    limits = [0, 1, 7, 33, 4096, 10**9]
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    assert token_counts.truncated_totals(suffix_sums, limits).collect() == [
        expected_totals(limit) for limit in limits
    ]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert token_counts.length_quantiles(suffix_sums, probabilities).collect() == list(
        zip(probabilities, quantiles)
    )


def test_empty_corpus_has_zero_totals_and_null_quantiles(spark):
    suffix_sums = token_counts.with_suffix_sums(
        token_counts.length_histogram(make_documents(spark, []))
    )
    assert suffix_sums.isEmpty()
    assert token_counts.truncated_totals(suffix_sums, [8]).collect() == [(8, 0, 0)]
    assert token_counts.length_quantiles(suffix_sums, [0.5]).collect() == [(0.5, None)]
