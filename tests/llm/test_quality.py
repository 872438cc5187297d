"""Test text statistics against a brute-force reference and quality filtering against held-out labels."""

from collections import Counter

from riskframe.llm import quality, queries
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_only_base_rules_apply_to_edge_cases_without_trusted_sample(spark):
    rows = make_edge_case_rows() + [
        (seed, generate_text(seed, 5 * seed, 2)) for seed in range(30)
    ]
    rows += [
        (40, "a " * 8),
        (41, "a " * 9),
        (42, "a " * 50_000),
        (43, "#1 <b>\n \n \n#1 <b>\n#1 <b> \n#1 <b>"),
    ]
    docs = make_documents(spark, rows)
    model = quality.fit_quality_model(
        docs, make_documents(spark, [(None, None), (-5, None), (-5, None)])
    )
    expected = [
        (doc_id, *brute_force(text), not brute_force(text)[-1], 0.0)
        for doc_id, text in rows
    ]
    assert_same_rows(quality.judge_quality(docs, model), expected)
    passing_rows = [row for row in docs.collect() if not brute_force(row.text)[-1]]
    assert_same_rows(quality.filter_by_quality(docs, model), passing_rows)


def test_empty_corpus_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert quality.judge_quality(docs, quality.fit_quality_model(docs, docs)).isEmpty()


def test_model_separates_held_out_documents_by_quality(spark, small_dir):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(
        docs, queries.trusted_documents(spark, small_dir).filter("doc_id % 2 = 0")
    )
    scored_df = quality.judge_quality(docs, model)
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()
    held_out = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    clean_kept = [
        row.kept for row in held_out if row.quality == 1 and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in held_out if row.quality == 0]
    assert sum(clean_kept) >= 0.99 * len(clean_kept) > 0
    assert sum(low_quality_kept) <= 0.1 * len(low_quality_kept) and low_quality_kept
