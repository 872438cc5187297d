"""Test line-level deduplication and the persistent line count store."""

from collections import Counter

import pytest

from riskframe.llm import line_dedup
from riskframe.llm.columns import WHITE_SPACE
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents, lower_ascii, make_edge_case_rows


def brute_force(rows, min_docs):
    def normalise(line):
        return lower_ascii(line.strip(WHITE_SPACE))

    doc_freq = Counter(
        key
        for _, text in rows
        for key in {normalise(line) for line in (text or "").split("\n")}
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalise(line) or doc_freq[normalise(line)] < min_docs
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def select_result_columns(df):
    return df.select("document.doc_id", "document.text", "n_lines", "n_dropped")


def test_edge_case_documents_match_brute_force(spark):
    variants = ["Menu É", " MENU É\r", "\x0bmenu É\t", "menu é", "\u00a0menu É"]
    rows = make_edge_case_rows() + [
        (i, f"{line}\n\nown {i}\n{line}\n") for i, line in enumerate(variants)
    ]
    rows += [
        (10, "menu É"),
        (11, "echo\necho\necho\necho"),
        (12, "\n".join(map(str, range(50_000)))),
    ]
    docs = make_documents(spark, rows)
    deduped = line_dedup.dedup_lines(docs, min_docs=3)
    assert_same_rows(select_result_columns(deduped), brute_force(rows, 3))
    assert deduped.select("document.*").columns == docs.columns


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.dedup_lines(make_documents(spark, [])).isEmpty()


def test_runs_are_compacted_and_persist_across_store_instances(spark, tmp_path):
    rows = [(i, f"always\nevery {i % 2}\nonly {i}") for i in range(5)]
    for i, row in enumerate(rows):
        store = line_dedup.LineCountStore(
            spark, str(tmp_path), min_docs=3, runs_per_level=2
        )
        store.add(line_dedup.hash_lines(make_documents(spark, [row])), f"day-{i}")
    assert [len(level) for level in store.levels] == [1, 0, 1]
    # The last batch skips the line that already reached min_docs in an earlier run.
    assert spark.read.parquet(f"{tmp_path}/{store.levels[0][0]}").count() == 2

    docs = make_documents(spark, rows)
    deduped = line_dedup.drop_common_lines(docs, line_dedup.hash_lines(docs), store)
    assert_same_rows(select_result_columns(deduped), brute_force(rows, 3))
    assert (
        "Exchange"
        not in store.common_lines()._jdf.queryExecution().executedPlan().toString()
    )
    assert not spark.catalog.listTables(pattern="line_run_*")

    with pytest.raises(ValueError, match="counted before"):
        store.add(line_dedup.hash_lines(docs), "day-0")
    with pytest.raises(ValueError, match="stops counting"):
        line_dedup.LineCountStore(spark, str(tmp_path), min_docs=4)
