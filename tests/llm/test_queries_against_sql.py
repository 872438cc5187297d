"""Test the built-in corpus queries against their reference SQL."""

import pytest

from riskframe.llm import queries, queries_sql
from tests.comparison import assert_same_table, run_sql

SQL_BY_QUERY = {
    queries.dedup_lines: queries_sql.LINES_KEPT,
    queries.jaccard_components: queries_sql.JACCARD_COMPONENTS,
    queries.dedup_substrings: queries_sql.WORDS_KEPT,
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_same_table(
        query(spark, small_dir).toArrow(), run_sql(SQL_BY_QUERY[query], small_dir)
    )


def test_text_statistics_match_reference_sql(spark, small_dir):
    stats_df = queries.judge_quality(spark, small_dir).drop("kept", "score")
    assert_same_table(
        stats_df.toArrow(), run_sql(queries_sql.TEXT_STATISTICS, small_dir)
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark, tiny_dir):
    result = queries.dedup_substrings(spark, tiny_dir)
    result.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_table(result.toArrow(), run_sql(queries_sql.WORDS_KEPT, tiny_dir))
