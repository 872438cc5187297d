"""Test that results are unchanged when lost shuffle output is recomputed, as happens after executor loss."""

import pytest

from riskframe.queries import histories, histories_sql, scores, scores_sql
from tests.comparison import assert_same_table, run_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(scores.fold_ranks, scores_sql.FOLD_RANKS, id="sliced ranks"),
        pytest.param(
            scores.roc_curve, scores_sql.ROC_POINTS, id="checkpointed running totals"
        ),
        pytest.param(
            histories.attach_group_stats,
            histories_sql.BALANCES_WITH_STATISTICS,
            id="salted join",
        ),
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, awkward_dir, as_if_huge, query, sql
):
    result = query(spark, awkward_dir)
    result.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()
    assert_same_table(result.toArrow(), run_sql(sql, awkward_dir))
