"""Test AUC, ROC curves and blends against brute-force and hand-computed results, and check approximation error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from riskframe.queries import categories, categories_sql, scores, scores_sql
from tests.comparison import run_sql
from tests.made_up import table

SCORED_SCHEMA = "g string, score double, label int"
LONG_SCORES_SCHEMA = "run string, model int, id int, score double"


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def create_long_scores_df(spark, scores_by_model):
    return table(
        spark,
        [
            ("r", m, i, score)
            for m, model_scores in enumerate(scores_by_model)
            for i, score in enumerate(model_scores)
        ],
        LONG_SCORES_SCHEMA,
    )


SCORE_DISTRIBUTIONS_EXPR = "stack(4, 'spread', u, 'crowded', 0.3 + u * 1e-9, 'tied', round(u * u, 1), 'tiny', pow(u, 30)) AS (g, score)"


def test_approx_fold_auc(spark, data_dir):
    exact = {
        (row["run_id"], row["fold"]): row
        for row in run_sql(scores_sql.FOLD_AUCS, data_dir).to_pylist()
    }
    estimates = scores.approx_fold_auc(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row.asDict() == pytest.approx(exact[row.run_id, row.fold], abs=0.002)


def test_approx_rank_blend(spark, data_dir):
    exact = run_sql(
        f"SELECT * EXCLUDE (hmean_rank) FROM ({scores_sql.RANK_BLENDS})", data_dir
    ).to_pylist()
    estimates = {
        (row.run_id, row.sk_id_curr): row
        for row in scores.approx_rank_blend(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for row in exact:
        assert estimates[row["run_id"], row["sk_id_curr"]].asDict() == pytest.approx(
            row, abs=0.01
        )


def test_approx_score_distribution(spark, data_dir):
    scores_by_group = defaultdict(list)
    for row in run_sql(
        f"{scores_sql.VALID_SCORES} ORDER BY score", data_dir
    ).to_pylist():
        scores_by_group[row["run_id"], row["fold"], row["data_set"]].append(
            row["score"]
        )
    estimates = scores.approx_score_distribution(spark, data_dir).collect()
    assert len(estimates) == len(scores_by_group) * len(scores.PERCENTILES)
    for row in estimates:
        values = scores_by_group[row[:3]]
        rank = row.pct * len(values) / 100
        tolerance = 0.001 * len(values) + 1
        assert row.n_scores == len(values) and row.score in values
        assert (
            bisect_left(values, row.score) <= rank + tolerance
            and bisect_right(values, row.score) >= rank - tolerance
        )
        assert row.score == {0: values[0], 100: values[-1]}.get(row.pct, row.score)


def test_approx_category_cardinality(spark, data_dir):
    exact = run_sql(categories_sql.EXACT_CARDINALITIES, data_dir).to_pylist()
    estimates = {
        row[:2]: row
        for row in categories.approx_category_cardinality(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["table_name"], row["column_name"]]
        assert estimate.n_values == row["n_values"]
        assert estimate.approx_distinct == pytest.approx(row["n_distinct"], rel=0.02)
