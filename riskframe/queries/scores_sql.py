"""DuckDB reference SQL for the queries in :mod:`riskframe.queries.scores`."""

from riskframe.queries.sql_parts import auc_sql, format_list, average_rank_sql

VALID_SCORES = "SELECT DISTINCT * FROM fold_predictions WHERE NOT isnan(score)"

_TEST_SCORES = f"SELECT run_id, fold, sk_id_curr, score FROM ({VALID_SCORES}) WHERE data_set = 'test'"

_HELD_OUT_SCORES = f"""
    SELECT run_id, fold, sk_id_curr, score, target
    FROM ({VALID_SCORES}) JOIN application_train USING (sk_id_curr) WHERE data_set = 'valid'"""

_HARMONIC_MEAN = "count(*) / sum(1 / avg_rank ORDER BY avg_rank)"


def _min_max_scale(partition_clause: str) -> str:
    min_rank = f"min(hmean_rank) OVER ({partition_clause})"
    max_rank = f"max(hmean_rank) OVER ({partition_clause})"
    return f"(hmean_rank - {min_rank}) / nullif({max_rank} - {min_rank}, 0)"


FOLD_AUCS = auc_sql(_HELD_OUT_SCORES, "run_id, fold")

ROC_POINTS = f"""
    SELECT run_id, score AS threshold,
           CAST(sum(sum(target)) OVER downwards AS BIGINT) AS true_positives,
           CAST(sum(sum(1 - target)) OVER downwards AS BIGINT) AS false_positives,
           true_positives / nullif(sum(sum(target)) OVER (PARTITION BY run_id), 0) AS tpr,
           false_positives / nullif(sum(sum(1 - target)) OVER (PARTITION BY run_id), 0) AS fpr
    FROM ({_HELD_OUT_SCORES}) GROUP BY run_id, score
    WINDOW downwards AS (PARTITION BY run_id ORDER BY score DESC)"""

SCORE_BANDS = f"""
    SELECT run_id, band, count(*) AS n_rows, sum(target)::BIGINT AS n_positive, min(score) AS min_score,
           max(score) AS max_score, avg(score) AS mean_score, avg(target) AS positive_rate,
           avg(target) / nullif(max(rate_of_run), 0) AS lift,
           max(positives_so_far) / nullif(max(positives_of_run), 0) AS captured
    FROM (
        SELECT *, (10 * (rank() OVER downwards - 1) // count(*) OVER run + 1)::INTEGER AS band,
               avg(target) OVER run AS rate_of_run, sum(target) OVER run AS positives_of_run,
               sum(target) OVER downwards AS positives_so_far
        FROM ({_HELD_OUT_SCORES})
        WINDOW run AS (PARTITION BY run_id), downwards AS (PARTITION BY run_id ORDER BY score DESC)
    ) GROUP BY run_id, band"""

_N_HISTORIES = " + ".join(
    f"(EXISTS (FROM {table} h WHERE h.sk_id_curr = scored.sk_id_curr))::INTEGER"
    for table in (
        "pos_cash_balance",
        "credit_card_balance",
        "bureau",
        "previous_application",
    )
)

AUCS_BY_HISTORY = auc_sql(
    f"SELECT *, {_N_HISTORIES} AS n_histories FROM ({_HELD_OUT_SCORES}) scored",
    "run_id, n_histories",
)

LEADERBOARD = f"""
    SELECT run_id, n_folds, mean_auc, auc AS pooled_auc,
           if(mean_auc IS NULL, NULL, rank() OVER (ORDER BY round(mean_auc, 9) DESC NULLS LAST))::INTEGER AS place
    FROM (SELECT run_id, count(auc)::INTEGER AS n_folds, avg(auc) AS mean_auc FROM ({FOLD_AUCS}) GROUP BY run_id)
    JOIN ({auc_sql(_HELD_OUT_SCORES, "run_id")}) USING (run_id)"""

CANDIDATE_AUCS = f"""
    WITH first_folds AS (
        SELECT * FROM ({_HELD_OUT_SCORES}) QUALIFY fold = min(fold) OVER (PARTITION BY run_id, sk_id_curr)
    ),
    shared AS (
        SELECT * FROM first_folds
        QUALIFY count(*) OVER (PARTITION BY sk_id_curr) = (SELECT count(DISTINCT run_id) FROM first_folds)
    ),
    candidates AS (
        SELECT 'run:' || run_id AS candidate, score, target FROM shared
        UNION ALL
        SELECT 'mean', round(avg(score), 9), target FROM shared GROUP BY sk_id_curr, target
        UNION ALL
        SELECT 'hmean_rank', round({_HARMONIC_MEAN}, 9), target
        FROM ({average_rank_sql("FROM shared", "run_id")}) GROUP BY sk_id_curr, target
    )
    SELECT candidate, coalesce(n_rows, 0) AS n_rows, auc
    FROM (SELECT 'run:' || run_id AS candidate FROM first_folds UNION VALUES ('mean'), ('hmean_rank'))
    LEFT JOIN ({auc_sql("FROM candidates", "candidate")}) USING (candidate)"""

FOLD_RANKS = average_rank_sql(_TEST_SCORES, "run_id, fold")

MEAN_BLENDS = f"""
    SELECT run_id, sk_id_curr, CAST(count(*) AS INTEGER) AS n_folds, avg(score) AS blend, max(mean_of_run) AS run_mean
    FROM (SELECT *, avg(score) OVER (PARTITION BY run_id) AS mean_of_run FROM ({_TEST_SCORES}))
    GROUP BY run_id, sk_id_curr"""

RANK_BLENDS = f"""
    SELECT *, {_min_max_scale("PARTITION BY run_id")} AS blend
    FROM (
        SELECT run_id, sk_id_curr, CAST(count(*) AS INTEGER) AS n_folds, {_HARMONIC_MEAN} AS hmean_rank
        FROM ({FOLD_RANKS}) GROUP BY run_id, sk_id_curr
    )"""

CROSS_RUN_BLENDS = f"""
    SELECT sk_id_curr, coalesce(n_models, 0) AS n_models, mean_blend, {_min_max_scale("")} AS rank_blend
    FROM application_test LEFT JOIN (
        SELECT sk_id_curr, count(*)::INTEGER AS n_models, avg(score) AS mean_blend, {_HARMONIC_MEAN} AS hmean_rank
        FROM ({average_rank_sql(f"FROM ({_TEST_SCORES}) SEMI JOIN application_test USING (sk_id_curr)", "run_id, fold")})
        GROUP BY sk_id_curr
    ) USING (sk_id_curr)"""

SCORE_FILES = f"""
    WITH applicants AS (
        SELECT sk_id_curr, (SELECT min(run_id) FROM ({LEADERBOARD}) WHERE place = 1) AS run_id FROM application_test
    )
    SELECT 'mean_sub' AS file_name, sk_id_curr, run_id, blend AS target
    FROM applicants LEFT JOIN ({MEAN_BLENDS}) USING (sk_id_curr, run_id)
    UNION ALL
    SELECT 'hmean_rank_sub', sk_id_curr, run_id, blend
    FROM applicants LEFT JOIN ({RANK_BLENDS}) USING (sk_id_curr, run_id)"""

STORED_PREDICTIONS = f"""
    SELECT run_id, sk_id_curr,
           {format_list("01234", "max(score) FILTER (WHERE fold = {0} AND NOT isnan(score)) AS score_{0}")}
    FROM fold_predictions WHERE data_set = 'test' GROUP BY run_id, sk_id_curr"""
