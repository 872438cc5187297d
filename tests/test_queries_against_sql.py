"""Compare every query expressible in SQL with its reference implementation in DuckDB."""

import pytest

from riskframe.queries import (
    categories,
    categories_sql,
    features,
    features_sql,
    histories,
    histories_sql,
    inputs,
    inputs_sql,
    scores,
    scores_sql,
    searches,
    searches_sql,
    updates,
    updates_sql,
)
from tests.comparison import assert_same_table, run_sql

SQL_BY_QUERY = {
    categories.category_dictionaries: categories_sql.DICTIONARIES,
    categories.encode_previous_applications: categories_sql.ENCODED_PREVIOUS_APPLICATIONS,
    categories.encode_test_applications: categories_sql.ENCODED_TEST_APPLICATIONS,
    categories.extend_dictionaries: categories_sql.EXTENDED_DICTIONARIES,
    categories.unseen_category_report: categories_sql.UNSEEN_CATEGORIES,
    features.feature_auc_screen: features_sql.FEATURE_AUCS,
    features.feature_drift: features_sql.FEATURE_STABILITY,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.feature_matrix_narrowed: features_sql.DOWNCAST_MATRIX,
    features.feature_matrix_null_aware: features_sql.NULL_AWARE_MATRIX,
    features.fill_missing_values: features_sql.FILLED_CREDITS,
    features.min_max_scale: features_sql.SCALED_APPLICATIONS,
    features.sum_of_squares: features_sql.SUMS_OF_SQUARES,
    histories.attach_group_stats: histories_sql.BALANCES_WITH_STATISTICS,
    histories.bureau_balance_flags: histories_sql.CREDIT_FLAGS,
    histories.bureau_features: histories_sql.BUREAU_FEATURES,
    histories.credit_card_features: histories_sql.CARD_FEATURES,
    histories.credit_counts: histories_sql.CREDIT_COUNTS,
    histories.credit_gap_deviation: histories_sql.GAP_STDDEVS,
    histories.credit_gaps: histories_sql.CREDIT_GAPS,
    histories.credits_with_flags: histories_sql.CREDITS_WITH_FLAGS,
    histories.debt_ratios: histories_sql.DEBT_RATIOS,
    histories.history_coverage: histories_sql.HISTORY_COVERAGE,
    histories.installment_features: histories_sql.INSTALLMENT_FEATURES,
    histories.pos_cash_features: histories_sql.POS_CASH_FEATURES,
    histories.previous_application_features: histories_sql.PREVIOUS_FEATURES,
    histories.previous_category_variety: histories_sql.PREVIOUS_WITH_DISTINCT_COUNTS,
    histories.repayment_behaviour: histories_sql.REPAYMENT_BEHAVIOUR,
    inputs.column_profile: inputs_sql.COLUMN_PROFILE,
    inputs.compact_tables: inputs_sql.DOWNCAST_TYPES,
    inputs.debug_head_tables: inputs_sql.HEAD_REFERENTIAL_INTEGRITY,
    inputs.footprint_report: inputs_sql.MEMORY_FOOTPRINTS,
    inputs.infer_csv_schema: inputs_sql.DELIVERY_TYPES,
    inputs.ingest_bureau_csv: inputs_sql.VALIDATED_LINES,
    inputs.narrowing_loss_report: inputs_sql.FLOAT_PRECISION_LOSSES,
    inputs.validate_inputs: inputs_sql.HISTORY_QUALITY_METRICS,
    scores.auc_by_history: scores_sql.AUCS_BY_HISTORY,
    scores.blend_runs: scores_sql.CROSS_RUN_BLENDS,
    scores.compare_blends: scores_sql.CANDIDATE_AUCS,
    scores.fold_auc: scores_sql.FOLD_AUCS,
    scores.fold_ranks: scores_sql.FOLD_RANKS,
    scores.mean_blend: scores_sql.MEAN_BLENDS,
    scores.prediction_store_append: scores_sql.STORED_PREDICTIONS,
    scores.rank_blend: scores_sql.RANK_BLENDS,
    scores.roc_curve: scores_sql.ROC_POINTS,
    scores.run_leaderboard: scores_sql.LEADERBOARD,
    scores.score_bands: scores_sql.SCORE_BANDS,
    scores.write_submissions: scores_sql.SCORE_FILES,
    searches.best_trial_so_far: searches_sql.RUNNING_BEST_TRIALS,
    searches.trial_results: searches_sql.TRIAL_RESULTS,
    updates.refresh_bureau_features: updates_sql.REFRESHED_BUREAU_FEATURES,
    updates.refresh_card_features: updates_sql.REFRESHED_CARD_FEATURES,
    updates.upsert_bureau_credits: updates_sql.MERGED_CREDITS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_typical_data(spark, small_dir, query):
    assert_same_table(
        query(spark, small_dir).toArrow(), run_sql(SQL_BY_QUERY[query], small_dir)
    )


@parametrize_queries
def test_matches_sql_on_edge_cases_with_forced_slicing(
    spark, awkward_dir, as_if_huge, query
):
    assert_same_table(
        query(spark, awkward_dir).toArrow(), run_sql(SQL_BY_QUERY[query], awkward_dir)
    )
