"""Queries that evaluate, blend and export the fold predictions of stored runs.

All queries deduplicate predictions and ignore those with a missing score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskframe.operators import metrics
from riskframe.operators.bands import gains_table
from riskframe.operators.folds import FOLD
from riskframe.plans import runs
from riskframe.plans.histories import COVERAGE_FLAG_COLUMNS
from riskframe.plans.submissions import read_score_files, write_score_files
from riskframe.schema import (
    APPLICANT_ID,
    DATA_SET,
    FOLD_PREDICTIONS,
    TARGET,
    TEST,
    TRAIN,
)
from riskframe.sources.folders import checkpoint, create_scratch_folder
from riskframe.sources.prediction_store import RUN_ID, PredictionStore
from riskframe.sources.tables import read_table, read_tables

PERCENTILES = (0, 1, 5, 25, 50, 75, 95, 99, 100)


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each fold model on its held-out applicants.

    Returns one row per run and fold. Ties count as half, and the AUC is null if the fold has only one class.
    """
    return metrics.roc_auc(
        _read_held_out_scores(spark, data_dir), [RUN_ID, FOLD], "score", TARGET
    )


def approx_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`fold_auc` to within 0.002, using quantile sketches instead of a sort."""
    return metrics.approx_roc_auc(
        _read_held_out_scores(spark, data_dir), [RUN_ID, FOLD], "score", TARGET
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of each run.

    Returns one row per run and distinct out-of-fold score, with the true and false positive counts at or above
    that threshold.
    """
    return metrics.roc_curve(
        _read_held_out_scores(spark, data_dir), [RUN_ID], "score", TARGET
    )


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gains table that compares predicted and observed default rates, to check calibration.

    Returns one row per run and out-of-fold score decile, highest risk first. Tied scores stay in the same band.
    """
    return gains_table(
        _read_held_out_scores(spark, data_dir), [RUN_ID], "score", TARGET
    )


def auc_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's out-of-fold AUC by applicant history count, to evaluate thin-file performance."""
    tables = read_tables(
        spark, data_dir, (FOLD_PREDICTIONS, TRAIN, *COVERAGE_FLAG_COLUMNS)
    )
    return runs.compute_auc_by_history_count(tables[FOLD_PREDICTIONS], tables)


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored runs by the unweighted mean of their fold AUCs.

    Returns one row per run, including the pooled AUC of all its held-out scores.
    """
    return runs.build_leaderboard(
        *read_tables(spark, data_dir, (FOLD_PREDICTIONS, TRAIN)).values()
    )


def compare_blends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare individual runs with their blends, to decide whether to blend the test scores.

    Returns one row for each run and each of the two blends, with its AUC on the applicants held out by every run.
    """
    return runs.compare_candidates(
        *read_tables(spark, data_dir, (FOLD_PREDICTIONS, TRAIN)).values()
    )


def approx_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine approximate percentiles of each fold model's held-out and test scores.

    Helps detect models whose test score distribution has shifted or narrowed. Percentiles 0 and 100 are exact.
    """
    scores = runs.get_valid_scores(read_table(spark, data_dir, FOLD_PREDICTIONS))
    percentiles = metrics.approx_percentiles(
        scores, [RUN_ID, FOLD, DATA_SET], "score", PERCENTILES
    )
    return percentiles.withColumnRenamed("n", "n_scores")


def fold_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert test scores to ranks, which are comparable across differently calibrated models.

    Returns one row per run, fold and applicant. The lowest score has rank 1, and ties get their average rank.
    """
    return runs.WITHIN_RUN_BLENDER.ranks(_read_test_scores(spark, data_dir))


def mean_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean probability per run and test applicant, over the folds that scored the applicant.

    ``run_mean`` is the mean of all the run's test scores and serves as a baseline for the blended scores.
    """
    blends = runs.compute_mean_blends(read_table(spark, data_dir, FOLD_PREDICTIONS))
    return blends.selectExpr(
        RUN_ID, APPLICANT_ID, "n_models AS n_folds", "mean_blend AS blend", "run_mean"
    )


def rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the ranks from each run's fold models into a single ranking of the test applicants.

    ``blend`` is the harmonic mean of the ranks, min-max scaled to [0, 1] within the run. It is null if all
    means are equal.
    """
    blends = runs.WITHIN_RUN_BLENDER.blend(_read_test_scores(spark, data_dir))
    return blends.selectExpr(
        RUN_ID, APPLICANT_ID, "n_models AS n_folds", "hmean_rank", "rank_blend AS blend"
    )


def approx_rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`rank_blend` to within 0.01, using quantile sketches instead of a sort."""
    blends = runs.compute_approx_rank_blends(
        read_table(spark, data_dir, FOLD_PREDICTIONS)
    )
    return blends.selectExpr(
        RUN_ID, APPLICANT_ID, "n_models AS n_folds", "rank_blend AS blend"
    )


def blend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equally weighted ensemble of all stored fold models.

    Returns one row per test applicant with the mean blend and the rank blend. Both are null if no model scored
    the applicant.
    """
    return runs.blend_all_runs(
        *read_tables(spark, data_dir, (FOLD_PREDICTIONS, TEST)).values()
    )


def write_submissions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the best stored run as the score files ``mean_sub`` and ``hmean_rank_sub``.

    Each file lists every test applicant, with an empty score where the run has none. The files are read back
    and returned.
    """
    predictions, train, test = read_tables(
        spark, data_dir, (FOLD_PREDICTIONS, TRAIN, TEST)
    ).values()
    run_id = runs.get_best_run_id(predictions, train)
    output = output or create_scratch_folder(spark, "submissions")
    write_score_files(checkpoint(runs.blend_one_run(predictions, run_id, test)), output)
    submissions = read_score_files(spark, output)
    return submissions.select(
        "file_name", APPLICANT_ID, lit(run_id).cast("string").alias(RUN_ID), TARGET
    )


def prediction_store_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the test scores of all runs, initialising the store with the first run and appending the rest.

    Returns the store's contents, with one row per run and applicant and one column per fold.
    """
    predictions = read_table(spark, data_dir, FOLD_PREDICTIONS).filter(
        col(DATA_SET) == "test"
    )
    applicant_scores = predictions.groupBy(RUN_ID, APPLICANT_ID).agg(
        *runs.build_fold_score_aggregates()
    )
    is_first_run = col(RUN_ID) == lit(predictions.agg(F.min(RUN_ID)).first()[0])
    store = PredictionStore(
        spark, output or create_scratch_folder(spark, "predictions")
    )
    store.save_runs(applicant_scores.filter(is_first_run))
    store.save_runs(applicant_scores.filter(~is_first_run))
    return store.read()


def _read_held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.get_held_out_scores(
        *read_tables(spark, data_dir, (FOLD_PREDICTIONS, TRAIN)).values()
    )


def _read_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.get_data_set_scores(
        read_table(spark, data_dir, FOLD_PREDICTIONS), "test"
    )
