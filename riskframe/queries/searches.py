"""Reports on stored hyperparameter search trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.trials import rank_trials, compute_running_best_trials
from riskframe.schema import SEARCH_TRIALS
from riskframe.sources.csv_files import write_csv
from riskframe.sources.folders import checkpoint, create_scratch_folder
from riskframe.sources.tables import read_table


def trial_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the trials of each search and export the results as the CSV ``trial_results``.

    Returns one row per trial with its parameters, its fold AUCs, their mean and standard deviation weighted by
    fold size, and its rank.
    """
    results = checkpoint(rank_trials(read_table(spark, data_dir, SEARCH_TRIALS)))
    write_csv(
        results, f"{output or create_scratch_folder(spark, 'searches')}/trial_results"
    )
    return results


def best_trial_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the convergence of each search, to help choose a trial budget.

    Returns one row per trial with the number, score and parameters of the best trial so far. Ties go to the
    earliest trial.
    """
    return compute_running_best_trials(read_table(spark, data_dir, SEARCH_TRIALS))
