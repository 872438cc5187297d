"""Evaluate and blend the fold predictions stored by previous runs.

The input has one row per run, fold and applicant, and may contain duplicates. ``data_set`` is
``valid`` for an applicant held out from that fold's model and ``test`` for one to be scored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnotnull, lit, min_by

from riskframe.operators.blending import Blender
from riskframe.operators.columns import create_small_df
from riskframe.operators.folds import FOLD, N_FOLDS
from riskframe.operators.joins import lookup_join
from riskframe.operators.metrics import roc_auc
from riskframe.operators.ranking import SCORE_DECIMALS, with_place
from riskframe.plans.histories import COVERAGE_FLAG_COLUMNS, with_coverage_flags
from riskframe.schema import APPLICANT_ID, DATA_SET, TARGET, TRAIN
from riskframe.sources.folders import checkpoint
from riskframe.sources.prediction_store import RUN_ID

WITHIN_RUN_BLENDER = Blender(APPLICANT_ID, model=[FOLD], by=[RUN_ID])
CROSS_RUN_BLENDER = Blender(APPLICANT_ID, model=[RUN_ID, FOLD])

HAS_SCORE = "score IS NOT NULL AND NOT isnan(score)"


def get_valid_scores(predictions: DataFrame) -> DataFrame:
    """Return deduplicated predictions, excluding null and NaN scores."""
    return (
        predictions.filter(HAS_SCORE)
        .select(RUN_ID, FOLD, APPLICANT_ID, DATA_SET, "score")
        .distinct()
    )


def get_data_set_scores(predictions: DataFrame, data_set: str) -> DataFrame:
    """Return the deduplicated scores for one data set, excluding nulls and NaNs."""
    scored_df = predictions.filter(f"{DATA_SET} = '{data_set}' AND {HAS_SCORE}")
    return scored_df.select(RUN_ID, FOLD, APPLICANT_ID, "score").distinct()


def get_held_out_scores(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Join held-out scores to their ``target``, dropping applicants that are not in ``train``."""
    return get_data_set_scores(predictions, "valid").join(
        train.select(APPLICANT_ID, TARGET), APPLICANT_ID
    )


def build_fold_score_aggregates(n_folds: int = N_FOLDS) -> list[Column]:
    """Build aggregates that pivot fold scores into ``score_0``, ``score_1``, etc. Duplicate rows have no effect."""
    return [
        expr(f"max(if({FOLD} = {fold}, nanvl(score, NULL), NULL)) AS score_{fold}")
        for fold in range(n_folds)
    ]


def compute_mean_blends(predictions: DataFrame) -> DataFrame:
    """Compute ``n_models``, ``mean_blend`` and ``run_mean`` (the run's overall mean score) per run and test applicant."""
    blends = checkpoint(
        WITHIN_RUN_BLENDER.mean(get_data_set_scores(predictions, "test"))
    )
    run_means = blends.groupBy(RUN_ID).agg(
        expr("sum(mean_blend * n_models) / sum(n_models) AS run_mean")
    )
    return lookup_join(blends, run_means, [RUN_ID], [APPLICANT_ID])


def compute_approx_rank_blends(predictions: DataFrame) -> DataFrame:
    """Compute ``n_models`` and the approximate ``rank_blend`` per run and test applicant."""
    # Deduplicating by applicant co-locates each applicant's scores. They are then partially aggregated
    # before the blend's shuffle, so this is the only shuffle of the full data set.
    scores = (
        predictions.filter(f"{DATA_SET} = 'test'")
        .groupBy(RUN_ID, APPLICANT_ID)
        .agg(array(*build_fold_score_aggregates()).alias("scores"))
        .selectExpr(RUN_ID, APPLICANT_ID, f"posexplode(scores) AS ({FOLD}, score)")
        .filter(HAS_SCORE)
    )
    return WITHIN_RUN_BLENDER.approx_rank_blend(checkpoint(scores))


def build_leaderboard(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Return each run's count of folds with an AUC, ``mean_auc``, ``pooled_auc`` over all rows and rank (``place``)."""
    # Emit each row twice: once for its fold and once with a null fold for the pooled AUC.
    scores = get_held_out_scores(predictions, train).withColumn(
        FOLD, expr(f"explode(array({FOLD}, NULL))")
    )
    run_metrics = (
        roc_auc(scores, [RUN_ID, FOLD], "score", TARGET)
        .groupBy(RUN_ID)
        .agg(
            expr(f"int(count(auc) FILTER (WHERE {FOLD} IS NOT NULL)) AS n_folds"),
            expr(f"avg(auc) FILTER (WHERE {FOLD} IS NOT NULL) AS mean_auc"),
            expr(f"max(auc) FILTER (WHERE {FOLD} IS NULL) AS pooled_auc"),
        )
    )
    flagged_metrics = checkpoint(
        run_metrics.withColumn("_is_rated", isnotnull("mean_auc"))
    )
    return with_place(flagged_metrics, ["_is_rated"], "mean_auc", [RUN_ID]).drop(
        "_is_rated"
    )


def compute_auc_by_history_count(
    predictions: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the out-of-fold AUC by run and ``n_histories``, the number of history tables containing the applicant."""
    n_histories = " + ".join(f"int({flag})" for flag in COVERAGE_FLAG_COLUMNS.values())
    applicants = with_coverage_flags(tables[TRAIN], tables).selectExpr(
        APPLICANT_ID, TARGET, f"{n_histories} AS n_histories"
    )
    return roc_auc(
        get_data_set_scores(predictions, "valid").join(applicants, APPLICANT_ID),
        [RUN_ID, "n_histories"],
        "score",
        TARGET,
    )


def get_best_run_id(predictions: DataFrame, train: DataFrame) -> str | None:
    """Return the top-ranked run's ID, breaking ties by smallest ID, or ``None`` if no run has an AUC."""
    return (
        build_leaderboard(predictions, train)
        .filter("place = 1")
        .agg(F.min(RUN_ID))
        .first()[0]
    )


def blend_one_run(
    predictions: DataFrame, run_id: str | None, test: DataFrame
) -> DataFrame:
    """Return one run's ``mean_blend`` and ``rank_blend`` per test applicant, with nulls for unscored applicants."""
    scores = get_data_set_scores(predictions.filter(col(RUN_ID) == lit(run_id)), "test")
    return test.select(APPLICANT_ID).join(
        CROSS_RUN_BLENDER.blend(scores), APPLICANT_ID, "left"
    )


def blend_all_runs(predictions: DataFrame, test: DataFrame) -> DataFrame:
    """Return mean and rank blends of all runs' fold models per test applicant, ranking only within ``test``."""
    applicants = test.select(APPLICANT_ID)
    scores = checkpoint(
        get_data_set_scores(predictions, "test").join(
            applicants, APPLICANT_ID, "left_semi"
        )
    )
    blends = applicants.join(CROSS_RUN_BLENDER.blend(scores), APPLICANT_ID, "left")
    return blends.selectExpr(
        APPLICANT_ID, "coalesce(n_models, 0) AS n_models", "mean_blend", "rank_blend"
    )


def compare_candidates(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Compute the out-of-fold AUC of each run (``run:<id>``) and of their ``mean`` and ``hmean_rank`` blends.

    All candidates are evaluated on the same applicants: those with a held-out score in every run.
    """
    out_of_fold = checkpoint(
        get_held_out_scores(predictions, train)
        .groupBy(APPLICANT_ID, TARGET, RUN_ID)
        .agg(min_by("score", FOLD).alias("score"))
    )
    runs = out_of_fold.select(RUN_ID).distinct()
    common_applicants = (
        out_of_fold.groupBy(APPLICANT_ID).count().filter(col("count") == runs.count())
    )
    common_scores = checkpoint(
        out_of_fold.join(common_applicants, APPLICANT_ID, "left_semi")
    )

    blend_names = {"mean": "mean_blend", "hmean_rank": "hmean_rank"}
    blends = (
        Blender(APPLICANT_ID, model=[RUN_ID])
        .unscaled(common_scores, F.max(TARGET).alias(TARGET))
        .select(
            TARGET,
            *(
                F.round(column, SCORE_DECIMALS).alias(name)
                for name, column in blend_names.items()
            ),
        )
        .unpivot(TARGET, list(blend_names), "candidate", "score")
    )
    candidate_expr = f"'run:' || {RUN_ID} AS candidate"
    aucs = roc_auc(
        blends.unionByName(common_scores.selectExpr(TARGET, candidate_expr, "score")),
        ["candidate"],
        "score",
        TARGET,
    )

    # Include every candidate even when the runs have no applicants in common.
    blend_candidates = create_small_df(
        runs.sparkSession,
        ({"candidate": name} for name in blend_names),
        "candidate string",
    )
    candidate_aucs = blend_candidates.union(runs.selectExpr(candidate_expr)).join(
        aucs, "candidate", "left"
    )
    return candidate_aucs.selectExpr(
        "candidate", "coalesce(n_rows, 0) AS n_rows", "auc"
    )
