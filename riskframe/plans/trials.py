"""Score and rank the trials in a hyperparameter search log, and track the running best trial.

The log has one row per ``search_id`` and ``trial_no``, and may contain duplicates. Each row holds the
trial's parameters and ``folds``: the held-out row count ``n_rows`` and the ``auc`` of each fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from riskframe.learning.search import SEARCH_SPACE
from riskframe.operators.folds import N_FOLDS
from riskframe.operators.ranking import SCORE_DECIMALS, with_place
from riskframe.operators.slicing import with_preceding_aggregates

SEARCH_ID = "search_id"
TRIAL_NO = "trial_no"
PARAMETERS = list(SEARCH_SPACE)

_IS_VALID_FOLD = "f.n_rows > 0 AND f.auc IS NOT NULL AND NOT isnan(f.auc)"
_BEST_COLUMNS = [
    f"_best.{TRIAL_NO} AS best_trial_no",
    "_best.score AS best_score",
    *(f"_best.{name}" for name in PARAMETERS),
]


def score_trials(trial_log: DataFrame) -> DataFrame:
    """Return deduplicated trials with their parameters, per-fold AUCs, ``n_folds``, ``score`` and ``score_std``.

    Failed and empty folds are excluded. The mean and standard deviation are weighted by fold size.
    """

    def weighted_mean_sql(value_expr: str) -> str:
        weighted_sum = (
            f"aggregate(_counting, 0D, (sum, f) -> sum + f.n_rows * {value_expr})"
        )
        return f"try_divide({weighted_sum}, aggregate(_counting, 0D, (sum, f) -> sum + f.n_rows))"

    return (
        trial_log.selectExpr(
            "*",
            f"filter(folds, f -> {_IS_VALID_FOLD}) AS _counting",
            f"transform(folds, f -> if({_IS_VALID_FOLD}, f.auc, NULL)) AS _aucs",
        )
        .withColumn("score", expr(weighted_mean_sql("f.auc")))
        .selectExpr(
            SEARCH_ID,
            TRIAL_NO,
            *PARAMETERS,
            *(f"get(_aucs, {fold}) AS auc_{fold}" for fold in range(N_FOLDS)),
            "coalesce(array_size(_counting), 0) AS n_folds",
            "score",
            f"if(array_min(_aucs) = array_max(_aucs), 0, sqrt({weighted_mean_sql('pow(f.auc - score, 2)')})) AS score_std",
        )
        .distinct()
    )


def rank_trials(trial_log: DataFrame) -> DataFrame:
    """Return :func:`score_trials` with each trial's rank (``place``) within its search. Ties share a rank."""
    return with_place(
        score_trials(trial_log), [SEARCH_ID], "score", [SEARCH_ID, TRIAL_NO]
    )


def compute_running_best_trials(trial_log: DataFrame) -> DataFrame:
    """For each trial, return the running count ``n_trials`` and the number, score and parameters of the best so far."""
    cumulative_df = with_preceding_aggregates(
        score_trials(trial_log).select(
            SEARCH_ID, TRIAL_NO, _trial_ranking_key().alias("_own")
        ),
        by=[SEARCH_ID],
        order=col(TRIAL_NO),
        identity=[SEARCH_ID, TRIAL_NO],
        sums={"_n_earlier": lit(1)},
        maxima={"_best_earlier": col("_own")},
    )
    return cumulative_df.withColumn(
        "_best", greatest("_own", "_best_earlier")
    ).selectExpr(SEARCH_ID, TRIAL_NO, "int(_n_earlier + 1) AS n_trials", *_BEST_COLUMNS)


def get_best_trial(trial_log: DataFrame) -> Row | None:
    """Return the best trial across all searches (the earliest on ties), or ``None`` if no trial has a score."""
    scored_trials = score_trials(trial_log).filter("score IS NOT NULL")
    return scored_trials.orderBy(
        F.round("score", SCORE_DECIMALS).desc(), SEARCH_ID, TRIAL_NO
    ).first()


class SearchStatus:
    """Incremental aggregation of each search's trial count and best trial. Partials are the distinct scored trials."""

    key = SEARCH_ID
    grain = [SEARCH_ID, TRIAL_NO]

    def partials(self, trial_log: DataFrame) -> DataFrame:
        """Reduce log rows to partial results, one per distinct trial."""
        return score_trials(trial_log).select(SEARCH_ID, TRIAL_NO, "score", *PARAMETERS)

    def merge(self, partials: DataFrame) -> DataFrame:
        """Deduplicate trials across batches."""
        return partials.distinct()

    def finish(self, partials: DataFrame) -> DataFrame:
        """Aggregate the merged partial results into one row per search."""
        status = partials.groupBy(SEARCH_ID).agg(
            expr("int(count(*)) AS n_trials"),
            F.max(_trial_ranking_key()).alias("_best"),
        )
        return status.selectExpr(SEARCH_ID, "n_trials", *_BEST_COLUMNS)


def _trial_ranking_key() -> Column:
    """Build a struct whose maximum is the best-scoring trial (the earliest on ties). Null for unscored trials."""
    sort_fields = (
        f"round(score, {SCORE_DECIMALS}) AS rounded, -bigint({TRIAL_NO}) AS earliness"
    )
    return expr(
        f"if(score IS NULL, NULL, struct({sort_fields}, {TRIAL_NO}, score, {', '.join(PARAMETERS)}))"
    )
