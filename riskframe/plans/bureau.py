"""Credit bureau features, describing the credits that applicants hold with other lenders."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, when

from riskframe.functions.numeric import fill_if_missing, null_if_nan, safe_divide
from riskframe.operators.columns import numeric_columns, text_columns
from riskframe.operators.encoding import first_values
from riskframe.operators.gaps import GapSummary
from riskframe.operators.joins import star_join, suffix_duplicate_columns
from riskframe.operators.rollup import N_ROWS, Rollup
from riskframe.plans.recipe import CLASSIC_CONFIG, LATE_STATUSES, FeatureConfig
from riskframe.schema import (
    APPLICANT_ID,
    BUREAU_BALANCE,
    CREDIT_ID,
    REQUIRED_COLUMNS,
    ROW_NO,
)

# The status of an active credit, the oldest month that counts as recent, and the number of non-overdue statuses.
ACTIVE = "Active"
OLDEST_RECENT_MONTH = -3
N_ORDINARY_STATUSES = 3

FLAGS = ("has_fresh_installment", "has_dpds")
# TOTALS maps each total to its source column; RATIOS maps each ratio to its (numerator, denominator) source columns.
TOTALS = {
    "total_credit": "amt_credit_sum",
    "total_debt": "amt_credit_sum_debt",
    "total_overdue_debt": "amt_credit_sum_overdue",
}
RATIOS = {
    "debt_credit_ratio": ("amt_credit_sum_debt", "amt_credit_sum"),
    "overdue_debt_ratio": ("amt_credit_sum_overdue", "amt_credit_sum_debt"),
}


def any_month(condition: Column) -> Column:
    """Return an aggregate that is 1 if any month of the credit meets the condition, else 0."""
    return F.max(when(condition, 1).otherwise(0))


def is_recent_month() -> Column:
    """Return whether a balance row is for a recent month."""
    return col("months_balance") >= OLDEST_RECENT_MONTH


def is_late() -> Column:
    """Return whether a balance row reports a late payment."""
    return col("status").isin(*LATE_STATUSES)


def aggregate_credit_balances(
    balance: DataFrame, config: FeatureConfig = CLASSIC_CONFIG, *extra_aggs: Column
) -> DataFrame:
    """Aggregate monthly balances per credit into the means of any extra numeric columns, ``FLAGS`` and ``extra_aggs``."""
    if config.overdue_statuses is None:
        # Non-overdue statuses are by far the most common, so assume they are the first to appear.
        non_overdue_statuses = first_values(
            balance, "status", ROW_NO, N_ORDINARY_STATUSES
        )
        is_overdue = isnotnull("status") & ~col("status").isin(non_overdue_statuses)
    else:
        is_overdue = col("status").isin(*config.overdue_statuses)
    extra_cols = numeric_columns(balance, exclude=REQUIRED_COLUMNS[BUREAU_BALANCE])
    return (
        balance.filter(isnotnull(CREDIT_ID))
        .groupBy(CREDIT_ID)
        .agg(
            *(avg(null_if_nan(name)).alias(name) for name in extra_cols),
            any_month(is_recent_month()).alias("has_fresh_installment"),
            any_month(is_overdue).alias("has_dpds"),
            *extra_aggs,
        )
    )


class CreditIntervalAggregator(GapSummary):
    """Aggregates the intervals between each applicant's credit opening days into feature columns."""

    def __init__(self) -> None:
        super().__init__(APPLICANT_ID, "days_credit")

    def finish(self, partials: DataFrame) -> DataFrame:
        """Finalize merged partial aggregates into one row per applicant."""
        column_mapping = {
            "n_events": "entries_in",
            "mean_gap": "days_credit_diff",
            "gap_std": "days_credit_diff_std",
        }
        return super().finish(partials).withColumnsRenamed(column_mapping)


def count_credits(credits: DataFrame) -> DataFrame:
    """Count each applicant's credits (``entries_in``), active credits and distinct values per categorical column."""
    categorical_cols = text_columns(credits)
    summary = Rollup(APPLICANT_ID, totals=["_active"], categories=categorical_cols).of(
        _with_active_flag(credits)
    )
    return summary.select(
        APPLICANT_ID,
        *_count_columns(),
        *(f"{name}_nunique" for name in categorical_cols),
    )


def compute_debt_totals(
    credits: DataFrame, config: FeatureConfig = CLASSIC_CONFIG
) -> DataFrame:
    """Compute ``TOTALS`` and ``RATIOS`` per applicant. Undefined ratios are null."""
    summary = (
        Rollup(APPLICANT_ID, totals=list(TOTALS.values()))
        .of(credits)
        .withColumns(_ratio_columns(config))
    )
    totals = (
        col(f"{amount_col}_total").alias(name) for name, amount_col in TOTALS.items()
    )
    return summary.select(APPLICANT_ID, *totals, *RATIOS)


def build_bureau_features(
    credits: DataFrame, flags: DataFrame, config: FeatureConfig = CLASSIC_CONFIG
) -> DataFrame:
    """Build all bureau features per applicant from the credits and the output of :func:`aggregate_credit_balances`.

    Amounts, counts and categories share one rollup; the interval aggregation reads only the opening days.
    Both results are partitioned by applicant, so joining them needs no additional shuffle.
    """
    numeric_cols = numeric_columns(credits, exclude=(ROW_NO, APPLICANT_ID, CREDIT_ID))
    categorical_cols = text_columns(credits)
    (flags,) = suffix_duplicate_columns(
        credits.columns, [flags], ["_balance"], CREDIT_ID
    )
    flag_cols = flags.drop(CREDIT_ID).columns
    rollup = Rollup(
        APPLICANT_ID,
        [*numeric_cols, *flag_cols],
        ["_active", *TOTALS.values()],
        categories=categorical_cols,
        fill=config.fill,
    )
    summary = rollup.of(
        _with_active_flag(credits).join(flags, CREDIT_ID, "left")
    ).withColumns(_ratio_columns(config))
    return star_join(
        summary,
        [CreditIntervalAggregator().of(credits).drop("entries_in")],
        APPLICANT_ID,
    ).select(
        APPLICANT_ID,
        *numeric_cols,
        *(f"{name}_nunique" for name in categorical_cols),
        *_count_columns(),
        "days_credit_diff",
        *(
            fill_if_missing(name, config.fill).alias(name)
            for name in ("days_credit_diff_std", *RATIOS)
        ),
        *flag_cols,
    )


def get_dependent_features(columns: Collection[str]) -> set[str]:
    """Return the bureau features that depend on the given credit columns."""
    return {
        *columns,
        *(
            name
            for name, amount_cols in RATIOS.items()
            if set(amount_cols) & set(columns)
        ),
    }


def _with_active_flag(credits: DataFrame) -> DataFrame:
    return credits.withColumn("_active", (col("credit_active") == ACTIVE).cast("int"))


def _count_columns() -> list[Column]:
    return [
        col(N_ROWS).alias("entries_in"),
        col("_active_total").cast("bigint").alias("amt_active_credits"),
    ]


def _ratio_columns(config: FeatureConfig) -> dict[str, Column]:
    return {
        name: safe_divide(f"{num}_total", f"{denom}_total", config.infinite_ratios)
        for name, (num, denom) in RATIOS.items()
    }
