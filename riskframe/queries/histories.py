"""Queries for history table aggregations and their intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from riskframe import schema
from riskframe.operators.gaps import with_event_gaps
from riskframe.plans import bureau, histories, repayments
from riskframe.plans.recipe import CLASSIC_CONFIG
from riskframe.schema import (
    APPLICANT_ID,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_ID,
    DATA_SET,
    LOAN_ID,
    PREVIOUS,
    ROW_NO,
)
from riskframe.sources.folders import create_scratch_folder
from riskframe.sources.tables import read_table, read_tables


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate point-of-sale (POS) and cash loan balances by applicant.

    Returns one row per applicant with the mean of each numeric column (missing values filled with -99), and
    the row count and distinct count of each categorical column, including nulls.
    """
    balances_df = read_table(spark, data_dir, schema.POS_CASH)
    return histories.build_pos_cash_rollup(balances_df).of(balances_df)


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit card balances by applicant.

    Uses the same aggregations as :func:`pos_cash_features`. Infinite values, such as utilisation of a zero
    credit limit, propagate to the mean.
    """
    balances_df = read_table(spark, data_dir, schema.CREDIT_CARD)
    return histories.build_credit_card_rollup(balances_df).of(balances_df)


def attach_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-applicant statistics to monthly loan balances for row-level analysis.

    Each row gets its applicant's row count and distinct count per categorical column. These are null if the
    applicant ID is null.
    """
    balances_df = read_table(spark, data_dir, schema.POS_CASH)
    enriched_df = histories.with_category_statistics(balances_df)
    return enriched_df.select(
        ROW_NO,
        LOAN_ID,
        APPLICANT_ID,
        "months_balance",
        *enriched_df.columns[len(balances_df.columns) :],
    )


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications to this lender by applicant.

    Returns one row per applicant. Categorical columns are label-encoded and averaged like the numeric columns,
    with missing values filled with -99.
    """
    previous_df = read_table(spark, data_dir, PREVIOUS)
    return histories.summarise_previous(
        previous_df, f"{create_scratch_folder(spark, 'categories')}/dictionaries"
    )


def previous_category_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct categories in previous applications, as an alternative to averaging encoded values.

    Keeps every row and replaces each string column with the applicant's count of distinct non-null values in
    that column.
    """
    return histories.with_category_distinct_counts(
        read_table(spark, data_dir, PREVIOUS)
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate instalment payments into candidate features not yet used by the main job.

    Returns one row per training and test applicant with the payment count and column means. These are null for
    applicants with no payments.
    """
    tables = read_tables(
        spark, data_dir, (*schema.APPLICATION_TABLES, schema.INSTALLMENTS)
    )
    payment_stats_df = histories.summarise_installments(tables[schema.INSTALLMENTS])
    applicants_df = histories.union_applications(tables).select(DATA_SET, APPLICANT_ID)
    return applicants_df.join(payment_stats_df, APPLICANT_ID, "left").select(
        DATA_SET, *payment_stats_df.columns
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history coverage to show whether missing history correlates with default.

    Returns the applicant count and default rate for each data set and combination of the four history tables.
    """
    table_names = [name for name in schema.FEATURE_TABLES if name != BUREAU_BALANCE]
    return histories.summarise_history_coverage(
        read_tables(spark, data_dir, table_names)
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit bureau records from other lenders into one row per applicant.

    Includes numeric column means, credit counts, distinct counts, intervals between credits, two debt ratios
    and the means of the monthly balance flags. Missing or undefined values are filled with -99.
    """
    tables = read_tables(spark, data_dir, (BUREAU, BUREAU_BALANCE))
    return bureau.build_bureau_features(
        tables[BUREAU], bureau.aggregate_credit_balances(tables[BUREAU_BALANCE])
    )


def bureau_balance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each bureau credit's monthly balances into three 0/1 flags.

    ``has_fresh_installment``: any row is at most three months old. ``has_dpds``: any status is outside the
    first three distinct statuses in the table. ``has_late_status``: any status is from 1 to 5.
    """
    has_late_status = bureau.any_month(bureau.is_late()).alias("has_late_status")
    return bureau.aggregate_credit_balances(
        read_table(spark, data_dir, BUREAU_BALANCE), CLASSIC_CONFIG, has_late_status
    )


def credits_with_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join bureau credits to their monthly balance aggregates.

    Each credit gets its monthly row count and two flags. All three are null, not 0, for credits with no
    balance rows.
    """
    tables = read_tables(spark, data_dir, (BUREAU, BUREAU_BALANCE))
    flags_df = bureau.aggregate_credit_balances(
        tables[BUREAU_BALANCE], CLASSIC_CONFIG, count("*").alias("n_months")
    )
    credits_df = tables[BUREAU].select(CREDIT_ID, APPLICANT_ID)
    return credits_df.join(flags_df, CREDIT_ID, "left").select(
        CREDIT_ID, APPLICANT_ID, "n_months", *bureau.FLAGS
    )


def credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bureau credits and distinct category values per applicant.

    ``amt_active_credits`` is the count, not the amount, of credits marked exactly ``Active``. Distinct counts
    include null.
    """
    return bureau.count_credits(read_table(spark, data_dir, BUREAU))


def credit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gaps between each applicant's consecutive bureau credits.

    Each credit gets its recency rank and the days until the next credit, which is 0 for the latest credit and
    for undated credits. Both columns are null if the applicant ID is null.
    """
    credits_df = read_table(spark, data_dir, BUREAU).select(
        CREDIT_ID, APPLICANT_ID, "days_credit"
    )
    return with_event_gaps(
        credits_df, APPLICANT_ID, "days_credit", CREDIT_ID
    ).withColumnRenamed("gap", "days_credit_diff")


def credit_gap_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variability of the gaps between each applicant's bureau credits.

    Returns one row per applicant with the number of gaps between distinct opening days and their sample
    standard deviation, which requires at least two gaps.
    """
    interval_stats_df = bureau.CreditIntervalAggregator().of(
        read_table(spark, data_dir, BUREAU)
    )
    return interval_stats_df.select(APPLICANT_ID, "n_gaps", "days_credit_diff_std")


def debt_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute debt-to-credit and overdue-to-debt ratios from bureau credits.

    Returns one row per applicant with three totals and two ratios. Division by zero gives infinity, except
    that 0 / 0 gives null.
    """
    return bureau.compute_debt_totals(read_table(spark, data_dir, BUREAU))


def repayment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with their instalments and summarise repayment behaviour.

    Returns one row per applicant with instalments: unpaid and late counts, payment delays and the share paid.
    """
    return repayments.summarise_instalments(
        repayments.reconcile_payments(read_table(spark, data_dir, schema.INSTALLMENTS))
    )
