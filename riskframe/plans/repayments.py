"""Reconcile payments against instalments and aggregate repayment metrics per applicant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from riskframe.functions.numeric import finite_or_null
from riskframe.schema import APPLICANT_ID, LOAN_ID, ROW_NO

INSTALMENT_KEY = [APPLICANT_ID, LOAN_ID, "instalment_no"]


def reconcile_payments(payments: DataFrame) -> DataFrame:
    """Return one row per instalment with the amount ``due``, the amount ``covered`` and the ``delay`` in days.

    The amount due and due day come from the instalment's last row. Every row with a positive amount is a payment,
    and the latest one determines the delay, which is null if either day is missing. Missing, infinite and negative
    amounts count as 0, and rows with a null in the instalment key are dropped.
    """
    amount_due = max_by(_non_negative_amount("amt_instalment"), ROW_NO)
    last_payment_day = F.max(
        when(_non_negative_amount("amt_payment") > 0, col("days_paid").cast("bigint"))
    )
    days_late = last_payment_day - max_by("days_due", ROW_NO)
    return (
        payments.dropna(subset=INSTALMENT_KEY)
        .groupBy(*INSTALMENT_KEY)
        .agg(
            amount_due.alias("due"),
            least(F.sum(_non_negative_amount("amt_payment")), amount_due).alias(
                "covered"
            ),
            when(days_late < 0, 0).otherwise(days_late).alias("delay"),
        )
    )


def summarise_instalments(instalments: DataFrame) -> DataFrame:
    """Compute each applicant's loan count, total, unpaid and late instalment counts, delay statistics and paid share."""
    return instalments.groupBy(APPLICANT_ID).agg(
        count_distinct(LOAN_ID).alias("n_loans"),
        expr("count(*) AS n_instalments"),
        expr("count_if(due > 0 AND covered = 0) AS n_unpaid"),
        expr("count_if(delay > 0) AS n_late"),
        expr("avg(delay) AS mean_delay"),
        expr("max(delay) AS max_delay"),
        expr("try_divide(sum(covered), sum(due)) AS paid_share"),
    )


def _non_negative_amount(name: str) -> Column:
    return greatest(finite_or_null(name), lit(0.0))
