"""DuckDB reference SQL for the queries in :mod:`riskframe.queries.histories`."""

from riskframe.queries.categories_sql import (
    ENCODED_PREVIOUS_APPLICATIONS,
    PREVIOUS_CATEGORIES,
)
from riskframe.queries.sql_parts import dictionary_sql, format_list, nan_to_null

POS_CASH_NUMERIC_COLUMNS = (
    "months_balance",
    "cnt_instalment",
    "cnt_instalment_left",
    "amt_outstanding",
    "days_past_due",
)
CARD_NUMERIC_COLUMNS = (
    "months_balance",
    "amt_balance",
    "amt_limit",
    "amt_drawn",
    "amt_payment",
    "limit_use",
    "days_past_due",
)
PREVIOUS_NUMERIC_COLUMNS = (
    "amt_asked",
    "amt_credit",
    "amt_annuity",
    "down_payment_rate",
    "cnt_payment",
    "days_decision",
)
PAYMENT_NUMERIC_COLUMNS = (
    "instalment_no",
    "days_due",
    "days_paid",
    "amt_instalment",
    "amt_payment",
)
CREDIT_NUMERIC_COLUMNS = (
    "days_credit",
    "days_credit_end",
    "days_overdue",
    "amt_credit_sum",
    "amt_credit_sum_debt",
    "amt_credit_sum_overdue",
    "amt_annuity",
)

IS_LATE = "status IN ('1', '2', '3', '4', '5')"

APPLICANTS = """
    SELECT 'train' AS data_set, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS data_set, * FROM application_test"""

_NUNIQUE = "count(DISTINCT [{0}]) AS {0}_nunique"


def means(columns: tuple[str, ...], fill_value: str = "-99") -> str:
    """Return SQL expressions that average each column after replacing missing values with ``fill_value``."""
    return format_list(
        columns, f"avg(coalesce({nan_to_null('{0}')}, {fill_value})) AS {{0}}"
    )


def aggregate_by_applicant(relation: str, aggregates: str) -> str:
    """Return SQL that aggregates ``relation`` by applicant, excluding null applicant IDs."""
    return f"SELECT sk_id_curr, {aggregates} FROM {relation} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"


def pos_cash_features_sql(fill_value: str) -> str:
    """Return SQL for the POS and cash loan features, replacing missing numeric values with ``fill_value``."""
    category_counts = format_list(
        ("contract_status", "pay_channel"), "count(*) AS {0}_count, " + _NUNIQUE
    )
    return aggregate_by_applicant(
        "pos_cash_balance",
        f"{means(POS_CASH_NUMERIC_COLUMNS, fill_value)}, {category_counts}",
    )


def card_features_sql(fill_value: str) -> str:
    """Return SQL for the credit card features, replacing missing numeric values with ``fill_value``."""
    category_counts = format_list(
        ["contract_status"], _NUNIQUE + ", count(*) AS {0}_count"
    )
    return aggregate_by_applicant(
        "credit_card_balance",
        f"{means(CARD_NUMERIC_COLUMNS, fill_value)}, {category_counts}",
    )


POS_CASH_FEATURES = pos_cash_features_sql("-99")

CARD_FEATURES = card_features_sql("-99")

BALANCES_WITH_STATISTICS = f"""
    SELECT b.row_no, b.sk_id_prev, b.sk_id_curr, b.months_balance,
           contract_status_count, contract_status_nunique, pay_channel_count, pay_channel_nunique
    FROM pos_cash_balance b LEFT JOIN ({POS_CASH_FEATURES}) USING (sk_id_curr)"""

PREVIOUS_FEATURES = aggregate_by_applicant(
    f"({ENCODED_PREVIOUS_APPLICATIONS})",
    means(PREVIOUS_CATEGORIES + PREVIOUS_NUMERIC_COLUMNS),
)

CATEGORY_DISTINCT_COUNTS = format_list(
    PREVIOUS_CATEGORIES, "count(DISTINCT {0}) AS nunique_{0}"
)

PREVIOUS_WITH_DISTINCT_COUNTS = f"""
    SELECT * EXCLUDE ({", ".join(PREVIOUS_CATEGORIES)})
    FROM previous_application
    LEFT JOIN ({aggregate_by_applicant("previous_application", CATEGORY_DISTINCT_COUNTS)}) USING (sk_id_curr)"""

INSTALLMENT_FEATURES = f"""
    SELECT * FROM (SELECT data_set, sk_id_curr FROM ({APPLICANTS}))
    LEFT JOIN ({aggregate_by_applicant("installments_payments", "count(*) AS n_payments, " + means(PAYMENT_NUMERIC_COLUMNS))})
    USING (sk_id_curr)"""

_APPLICANT_EXISTS_TEMPLATE = (
    "EXISTS (SELECT 1 FROM {0} h WHERE h.sk_id_curr = a.sk_id_curr)"
)

HISTORY_COVERAGE = f"""
    SELECT data_set, has_pos_cash, has_card, has_bureau, has_previous, count(*) AS n_applicants,
           CAST(sum(target) AS BIGINT) AS n_defaults, sum(target) / count(*) AS default_rate
    FROM (
        SELECT data_set, target,
               {_APPLICANT_EXISTS_TEMPLATE.format("pos_cash_balance")} AS has_pos_cash,
               {_APPLICANT_EXISTS_TEMPLATE.format("credit_card_balance")} AS has_card,
               {_APPLICANT_EXISTS_TEMPLATE.format("bureau")} AS has_bureau,
               {_APPLICANT_EXISTS_TEMPLATE.format("previous_application")} AS has_previous
        FROM ({APPLICANTS}) a
    ) GROUP BY ALL"""

CREDIT_FLAGS = f"""
    SELECT sk_id_bureau, max(if(months_balance >= -3, 1, 0)) AS has_fresh_installment,
           max(if(code > 2, 1, 0)) AS has_dpds, max(if({IS_LATE}, 1, 0)) AS has_late_status
    FROM bureau_balance LEFT JOIN ({dictionary_sql("bureau_balance", "status")}) ON status = value
    WHERE sk_id_bureau IS NOT NULL GROUP BY sk_id_bureau"""

CREDITS_WITH_FLAGS = f"""
    SELECT sk_id_bureau, sk_id_curr, n_months, has_fresh_installment, has_dpds
    FROM bureau
    LEFT JOIN (SELECT sk_id_bureau, count(*) AS n_months FROM bureau_balance GROUP BY 1) USING (sk_id_bureau)
    LEFT JOIN ({CREDIT_FLAGS}) USING (sk_id_bureau)"""

_CREDIT_COUNT_AGGREGATES = "count(*) AS entries_in, count(*) FILTER (WHERE credit_active = 'Active') AS amt_active_credits"
_CREDIT_DISTINCT_COUNTS = format_list(
    ("credit_active", "credit_currency", "credit_type"), _NUNIQUE
)

CREDIT_COUNTS = aggregate_by_applicant(
    "bureau", f"{_CREDIT_COUNT_AGGREGATES}, {_CREDIT_DISTINCT_COUNTS}"
)


def _with_gaps(relation: str) -> str:
    return f"""
        SELECT *, row_number() OVER newest_first AS recency_no,
               coalesce(CAST(lag(days_credit) OVER newest_first AS BIGINT) - days_credit, 0) AS gap
        FROM {relation} WHERE sk_id_curr IS NOT NULL
        WINDOW newest_first AS (PARTITION BY sk_id_curr ORDER BY days_credit DESC NULLS LAST, sk_id_bureau)"""


CREDIT_GAPS = f"""
    SELECT sk_id_bureau, b.sk_id_curr, b.days_credit, recency_no, gap AS days_credit_diff
    FROM bureau b LEFT JOIN ({_with_gaps("bureau")}) USING (sk_id_bureau)"""

CREDIT_INTERVAL_STATISTICS = aggregate_by_applicant(
    f"({_with_gaps('bureau')})",
    """count(*) AS entries_in, count(nullif(gap, 0)) AS n_gaps, avg(gap) AS days_credit_diff,
       stddev_samp(nullif(gap, 0)) AS days_credit_diff_std""",
)

GAP_STDDEVS = f"SELECT sk_id_curr, n_gaps, days_credit_diff_std FROM ({CREDIT_INTERVAL_STATISTICS})"


def _null_safe_sum(column: str) -> str:
    return f"sum(coalesce({nan_to_null(column)}, 0))"


def _debt_ratios_sql(zero_division: str, fill_value: str) -> str:
    def ratio_sql(numerator: str, denominator: str) -> str:
        quotient = f"""CASE WHEN {_null_safe_sum(denominator)} <> 0 THEN {_null_safe_sum(numerator)} / {_null_safe_sum(denominator)}
                            WHEN {_null_safe_sum(numerator)} <> 0 THEN {_null_safe_sum(numerator)} * {zero_division} END"""
        return f"coalesce({nan_to_null(quotient)}, {fill_value})"

    return f"""{ratio_sql("c.amt_credit_sum_debt", "c.amt_credit_sum")} AS debt_credit_ratio,
               {ratio_sql("c.amt_credit_sum_overdue", "c.amt_credit_sum_debt")} AS overdue_debt_ratio"""


_INFINITY = "'inf'::DOUBLE"

DEBT_RATIOS = aggregate_by_applicant(
    "bureau c",
    f"""{_null_safe_sum("amt_credit_sum")} AS total_credit, {_null_safe_sum("amt_credit_sum_debt")} AS total_debt,
        {_null_safe_sum("amt_credit_sum_overdue")} AS total_overdue_debt, {_debt_ratios_sql(_INFINITY, "NULL")}""",
)


def bureau_features_sql(relation: str = "bureau", null_aware: bool = False) -> str:
    """Return SQL that computes the bureau features from the credits in ``relation``."""
    fill_value, zero_division, overdue_column = (
        ("NULL", "NULL", "has_late_status")
        if null_aware
        else ("-99", _INFINITY, "has_dpds")
    )
    flags_sql = f"SELECT sk_id_bureau, has_fresh_installment, {overdue_column} AS has_dpds FROM ({CREDIT_FLAGS})"
    return aggregate_by_applicant(
        f"({_with_gaps(relation)}) c LEFT JOIN ({flags_sql}) USING (sk_id_bureau)",
        f"""{means(CREDIT_NUMERIC_COLUMNS, fill_value)}, {_CREDIT_DISTINCT_COUNTS}, {_CREDIT_COUNT_AGGREGATES}, avg(gap) AS days_credit_diff,
            coalesce(stddev_samp(nullif(gap, 0)), {fill_value}) AS days_credit_diff_std, {_debt_ratios_sql(zero_division, fill_value)},
            {means(("has_fresh_installment", "has_dpds"), fill_value)}""",
    )


BUREAU_FEATURES = bureau_features_sql()

REPAYMENT_BEHAVIOUR = f"""
    WITH payments AS (
        SELECT * REPLACE ({format_list(("amt_instalment", "amt_payment"), "if(isfinite({0}) AND {0} > 0, {0}, 0) AS {0}")}),
               row_number() OVER (PARTITION BY sk_id_curr, sk_id_prev, instalment_no ORDER BY row_no DESC) AS age
        FROM installments_payments
    ),
    paid AS (
        SELECT sk_id_curr, sk_id_prev, instalment_no, sum(amt_payment) AS total, max(days_paid)::BIGINT AS last_day
        FROM payments WHERE amt_payment > 0 GROUP BY ALL
    ),
    instalments AS (
        SELECT *, if(last_day < days_due, 0, last_day - days_due) AS delay
        FROM payments LEFT JOIN paid USING (sk_id_curr, sk_id_prev, instalment_no)
        WHERE age = 1 AND sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL AND instalment_no IS NOT NULL
    )
    SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS n_loans, count(*) AS n_instalments,
           count(*) FILTER (amt_instalment > 0 AND total IS NULL) AS n_unpaid, count(*) FILTER (delay > 0) AS n_late,
           avg(delay) AS mean_delay, max(delay) AS max_delay,
           sum(least(coalesce(total, 0), amt_instalment)) / nullif(sum(amt_instalment), 0) AS paid_share
    FROM instalments GROUP BY sk_id_curr"""
