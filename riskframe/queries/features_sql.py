"""DuckDB reference SQL for the queries in :mod:`riskframe.queries.features`."""

from collections.abc import Callable, Mapping

from riskframe.queries import histories_sql as histories
from riskframe.queries.categories_sql import APPLICATION_CATEGORIES, PREVIOUS_CATEGORIES
from riskframe.queries.inputs_sql import DOWNCAST_TYPES
from riskframe.queries.sql_parts import auc_sql, encode_sql, format_list, nan_to_null

_APPLICATION_NUMERIC_TYPES = {
    "cnt_children": "INTEGER",
    "cnt_instalment": "INTEGER",
    "amt_income": "DOUBLE",
    "amt_credit": "DOUBLE",
    "amt_annuity": "DOUBLE",
    "amt_goods": "DOUBLE",
    "days_birth": "INTEGER",
    "days_employed": "INTEGER",
    "car_age": "INTEGER",
    "region_grade": "INTEGER",
    "apply_hour": "INTEGER",
    "ext_score_1": "DOUBLE",
    "ext_score_2": "DOUBLE",
    "ext_score_3": "DOUBLE",
}

_HISTORY_FEATURES = {
    "pos_cash_balance": (
        *histories.POS_CASH_NUMERIC_COLUMNS,
        "contract_status_count",
        "contract_status_nunique",
        "pay_channel_count",
        "pay_channel_nunique",
    ),
    "credit_card_balance": (
        *histories.CARD_NUMERIC_COLUMNS,
        "contract_status_nunique",
        "contract_status_count",
    ),
    "bureau": (
        *histories.CREDIT_NUMERIC_COLUMNS,
        "credit_active_nunique",
        "credit_currency_nunique",
        "credit_type_nunique",
        "entries_in",
        "amt_active_credits",
        "days_credit_diff",
        "days_credit_diff_std",
        "debt_credit_ratio",
        "overdue_debt_ratio",
        "has_fresh_installment",
        "has_dpds",
    ),
    "previous_application": (*PREVIOUS_CATEGORIES, *histories.PREVIOUS_NUMERIC_COLUMNS),
}

_SUMMARIES = {
    "pos_cash_balance": histories.POS_CASH_FEATURES,
    "credit_card_balance": histories.CARD_FEATURES,
    "bureau": histories.BUREAU_FEATURES,
    "previous_application": histories.PREVIOUS_FEATURES,
}


def _feature_matrix_sql(
    summaries: Mapping[str, str],
    history_features: Mapping[str, tuple[str, ...]],
    fill_value: str,
    transform: Callable[[str, str, str], str] = lambda table, name, value: value,
) -> str:
    numeric_exprs = ", ".join(
        transform(
            "application_%",
            name,
            f"CAST(coalesce({nan_to_null('a.' + name)}, {fill_value}) AS {dtype})",
        )
        + f" AS {name}"
        for name, dtype in _APPLICATION_NUMERIC_TYPES.items()
    )
    history_exprs = ", ".join(
        transform(table, name, f"CAST(of_{table}.{name} AS DOUBLE)")
        for table, names in history_features.items()
        for name in names
    )
    joins = " ".join(
        f"LEFT JOIN ({summary}) of_{table} USING (sk_id_curr)"
        for table, summary in summaries.items()
    )
    return f"""
        SELECT data_set, sk_id_curr, target, {format_list(APPLICATION_CATEGORIES, "a.{0}")}, {numeric_exprs},
               [{history_exprs}] AS history
        FROM ({encode_sql(f"({histories.APPLICANTS})", "application_train", APPLICATION_CATEGORIES)}) a {joins}"""


FEATURE_MATRIX = _feature_matrix_sql(_SUMMARIES, _HISTORY_FEATURES, "-99")

_NULL_AWARE_FEATURES = _HISTORY_FEATURES | {
    "previous_application": (
        *histories.PREVIOUS_NUMERIC_COLUMNS,
        *(f"nunique_{name}" for name in PREVIOUS_CATEGORIES),
    )
}

NULL_AWARE_MATRIX = _feature_matrix_sql(
    {
        "pos_cash_balance": histories.pos_cash_features_sql("NULL"),
        "credit_card_balance": histories.card_features_sql("NULL"),
        "bureau": histories.bureau_features_sql(null_aware=True),
        "previous_application": histories.aggregate_by_applicant(
            "previous_application",
            f"{histories.means(histories.PREVIOUS_NUMERIC_COLUMNS, 'NULL')}, {histories.CATEGORY_DISTINCT_COUNTS}",
        ),
    },
    _NULL_AWARE_FEATURES,
    "NULL",
)

_APPLICATION_DOUBLES = [
    name for name, dtype in _APPLICATION_NUMERIC_TYPES.items() if dtype == "DOUBLE"
]

_DOUBLE_COLUMNS_BY_TABLE = {
    "application_train": _APPLICATION_DOUBLES,
    "application_test": _APPLICATION_DOUBLES,
    "pos_cash_balance": ["amt_outstanding"],
    "credit_card_balance": [
        "amt_balance",
        "amt_limit",
        "amt_drawn",
        "amt_payment",
        "limit_use",
    ],
    "bureau": [
        "amt_credit_sum",
        "amt_credit_sum_debt",
        "amt_credit_sum_overdue",
        "amt_annuity",
    ],
    "previous_application": [
        "amt_asked",
        "amt_credit",
        "amt_annuity",
        "down_payment_rate",
    ],
}

_RATIO_SOURCE_COLUMNS = {
    "debt_credit_ratio": ["amt_credit_sum_debt", "amt_credit_sum"],
    "overdue_debt_ratio": ["amt_credit_sum_overdue", "amt_credit_sum_debt"],
}


def _has_column_action(action: str, table: str, columns: list[str]) -> str:
    return f"EXISTS (FROM fates WHERE action = '{action}' AND table_name LIKE '{table}' AND column_name IN {columns})"


def _rounded_table_cte(table: str) -> str:
    rounded_exprs = ", ".join(
        f"if({_has_column_action('cast', table, [name])}, CAST(TRY_CAST({name} AS FLOAT) AS DOUBLE), {name}) AS {name}"
        for name in _DOUBLE_COLUMNS_BY_TABLE[table]
    )
    return f"{table} AS (SELECT * REPLACE ({rounded_exprs}) FROM {table})"


def _null_if_dropped(table: str, name: str, value: str) -> str:
    source_columns = _RATIO_SOURCE_COLUMNS.get(name, [name])
    if source_columns[0] not in _DOUBLE_COLUMNS_BY_TABLE.get(
        table, _APPLICATION_DOUBLES
    ):
        return value
    return f"if({_has_column_action('drop', table, source_columns)}, NULL, {value})"


DOWNCAST_MATRIX = f"""
    WITH fates AS MATERIALIZED ({DOWNCAST_TYPES}), {", ".join(map(_rounded_table_cte, _DOUBLE_COLUMNS_BY_TABLE))}
    {_feature_matrix_sql(_SUMMARIES, _HISTORY_FEATURES, "-99", _null_if_dropped)}"""


def _feature_names(
    history_features: Mapping[str, tuple[str, ...]] = _HISTORY_FEATURES,
) -> list[str]:
    names = [*APPLICATION_CATEGORIES, *_APPLICATION_NUMERIC_TYPES]
    for suffix, features in zip(
        ("_pos_cash", "_cc", "_bureau", "_prev_app"), history_features.values()
    ):
        names += [name + suffix if name in names else name for name in features]
    return names


def _unpivot_features(matrix_sql: str, feature_names: list[str]) -> str:
    application_exprs = format_list(
        [*APPLICATION_CATEGORIES, *_APPLICATION_NUMERIC_TYPES], "{0}::DOUBLE"
    )
    return f"""
        SELECT feature, data_set, target, round({nan_to_null("value")}, 6) AS score
        FROM (
            SELECT data_set, target, unnest({feature_names}) AS feature, unnest([{application_exprs}] || history) AS value
            FROM ({matrix_sql})
        )"""


_TRAINING_VALUES = f"""
    FROM ({_unpivot_features(FEATURE_MATRIX, _feature_names())}) WHERE data_set = 'train' AND score IS NOT NULL"""

_UNFILLED_VALUES = _unpivot_features(
    f"""SELECT m.* REPLACE ({format_list(APPLICATION_CATEGORIES, "if(raw.{0} IS NULL, NULL, m.{0}) AS {0}")})
        FROM ({NULL_AWARE_MATRIX}) m JOIN ({histories.APPLICANTS}) raw USING (data_set, sk_id_curr)""",
    _feature_names(_NULL_AWARE_FEATURES),
)

FEATURE_AUCS = f"""
    SELECT feature, coalesce(n_rows, 0) AS n_rows, coalesce(n_positive, 0) AS n_positive, auc
    FROM (SELECT unnest({_feature_names()}) AS feature)
    LEFT JOIN ({auc_sql(_TRAINING_VALUES, "feature")}) USING (feature)"""

FEATURE_STABILITY = f"""
    WITH placed AS (
        SELECT *, count(base) OVER (PARTITION BY feature) AS n_all,
               2 * count(base) OVER (PARTITION BY feature ORDER BY score)
                   - count(base) OVER (PARTITION BY feature, score) AS twice_mid_rank
        FROM (SELECT *, if(data_set = 'train', score, NULL) AS base FROM ({_UNFILLED_VALUES}))
    ),
    bands AS (
        SELECT feature, if(score IS NULL, NULL, least(10 * twice_mid_rank // greatest(2 * n_all, 1), 9)) AS band,
               count(target)::DOUBLE AS n_train, (count(*) - count(target))::DOUBLE AS n_test
        FROM placed GROUP BY ALL
    ),
    shares AS (
        SELECT *, {format_list(("train", "test"), "(n_{0} + 0.5) / sum(n_{0} + 0.5) OVER (PARTITION BY feature) AS {0}")}
        FROM bands
    )
    SELECT feature,
           {format_list(("train", "test"), "sum(if(band IS NULL, n_{0}, 0)) / nullif(sum(n_{0}), 0) AS {0}_missing_share")},
           if(sum(n_train) * sum(n_test) > 0, sum((test - train) * ln(test / train)), NULL) AS psi
    FROM shares GROUP BY feature"""

FILLED_CREDITS = f"""
    SELECT * EXCLUDE (row_no) REPLACE (
        {format_list(("sk_id_curr", "days_credit", "days_credit_end", "days_overdue"), "coalesce({0}, -99) AS {0}")},
        {format_list(_DOUBLE_COLUMNS_BY_TABLE["bureau"][:3], "coalesce(" + nan_to_null("{0}") + ", 0) AS {0}")},
        coalesce({nan_to_null("amt_annuity")}, -99) AS amt_annuity
    ) FROM bureau"""

SUMS_OF_SQUARES = f"""
    SELECT data_set, sk_id_curr, 'amt_credit^2+amt_annuity^2' AS feature,
           pow(coalesce({nan_to_null("amt_credit")}, 0), 2) + pow(coalesce({nan_to_null("amt_annuity")}, 0), 2) AS total
    FROM ({histories.APPLICANTS})"""

_SCALED_COLUMNS = (
    "amt_income",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "ext_score_3",
)

SCALED_APPLICATIONS = f"""
    SELECT sk_id_curr,
           {format_list(_SCALED_COLUMNS, "({0} - min({0}) OVER ()) / nullif(max({0}) OVER () - min({0}) OVER (), 0) AS {0}")}
    FROM (
        SELECT sk_id_curr, {format_list(_SCALED_COLUMNS, "if(isfinite(CAST({0} AS DOUBLE)), CAST({0} AS DOUBLE), NULL) AS {0}")}
        FROM application_train
    )"""
