"""DuckDB reference SQL for the queries in :mod:`riskframe.queries.categories`."""

from riskframe.queries.sql_parts import cells, encode_sql, union_all_sql
from riskframe.schema import APPLICATION_TABLES, HISTORY_TABLES, RAW_TABLES, TRAIN

APPLICATION_CATEGORIES = (
    "contract_type",
    "income_type",
    "education",
    "occupation",
    "employer",
)
PREVIOUS_CATEGORIES = ("contract_type", "contract_status", "goods_category", "seller")


def _unpivot_text_columns(*tables: str) -> str:
    return f"SELECT * RENAME (text AS value) FROM ({union_all_sql(tables, cells)}) WHERE data_type = 'VARCHAR'"


DICTIONARIES = f"""
    SELECT table_name, column_name, value,
           CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY min(row_no)) - 1 AS INTEGER) AS code
    FROM ({_unpivot_text_columns(TRAIN, *HISTORY_TABLES)}) WHERE value IS NOT NULL
    GROUP BY table_name, column_name, value"""

ENCODED_TEST_APPLICATIONS = f"""
    SELECT sk_id_curr, {", ".join(APPLICATION_CATEGORIES)}
    FROM ({encode_sql("application_test", "application_train", APPLICATION_CATEGORIES)})"""

ENCODED_PREVIOUS_APPLICATIONS = encode_sql(
    "previous_application", "previous_application", PREVIOUS_CATEGORIES
)

UNSEEN_CATEGORIES = f"""
    WITH known AS (SELECT DISTINCT column_name, value FROM ({_unpivot_text_columns(TRAIN)}) WHERE value IS NOT NULL),
    arriving AS ({_unpivot_text_columns("application_test")}),
    unseen AS (
        SELECT column_name, value, count(*) AS n, min(row_no) AS first_row
        FROM arriving ANTI JOIN known USING (column_name, value) WHERE value IS NOT NULL GROUP BY ALL
    )
    SELECT column_name, coalesce(dictionary_size, 0) AS dictionary_size, n_filled - coalesce(u.n_unseen, 0) AS n_known,
           n_null, coalesce(u.n_unseen, 0) AS n_unseen, coalesce(n_unseen_values, 0) AS n_unseen_values, top_unseen
    FROM (SELECT column_name, count(value) AS n_filled, count(*) - count(value) AS n_null FROM arriving GROUP BY 1)
    LEFT JOIN (SELECT column_name, count(*) AS dictionary_size FROM known GROUP BY 1) USING (column_name)
    LEFT JOIN (
        SELECT column_name, CAST(sum(n) AS BIGINT) AS n_unseen, count(*) AS n_unseen_values,
               first(value ORDER BY n DESC, first_row) AS top_unseen
        FROM unseen GROUP BY 1
    ) u USING (column_name)"""

EXTENDED_DICTIONARIES = f"""
    SELECT column_name, value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_seen) - 1 AS INTEGER) AS code,
           first_seen.in_test AS is_new
    FROM (
        SELECT column_name, value, min({{'in_test': table_name = 'application_test', 'row_no': row_no}}) AS first_seen
        FROM ({_unpivot_text_columns(*APPLICATION_TABLES)}) WHERE value IS NOT NULL GROUP BY column_name, value
    )"""

EXACT_CARDINALITIES = f"""
    SELECT table_name, column_name, count(value) AS n_values, count(DISTINCT value) AS n_distinct
    FROM ({_unpivot_text_columns(*RAW_TABLES)}) GROUP BY table_name, column_name"""
