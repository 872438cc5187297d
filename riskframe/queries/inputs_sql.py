"""DuckDB reference SQL for the queries in :mod:`riskframe.queries.inputs`."""

from riskframe.queries.sql_parts import FLOAT_MAX, cells, union_all_sql
from riskframe.schema import (
    APPLICATION_TABLES,
    BUREAU_DELIVERY_FIELDS,
    HISTORY_TABLES,
    RAW_TABLES,
)

_UNPIVOTED_RAW_TABLES = union_all_sql(RAW_TABLES, cells)


def _quality_metrics_sql(table: str) -> str:
    foreign_key = "sk_id_curr"
    parent_keys_sql = union_all_sql(
        APPLICATION_TABLES, "SELECT sk_id_curr FROM {}".format
    )
    if table == "bureau_balance":
        foreign_key = "sk_id_bureau"
        parent_keys_sql = "SELECT sk_id_bureau FROM bureau"
    return f"""
        WITH top AS (
            SELECT {foreign_key} AS key, count(*) AS n FROM {table} WHERE {foreign_key} IS NOT NULL
            GROUP BY 1 ORDER BY n DESC, key LIMIT 1
        )
        SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count({foreign_key}) AS n_null_key,
               count({foreign_key}) FILTER (WHERE {foreign_key} NOT IN ({parent_keys_sql})) AS n_orphans,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM {table})) AS n_repeats,
               (SELECT key FROM top) AS top_key, coalesce((SELECT n FROM top), 0) AS top_key_rows
        FROM {table}"""


HISTORY_QUALITY_METRICS = union_all_sql(HISTORY_TABLES, _quality_metrics_sql)


def _head(table: str) -> str:
    return f"(SELECT * FROM {table} ORDER BY row_no LIMIT 10000)"


def _links(table: str) -> str:
    if table in APPLICATION_TABLES:
        has_parent = "CAST(NULL AS BOOLEAN)"
    elif table == "bureau_balance":
        has_parent = f"coalesce(sk_id_bureau IN (SELECT sk_id_bureau FROM {_head('bureau')}), false)"
    else:
        applicant_ids_sql = union_all_sql(
            APPLICATION_TABLES, lambda name: f"SELECT sk_id_curr FROM {_head(name)}"
        )
        has_parent = f"coalesce(sk_id_curr IN ({applicant_ids_sql}), false)"
    return f"SELECT '{table}' AS table_name, row_no, {has_parent} AS has_parent FROM {_head(table)}"


HEAD_REFERENTIAL_INTEGRITY = union_all_sql(RAW_TABLES, _links)

_COLUMN_STATISTICS = f"""
    SELECT table_name, column_name, count(*) AS n_rows, min(number) AS min_value, max(number) AS max_value,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS old_type,
           count(*) - CASE WHEN data_type = 'VARCHAR' THEN count(text) ELSE count(number) END AS n_missing,
           coalesce(sum(strlen(text)), 0) AS text_bytes
    FROM ({_UNPIVOTED_RAW_TABLES}) GROUP BY table_name, column_name, data_type"""

COLUMN_PROFILE = f"""
    SELECT table_name, column_name,
           CASE WHEN old_type = 'string' THEN 'other' WHEN old_type = 'double' THEN 'float'
                WHEN min_value < 0 THEN 'signed' ELSE 'unsigned' END AS kind,
           n_rows, n_missing, n_missing > 0 AS has_missing, min_value, max_value
    FROM ({_COLUMN_STATISTICS})"""

_NEW_TYPES = f"""
    SELECT *, CASE WHEN old_type = 'string' OR n_missing > 0 THEN old_type
                   WHEN old_type = 'double' THEN if(greatest(max_value, -min_value) <= {FLOAT_MAX}, 'float', NULL)
                   WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
                   WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
                   WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
                   ELSE 'bigint' END AS new_type
    FROM ({_COLUMN_STATISTICS})"""

DOWNCAST_TYPES = f"""
    SELECT table_name, column_name, old_type, new_type,
           CASE WHEN old_type = 'string' OR n_missing > 0 THEN 'skip'
                WHEN new_type IS NULL THEN 'drop' ELSE 'cast' END AS action
    FROM ({_NEW_TYPES})"""

MEMORY_FOOTPRINTS = f"""
    WITH widths(type, width) AS (
        VALUES ('tinyint', 1), ('smallint', 2), ('int', 4), ('float', 4), ('bigint', 8), ('double', 8)
    )
    SELECT table_name, n_rows,
           CAST(sum(if(old_type = 'string', text_bytes, n_rows * wide.width)) AS BIGINT) AS bytes_before,
           CAST(sum(if(old_type = 'string', text_bytes, n_rows * narrow.width)) AS BIGINT) AS bytes_after,
           bytes_before / 1048576 AS mb_before, bytes_after / 1048576 AS mb_after
    FROM ({_NEW_TYPES})
    LEFT JOIN widths wide ON wide.type = old_type
    LEFT JOIN widths narrow ON narrow.type = new_type
    GROUP BY table_name, n_rows"""

FLOAT_PRECISION_LOSSES = f"""
    SELECT table_name, column_name, count(fitting) AS n_values, count(number) - count(fitting) AS n_unfit,
           count(*) FILTER (WHERE rounded <> fitting) AS n_changed,
           count(DISTINCT fitting) - count(DISTINCT rounded) AS n_merged,
           max(abs(rounded - fitting)) AS max_abs_error
    FROM (
        SELECT *, if(abs(number) <= {FLOAT_MAX}, number, NULL) AS fitting,
               CAST(CAST(fitting AS FLOAT) AS DOUBLE) AS rounded
        FROM ({_UNPIVOTED_RAW_TABLES}) WHERE data_type = 'DOUBLE'
    ) GROUP BY table_name, column_name"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_SPLIT_LINES = f"""
    SELECT row_no, file_name, regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{11}}') AS well_formed,
           [if(text IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null'), NULL, text)
            FOR text IN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                         FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)]] AS fields
    FROM bureau_csv WHERE line_text <> '' AND NOT starts_with(line_text, 'SK_ID_BUREAU')"""


def _is_castable(expr: str, data_type: str) -> str:
    if data_type == "double":
        return rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS {data_type}) IS NOT NULL)"


DELIVERY_TYPES = f"""
    SELECT file_name, column_name,
           CASE WHEN count(text) = 0 THEN 'double'
                WHEN count(text) = count_if({_is_castable("text", "bigint")}) THEN 'bigint'
                WHEN count(text) = count_if({_is_castable("text", "double")}) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(text) AS n_values, count(*) - count(text) AS n_missing
    FROM (
        SELECT file_name, unnest({list(BUREAU_DELIVERY_FIELDS)}) AS column_name, unnest(fields) AS text
        FROM ({_SPLIT_LINES}) WHERE well_formed
    ) GROUP BY file_name, column_name"""

_NUMBERS_ARE_VALID = " AND ".join(
    f"(fields[{index}] IS NULL OR {_is_castable(f'fields[{index}]', data_type)})"
    for index, data_type in enumerate(BUREAU_DELIVERY_FIELDS.values(), start=1)
    if data_type != "string"
)

_TYPED_FIELDS = ", ".join(
    f"if(verdict = 'ok', TRY_CAST(fields[{index}] AS {data_type}), NULL) AS {name}"
    for index, (name, data_type) in enumerate(BUREAU_DELIVERY_FIELDS.items(), start=1)
)

VALIDATED_LINES = f"""
    SELECT row_no, file_name, verdict, {_TYPED_FIELDS}
    FROM (
        SELECT *, CASE WHEN NOT well_formed THEN 'bad_shape' WHEN NOT ({_NUMBERS_ARE_VALID}) THEN 'bad_number'
                       WHEN fields[1] IS NULL THEN 'no_key' ELSE 'ok' END AS verdict
        FROM ({_SPLIT_LINES})
    )"""
