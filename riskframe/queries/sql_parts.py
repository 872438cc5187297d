"""SQL fragments shared by the reference queries."""

from collections.abc import Callable, Iterable

FLOAT_MAX = "3.4028234663852886e38"


def union_all_sql(names: Iterable[str], build_select: Callable[[str], str]) -> str:
    """Build one ``SELECT`` per name and combine them with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({build_select(name)})" for name in names)


def format_list(names: Iterable[str], template: str) -> str:
    """Substitute each name for ``{0}`` in the template and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def nan_to_null(expr: str) -> str:
    """Build SQL that casts an expression to double and replaces NaN with null."""
    return f"if(isnan(CAST({expr} AS DOUBLE)), NULL, CAST({expr} AS DOUBLE))"


def cells(table: str) -> str:
    """Build SQL that unpivots a table to one ``(table_name, row_no, column_name, data_type, text, number)`` row per cell."""
    return f"""
        SELECT '{table}' AS table_name, place AS row_no, column_name, cell.data_type, cell.text,
               if(cell.data_type = 'VARCHAR' OR isnan(cell.number), NULL, cell.number) AS number
        FROM (
            SELECT row_no AS place,
                   struct_pack(data_type := typeof(COLUMNS(*)), text := CAST(COLUMNS(*) AS VARCHAR),
                               number := TRY_CAST(COLUMNS(*) AS DOUBLE))
            FROM {table}
        ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (place))))"""


def dictionary_sql(table: str, column: str) -> str:
    """Build SQL for a column's ``(value, code)`` dictionary, with codes assigned in order of first appearance."""
    return f"""
        SELECT {column} AS value, CAST(row_number() OVER (ORDER BY min(row_no)) - 1 AS INTEGER) AS code
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""


def encode_sql(table: str, fit_table: str, columns: Iterable[str]) -> str:
    """Build SQL that label-encodes the given columns of ``table`` using dictionaries fitted on ``fit_table``."""
    replacements = ", ".join(
        f"coalesce((SELECT code FROM ({dictionary_sql(fit_table, name)}) WHERE value = t.{name}), -1) AS {name}"
        for name in columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table} t"


def auc_sql(source_sql: str, group_by: str) -> str:
    """Build SQL that computes the AUC per group from ``score`` and ``target``, using the rank-sum formula.

    The result has the ``group_by`` columns, ``n_rows``, ``n_positive`` and ``auc``.
    """
    return f"""
        SELECT {group_by}, count(*) AS n_rows, CAST(sum(target) AS BIGINT) AS n_positive,
               (sum(avg_rank * target) - sum(target) * (sum(target) + 1) / 2)
                   / nullif(sum(target) * sum(1 - target), 0) AS auc
        FROM ({average_rank_sql(source_sql, group_by)}) GROUP BY {group_by}"""


def average_rank_sql(source_sql: str, partition_by: str) -> str:
    """Build SQL that adds ``avg_rank``, the rank of ``score`` within each partition, with ties averaged."""
    return f"""
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS avg_rank
        FROM ({source_sql})"""
