"""Strict parsing of CSV text.

Spark's ``from_csv`` and casts are permissive: they repair malformed quotes, trim whitespace and parse ``30d``
as a number. Validating input files requires strict parsing, so these expressions define the valid syntax explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Tokens treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# Quantifiers are possessive, so matching takes linear time and constant stack on fields of any length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r"\A[+-]?+[0-9]++\z"
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INFINITY = r"\A[+-]?+(?i:inf|infinity)\z"

INFERRED_TYPES = ("bigint", "double", "string")


def split_fields(line: str, n_fields: int) -> Column:
    """Split a line into fields, preserving quotes. Return null for malformed quoting or a wrong field count."""
    line_pattern = rf"\A{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}\z"
    return expr(f"""CASE WHEN NOT `{line}` RLIKE r'{line_pattern}' THEN NULL
                 WHEN contains(`{line}`, '"') THEN regexp_extract_all(`{line}` || ',', r'({_FIELD}),')
                 ELSE split(`{line}`, ',') END""")


def unquote(field: str) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner_sql = f"substring(`{field}`, 2, length(`{field}`) - 2)"
    return expr(
        f"""if(startswith(`{field}`, '"'), replace({inner_sql}, '""', '"'), `{field}`)"""
    )


def null_if_missing(text: str) -> Column:
    """Replace missing-value tokens with null. The text must already be unquoted."""
    # An IN list per column would make the generated code of a wide table too large for the JVM to compile.
    return expr(
        f"if(find_in_set(`{text}`, '{','.join(MISSING_TOKENS)}') > 0, NULL, `{text}`)"
    )


def is_number(text: str, data_type: str) -> Column:
    """Check whether the text is strictly a decimal literal (floating-point types) or an integer in the type's range."""
    return expr(_is_number_sql(text, data_type))


def type_rank(text: str, accept_infinity: bool = False) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits the text, or null for null input."""
    is_double_sql = _is_number_sql(text, "double")
    if accept_infinity:
        is_double_sql += f" OR `{text}` RLIKE r'{_INFINITY}'"
    return expr(
        f"CASE WHEN {_is_number_sql(text, 'bigint')} THEN 0 WHEN {is_double_sql} THEN 1 WHEN `{text}` IS NOT NULL THEN 2 END"
    )


def _is_number_sql(text: str, data_type: str) -> str:
    if data_type in ("double", "float"):
        return f"`{text}` RLIKE r'{_DECIMAL}'"
    return f"(`{text}` RLIKE r'{_INTEGER}' AND try_cast(`{text}` AS {data_type}) IS NOT NULL)"
