"""Column expressions that the corpus operators share. All of them are built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    substring,
    transform,
    translate,
    unhex,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def doc_id() -> Column:
    """The document's id as a long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """The document's text; empty if it is null."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """The text in UTF-8, under the name that :func:`~riskframe.llm.runtime.map_texts` looks for."""
    return text().cast("binary").alias("text")


def fingerprint(value: Column) -> Column:
    """128 bits of SHA-256, which stand for a value in joins without a realistic chance of a collision."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key() -> Column:
    """A key that is never null and tells rows apart unless both their id and their text are equal."""
    return fingerprint(concat_ws(":", doc_id(), sha2(text(), 256))).alias("key")


def lower_ascii(value: Column) -> Column:
    """Lower-case A to Z and nothing else. ``lower`` is much faster, and does the same for ASCII text."""
    is_ascii = octet_length(value) == length(value)
    return when(is_ascii, lower(value)).otherwise(
        translate(value, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once per row.

    A named column gives no such promise: the optimizer may inline it into a filter or into the lambda
    of an array function, where it is computed again for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
