"""Select the first rows of a table for quick trial runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright

from riskframe.sources.folders import checkpoint


def head(df: DataFrame, order_col: str, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows by ``order_col``, a unique integer column that may have gaps.

    A plain ``orderBy().limit()`` would send that many full rows from every input split to one task.
    Counting rows per range of ``order_col`` first yields an upper bound for predicate pushdown, so the
    scan skips nearly all of the table.
    """
    blocks = (
        df.groupBy(
            shiftright(col(order_col).cast("bigint"), n_rows.bit_length()).alias(
                "block"
            )
        )
        .agg(count("*").alias("n_rows"), F.max(order_col).alias("last"))
        .orderBy("block")
        .take(n_rows)
    )
    cumulative_count = 0
    for block in blocks:
        cumulative_count += block.n_rows
        if cumulative_count >= n_rows:
            return checkpoint(
                df.filter(col(order_col) <= block.last).orderBy(order_col).limit(n_rows)
            )
    return df if n_rows else df.limit(0)
