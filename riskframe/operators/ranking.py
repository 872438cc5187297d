"""Exact ranking within groups that scales to skewed groups and large numbers of ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when, xxhash64

from riskframe.operators.slicing import SLICE, join_slice_summaries, with_slices

# Round computed scores to this many decimals before comparing, so floating-point error does not break ties.
SCORE_DECIMALS = 9


def with_average_rank(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    id_cols: Sequence[str],
    output_col: str = "avg_rank",
) -> DataFrame:
    """Add the one-based ascending rank of ``value_col``; ties get their average rank. Values must not be missing."""
    counts_df = _with_rank_counts(df, by, col(value_col), id_cols)
    return counts_df.withColumn(output_col, expr("_n_lower + (_n_equal + 1) / 2")).drop(
        "_n_lower", "_n_equal"
    )


def with_place(
    df: DataFrame, by: Sequence[str], score_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Add the descending rank ``place``: 1 plus the group's count of higher scores, or null if the score is null."""
    sort_key = coalesce(-F.round(score_col, SCORE_DECIMALS), lit(float("inf")))
    counts_df = _with_rank_counts(df, by, sort_key, id_cols)
    rank = expr(f"if(`{score_col}` IS NULL, NULL, int(_n_lower + 1))")
    return counts_df.withColumn("place", rank).drop("_n_lower", "_n_equal")


def _with_rank_counts(
    df: DataFrame, by: Sequence[str], value: Column, id_cols: Sequence[str]
) -> DataFrame:
    """Add ``_n_lower`` and ``_n_equal``: the number of rows in the group with a lower and an equal value."""

    def with_window_counts(
        input_df: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("_value")
        n_lower = F.rank().over(window).cast("bigint") - 1
        return input_df.withColumns(
            {"_n_lower": n_lower, "_n_equal": count("*").over(window) - n_lower}
        ).drop("_value")

    df = df.withColumn("_value", value)
    sliced_df = with_slices(df, by, col("_value"), id_cols)
    if sliced_df is None:
        return with_window_counts(df, *by)

    # Rows in an odd-numbered slice are all tied and ranked from the slice summary, so they can be salted across tasks.
    is_tie = expr(f"{SLICE} % 2 = 1")
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined_df = join_slice_summaries(
        with_window_counts(
            sliced_df.withColumn("_salt", when(is_tie, xxhash64(*id_cols))),
            *by,
            SLICE,
            "_salt",
        ),
        sliced_df,
        by,
        count("*").alias("_n_in_slice"),
        F.sum(count("*")).over(preceding_window).alias("_n_earlier"),
    )
    return joined_df.withColumns(
        {
            "_n_lower": expr("_n_lower + coalesce(_n_earlier, 0)"),
            "_n_equal": when(is_tie, col("_n_in_slice")).otherwise(col("_n_equal")),
        }
    ).drop(SLICE, "_salt", "_n_in_slice", "_n_earlier")
