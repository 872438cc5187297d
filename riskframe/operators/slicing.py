"""Skew-resistant ordered aggregations over groups of any size.

A window function processes a whole group in one task, which fails when one applicant, fold or class
holds a large share of a table. These operators range-partition each large group into *slices*, process
the slices independently, and combine the results using one summary row per slice.

Slice boundaries come from a small sample, as in a range partitioner. They only affect partitioning;
every row is processed and the result is exact for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from riskframe.session import get_rows_per_slice

SLICE = "_slice"

PROBES_PER_SLICE = 8
# Caps the sample size, and so all data collected or broadcast here. Past it, slices grow in size rather than number.
MAX_PROBES = 2**17


def sample_for_skew(
    df: DataFrame, identity: Sequence[str], *columns: Column
) -> DataFrame | None:
    """Return a deterministic, uniform sample of ``columns``, or ``None`` if its size rules out large groups.

    ``identity`` names the columns that uniquely identify a row. Unlike ``DataFrame.sample``, a filter on their
    hash is pushed down through aggregates and joins, so sampling is much cheaper than running the full plan.
    The sampling fraction is reduced until the sample has at most ``MAX_PROBES`` rows.
    """
    hashed_df = df.select(xxhash64(*identity).alias("_draw"), *columns)
    fraction = min(1.0, PROBES_PER_SLICE / get_rows_per_slice(df.sparkSession))
    while hash_range := int(fraction * 2**64):
        sample_df = hashed_df.filter(f"_draw <= {hash_range - 2**63 - 1}L")
        sample_size = sample_df.count()
        if sample_size <= MAX_PROBES:
            return sample_df if sample_size > PROBES_PER_SLICE else None
        fraction *= 0.9 * MAX_PROBES / sample_size
    return None


def with_slices(
    df: DataFrame, by: Sequence[str], order: Column, identity: Sequence[str]
) -> DataFrame | None:
    """Add the ``SLICE`` column, which increases with ``order`` in large groups and is null in small ones.

    Odd slices hold the rows equal to a boundary and even slices the rows between boundaries, so a heavily
    repeated value always gets its own slice. Returns ``None`` if no group is large enough to split.
    """
    group_key = struct(*by)
    sample_df = sample_for_skew(
        df, identity, group_key.alias("_group"), order.alias("_order")
    )
    if sample_df is None:
        return None
    boundaries_df = (
        sample_df.groupBy("_group")
        .agg(expr("sort_array(collect_list(_order)) AS _probes"))
        .filter(f"size(_probes) > {PROBES_PER_SLICE}")
        .selectExpr(
            "_group",
            f"array_distinct(filter(_probes, (p, i) -> (i + 1) % {PROBES_PER_SLICE} = 0)) AS _cuts",
        )
    )
    # Materialize the boundaries so every downstream branch sees the same values, even after a task retry.
    boundaries_arrow = boundaries_df.toArrow()
    if boundaries_arrow.num_rows == 0:
        return None
    max_boundaries = pc.max(pc.list_value_length(boundaries_arrow["_cuts"])).as_py()
    boundaries_df = df.sparkSession.createDataFrame(
        boundaries_arrow, boundaries_df.schema
    )

    joined_df = df.join(
        broadcast(boundaries_df), group_key == col("_group"), "left"
    ).withColumn("_order", order)
    joined_df = with_binary_search_index(
        joined_df, "_below", "_cuts", "< _order", max_boundaries
    )
    slice_id = expr(
        "if(_cuts IS NULL, NULL, 2 * _below + if(get(_cuts, _below) = _order, 1, 0))"
    )
    return joined_df.withColumn(SLICE, slice_id).drop(
        "_group", "_cuts", "_order", "_below"
    )


def with_binary_search_index(
    df: DataFrame, name: str, array_col: str, predicate: str, max_length: int
) -> DataFrame:
    """Add the number of leading elements of an ascending array that satisfy a predicate such as ``"< score"``.

    The binary search is unrolled so that it stays in generated code and never copies the array.
    """
    df = df.withColumn(name, lit(0))
    for step in (2**bit for bit in reversed(range(max_length.bit_length()))):
        df = df.withColumn(
            name,
            expr(
                f"{name} + if(get({array_col}, {name} + {step - 1}) {predicate}, {step}, 0)"
            ),
        )
    return df


def join_slice_summaries(
    rows: DataFrame, sliced_df: DataFrame, by: Sequence[str], *summaries: Column
) -> DataFrame:
    """Left-join the per-slice aggregates of ``sliced_df`` to ``rows``; they are null for unsliced groups.

    Each boundary adds at most three slices, so the broadcast side has fewer than ``MAX_PROBES`` rows.
    """
    join_key = struct(*by, SLICE)
    summary_df = (
        sliced_df.filter(f"{SLICE} IS NOT NULL").groupBy(*by, SLICE).agg(*summaries)
    )
    summary_df = summary_df.withColumn("_place", join_key).drop(*by, SLICE)
    return rows.join(broadcast(summary_df), join_key == col("_place"), "left").drop(
        "_place"
    )


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Column,
    identity: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    ``order`` is ascending and must be unique within a group; use a struct to order by several columns.
    On a group's first row every sum is 0 and every maximum is null.

    Slicing reads ``df`` up to three times, so checkpoint it first if it is expensive to compute.
    """
    sums, maxima = sums or {}, maxima or {}

    def with_running_aggregates(rows: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumns(
            {
                name: coalesce(F.sum(value).over(window), lit(0))
                for name, value in sums.items()
            }
            | {name: F.max(value).over(window) for name, value in maxima.items()}
        )

    sliced_df = with_slices(df, by, order, identity)
    if sliced_df is None:
        return with_running_aggregates(df, *by)

    preceding_slices = (
        Window.partitionBy(*by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = {name: f"_carried_{name}" for name in (*sums, *maxima)}
    joined_df = join_slice_summaries(
        with_running_aggregates(sliced_df, *by, SLICE),
        sliced_df,
        by,
        *(
            F.sum(F.sum(value)).over(preceding_slices).alias(carry_cols[name])
            for name, value in sums.items()
        ),
        *(
            F.max(F.max(value)).over(preceding_slices).alias(carry_cols[name])
            for name, value in maxima.items()
        ),
    )
    return joined_df.withColumns(
        {name: col(name) + coalesce(carry_cols[name], lit(0)) for name in sums}
        | {name: greatest(name, carry_cols[name]) for name in maxima}
    ).drop(SLICE, *carry_cols.values())
