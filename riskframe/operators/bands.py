"""Equal-frequency binning for scoring model monitoring: gains tables and the population stability index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from riskframe.functions.numeric import null_if_nan
from riskframe.operators.joins import lookup_join
from riskframe.operators.metrics import class_tallies
from riskframe.operators.slicing import with_preceding_aggregates
from riskframe.sources.folders import checkpoint

N_BANDS = 10

# Added to every band's count to keep the log ratio finite when a band is empty in one population.
_SMOOTHING = 0.5


def gains_table(
    df: DataFrame, by: Sequence[str], score: str, label: str, n_bands: int = N_BANDS
) -> DataFrame:
    """Compare predicted and observed outcomes per group and score band. Band 1 has the highest scores.

    Compare ``positive_rate`` with ``mean_score`` to assess calibration. ``lift`` is the band's positive rate
    divided by the group's, and ``captured`` is the cumulative share of the group's positives through this band.
    """
    score_counts = class_tallies(df, by, score, label).filter("score IS NOT NULL")
    score_counts = score_counts.selectExpr(
        "*", "-score AS value", "positives + negatives AS size"
    )
    bands = (
        _with_bands(score_counts, by, n_bands)
        .groupBy(*by, "band")
        .agg(
            expr("sum(size) AS n_rows"),
            expr("sum(positives) AS n_positive"),
            expr("min(score) AS min_score"),
            expr("max(score) AS max_score"),
            expr("sum(score * size) / sum(size) AS mean_score"),
            expr("sum(positives) / sum(size) AS positive_rate"),
        )
    )
    # A group has at most n_bands rows here, so plain windows are safe.
    group_window = Window.partitionBy(*by)
    total_positives = F.sum("n_positive").over(group_window)
    return bands.withColumns(
        {
            "lift": try_divide(
                col("positive_rate") * F.sum("n_rows").over(group_window),
                total_positives,
            ),
            "captured": try_divide(
                F.sum("n_positive").over(group_window.orderBy("band")), total_positives
            ),
        }
    )


def population_stability(
    df: DataFrame, by: Sequence[str], value: str, is_new: str, n_bands: int = N_BANDS
) -> DataFrame:
    """Measure distribution drift per group between new rows and the remaining baseline rows.

    Bands are derived from the baseline, with an extra band for missing values. ``psi``, the population stability
    index, sums ``(new - base) * ln(new / base)`` over the bands' shares of rows. By convention a value
    below 0.1 is stable and one above 0.25 is unstable. It is null if either population is empty.
    """
    value_counts = df.groupBy(*by, null_if_nan(value).alias("value")).agg(
        expr(f"count_if(NOT `{is_new}`) AS size"),
        expr(f"count_if(`{is_new}`) AS n_new"),
    )
    bands = (
        _with_bands(value_counts, by, n_bands, by_middle=True)
        .groupBy(*by, "band")
        .agg(expr("sum(size) AS n_base"), expr("sum(n_new) AS n_new"))
    )
    # A group has at most n_bands + 1 rows here, so a plain window is safe.
    group_window = Window.partitionBy(*by)
    smoothed_counts = {
        population: col(f"n_{population}") + _SMOOTHING
        for population in ("base", "new")
    }
    shares = bands.withColumns(
        {
            population: count / F.sum(count).over(group_window)
            for population, count in smoothed_counts.items()
        }
    )
    return shares.groupBy(*by).agg(
        expr(
            "try_divide(sum(if(band IS NULL, n_base, 0)), sum(n_base)) AS base_missing_share"
        ),
        expr(
            "try_divide(sum(if(band IS NULL, n_new, 0)), sum(n_new)) AS new_missing_share"
        ),
        expr(
            "if(sum(n_base) > 0 AND sum(n_new) > 0, sum((new - base) * ln(new / base)), NULL) AS psi"
        ),
    )


def _with_bands(
    value_counts: DataFrame, by: Sequence[str], n_bands: int, by_middle: bool = False
) -> DataFrame:
    """Add a 1-based ``band`` to a DataFrame with one row per group and ``value``. Null values get a null band.

    Bands increase with the value and hold equal shares of ``size`` as far as possible without splitting ties.
    Ties are assigned by their minimum rank, or by their midrank if ``by_middle`` is set. The midrank keeps a tie
    that fills two or more bands separate from its neighbours on both sides.
    """
    value_counts = checkpoint(value_counts)
    size = expr("if(value IS NULL, 0, size)")
    cumulative = with_preceding_aggregates(
        value_counts, by, col("value"), [*by, "value"], sums={"_size_below": size}
    )
    totals = value_counts.groupBy(*by).agg(F.sum(size).alias("_size_of_all"))
    doubled_rank = "2 * _size_below + size" if by_middle else "2 * _size_below"
    band = f"int(least({n_bands} * ({doubled_rank}) DIV greatest(2 * _size_of_all, 1) + 1, {n_bands}))"
    return lookup_join(cumulative, totals, by, ["value"]).withColumn(
        "band", expr(f"if(value IS NULL, NULL, {band})")
    )
