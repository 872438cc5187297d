"""Aggregate a one-to-many history table to one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from riskframe.functions.numeric import fill_if_missing

N_ROWS = "n_rows"


@dataclass(frozen=True)
class Rollup:
    """Means, totals, maxima and exact distinct counts per key, computed in one scan. Null keys are excluded.

    Rows are first reduced to *partial aggregates*: sums and counts per key and category value. These are
    combined map-side and collect no value sets, so neither a skewed key nor one with many distinct
    values overloads a single task. Partial aggregates from different batches can be merged to
    update stored features incrementally.

    The result has the key, ``n_rows``, each mean and maximum under its source column name, ``<name>_total``
    and ``<name>_nunique``.
    """

    key: str
    means: Sequence[str] = ()
    totals: Sequence[str] = ()
    maxima: Sequence[str] = ()
    categories: Sequence[str] = ()
    fill: float | None = None
    """Replacement for missing values in means; ``None`` skips them. Totals treat missing values as 0."""
    null_is_category: bool = True

    @property
    def grain(self) -> list[str]:
        """The grouping columns of the partial aggregates."""
        return (
            [self.key, "category_no", "category_value"]
            if self.categories
            else [self.key]
        )

    def of(self, df: DataFrame) -> DataFrame:
        """Compute the summary over a full table."""
        return self.finish(self.partials(df))

    def partials(self, df: DataFrame) -> DataFrame:
        """Compute partial aggregates from input rows."""
        df = df.filter(col(self.key).isNotNull())
        sums = {N_ROWS: lit(1)} | {
            f"{name}_total": fill_if_missing(name, 0) for name in self.totals
        }
        for name in self.means:
            sums[f"{name}_sum"] = value = fill_if_missing(name, self.fill)
            if self.fill is None:
                sums[f"{name}_n"] = value.isNotNull().cast("int")
        if self.categories:
            values = ", ".join(f"string(`{name}`)" for name in self.categories)
            df = df.selectExpr(
                "*", f"posexplode(array({values})) AS (category_no, category_value)"
            )
        if len(self.categories) > 1:
            # Each row now appears once per category column; sum only the first copy to avoid double counting.
            is_first_copy = expr("category_no = 0")
            sums = {name: when(is_first_copy, value) for name, value in sums.items()}
        return df.groupBy(*self.grain).agg(
            *(F.sum(value).alias(name) for name, value in sums.items()), *self._maxima()
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates from multiple batches."""
        sum_cols = [
            name
            for name in partials_df.columns
            if name not in (*self.grain, *self.maxima)
        ]
        return partials_df.groupBy(*self.grain).agg(
            *(expr(f"sum(`{name}`) AS `{name}`") for name in sum_cols), *self._maxima()
        )

    def finish(self, partials_df: DataFrame) -> DataFrame:
        """Compute one result row per key from the merged partial aggregates."""
        agg_exprs = [f"sum({N_ROWS}) AS {N_ROWS}"]
        for name in self.means:
            count_col = f"{name}_n" if self.fill is None else N_ROWS
            agg_exprs.append(
                f"try_divide(sum(`{name}_sum`), sum(`{count_col}`)) AS `{name}`"
            )
        for name in self.totals:
            agg_exprs.append(f"sum(`{name}_total`) AS `{name}_total`")
        category_filter = (
            "true" if self.null_is_category else "category_value IS NOT NULL"
        )
        for index, name in enumerate(self.categories):
            agg_exprs.append(
                f"count_if(category_no = {index} AND {category_filter}) AS `{name}_nunique`"
            )
        return partials_df.groupBy(self.key).agg(*map(expr, agg_exprs), *self._maxima())

    def _maxima(self) -> list[Column]:
        return [F.max(name).alias(name) for name in self.maxima]
