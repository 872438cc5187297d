"""Time gaps between consecutive events, such as the days between an applicant's credits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when
from pyspark.sql.types import IntegralType

from riskframe.functions.numeric import null_if_nan
from riskframe.operators.slicing import with_preceding_aggregates


def with_event_gaps(
    events_df: DataFrame, key: str, time_col: str, event_id_col: str
) -> DataFrame:
    """Add ``recency_no`` and ``gap`` to every event.

    Events are ordered per key by time descending, nulls last, with ties broken by ``event_id_col``.
    ``recency_no`` is the one-based row number. ``gap`` is the time difference to the preceding row,
    or 0 for the latest event and events without a time. Both are null when the key is null.
    """
    has_key = col(key).isNotNull()
    ordered_df = with_preceding_aggregates(
        events_df.withColumn("_age", -_event_time(events_df, time_col)),
        by=[key],
        order=struct(isnull("_age").alias("undated"), "_age", event_id_col),
        identity=[event_id_col],
        sums={"_n_newer": lit(1)},
        maxima={"_preceding_age": col("_age")},
    )
    return ordered_df.withColumns(
        {
            "recency_no": when(has_key, expr("_n_newer + 1")),
            "gap": when(has_key, expr("coalesce(_age - _preceding_age, 0)")),
        }
    ).drop("_age", "_n_newer", "_preceding_age")


@dataclass(frozen=True)
class GapSummary:
    """Event counts and gap statistics per key. Null keys are excluded.

    Gaps are the differences between a key's consecutive distinct event times. The result has
    ``n_events``, ``n_gaps``, ``mean_gap`` (total gap divided by event count, so duplicate and missing
    times count as gaps of 0) and ``gap_std`` (sample standard deviation; null with fewer than two gaps).

    The partial aggregates are event counts per key and time. They are mergeable, so a late-arriving
    event still splits the gap it falls into.
    """

    key: str
    time: str

    @property
    def grain(self) -> list[str]:
        """The grouping columns of the partial aggregates."""
        return [self.key, self.time]

    def of(self, events_df: DataFrame) -> DataFrame:
        """Compute the summary over a full table."""
        return self.finish(self.partials(events_df))

    def partials(self, events_df: DataFrame) -> DataFrame:
        """Compute partial aggregates by counting events per key and time."""
        return (
            events_df.filter(col(self.key).isNotNull())
            .groupBy(self.key, _event_time(events_df, self.time).alias(self.time))
            .agg(expr("count(*) AS n_events"))
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates from multiple batches."""
        return partials_df.groupBy(*self.grain).agg(expr("sum(n_events) AS n_events"))

    def finish(self, partials_df: DataFrame) -> DataFrame:
        """Compute one result row per key from the merged partial aggregates."""
        event_time = col(self.time)
        lagged_df = with_preceding_aggregates(
            partials_df,
            [self.key],
            event_time,
            self.grain,
            maxima={"_earlier": event_time},
        )
        return (
            lagged_df.withColumn("gap", event_time - col("_earlier"))
            .groupBy(self.key)
            .agg(
                expr("sum(n_events) AS n_events"),
                expr("count(gap) AS n_gaps"),
                expr("coalesce(sum(gap), 0) / sum(n_events) AS mean_gap"),
                # Equal gaps must give exactly 0, but merging partial stddev results introduces floating-point error.
                expr(
                    "if(count(gap) > 1 AND min(gap) = max(gap), 0, stddev_samp(gap)) AS gap_std"
                ),
            )
        )


def _event_time(events_df: DataFrame, time_col: str) -> Column:
    """Return the event time, widened so that differences do not overflow, with missing values as null."""
    if isinstance(events_df.schema[time_col].dataType, IntegralType):
        return col(time_col).cast("bigint")
    return null_if_nan(time_col)
