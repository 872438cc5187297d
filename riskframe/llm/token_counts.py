"""Exact token statistics for a corpus, computed from a histogram of tokenized document lengths.

The corpus is tokenized once. The sum of the distinct lengths cannot exceed the token count, so even 10^14
tokens produce fewer than 15 million histogram rows. All other statistics are derived from the histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from riskframe.llm.columns import text_bytes
from riskframe.llm.runtime import map_texts
from riskframe.llm.tokenizing import ENCODING_BATCH_BYTES, make_text_encoder


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return ``n_docs`` per ``length`` in tokens. All rows are counted; a null or empty text has length 0."""
    encode = make_text_encoder(docs.sparkSession, vocabulary)
    lengths = map_texts(
        docs.select(text_bytes()),
        lambda batch: [pc.list_value_length(encode(batch["text"].to_pylist()))],
        "length long",
        ENCODING_BATCH_BYTES,
    )
    return lengths.groupBy("length").agg(count("*").alias("n_docs"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add statistics based on cumulative sums over greater lengths. The input may be a union of histograms.

    ``docs_over`` counts the documents longer than ``length``. Truncating to that length removes
    ``tokens_over`` tokens and leaves ``truncated_tokens``. ``quantile`` is the fraction of documents that
    fit, and ``total_docs`` and ``total_tokens`` are corpus-wide totals.
    """
    longest_first = Window.orderBy(desc("length"))
    longer_window = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    full_window = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tokens = col("length") * col("n_docs")
    docs_over = coalesce(F.sum("n_docs").over(longer_window), lit(0))
    tokens_over = (
        coalesce(F.sum(tokens).over(longer_window), lit(0)) - col("length") * docs_over
    )
    total_docs = F.sum("n_docs").over(full_window)
    total_tokens = F.sum(tokens).over(full_window)
    return (
        histogram.groupBy("length")
        .agg(F.sum("n_docs").alias("n_docs"))
        .withColumns(
            {
                "docs_over": docs_over,
                "tokens_over": tokens_over,
                "truncated_tokens": total_tokens - tokens_over,
                "quantile": (total_docs - docs_over) / total_docs,
                "total_docs": total_docs,
                "total_tokens": total_tokens,
            }
        )
    )


def truncated_totals(suffix_sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``docs_over`` and ``truncated_tokens`` per ``context_limit`` from :func:`with_suffix_sums` output.

    Between two observed lengths, raising the limit by one adds one token per longer document.
    Both counts are zero for an empty corpus.
    """

    def aggregate_for_limit(limit: int) -> Column:
        exceeds_limit = col("length") > limit
        docs_at_or_over = col("docs_over") + col("n_docs")
        retained_tokens = (
            col("truncated_tokens") - (col("length") - limit) * docs_at_or_over
        )
        length_over_limit = when(exceeds_limit, col("length"))
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            coalesce(min_by(docs_at_or_over, length_over_limit), lit(0)).alias(
                "docs_over"
            ),
            coalesce(
                min_by(retained_tokens, length_over_limit),
                F.max("total_tokens"),
                lit(0),
            ).alias("truncated_tokens"),
        )

    return suffix_sums.agg(
        array(*map(aggregate_for_limit, limits)).alias("answers")
    ).select(inline("answers"))


def length_quantiles(
    suffix_sums: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``length`` that covers at least each ``share`` of documents, or null for an empty corpus."""

    def compute_quantile(probability: float) -> Column:
        length = F.min(when(col("quantile") >= probability, col("length")))
        return struct(lit(float(probability)).alias("share"), length.alias("length"))

    return suffix_sums.agg(
        array(*map(compute_quantile, probabilities)).alias("answers")
    ).select(inline("answers"))
