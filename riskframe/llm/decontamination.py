"""Detect and remove training documents that overlap with a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from riskframe.llm.columns import row_key
from riskframe.llm.positional_index import build_index, find_matches, indexed_documents
from riskframe.llm.runtime import save, hint_shuffle_hash
from riskframe.sources.folders import temporary_folder

WINDOW = 13
MIN_HIT_PERCENT = 5


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = 0,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Build a temporary index of the documents and run :func:`contamination_in_index` on it."""
    with temporary_folder(docs.sparkSession, "postings") as folder:
        index_df = save(build_index(docs), folder)
        return save(
            contamination_in_index(index_df, benchmark, window, slop, min_hit_percent)
        )


def contamination_in_index(
    index_df: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = 0,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids``, ``contaminated`` and ``key`` per indexed row.

    A word is a hit if it is part of a match of ``window`` consecutive words from a benchmark item, or of an entire
    shorter item. A document is contaminated if it has hits covering at least ``min_hit_percent`` of its words.
    Null text has no words. Benchmark rows sharing an ``item_id`` count as one item. Items with a null id produce
    hits but are omitted from ``item_ids``.
    """
    hits_df = (
        find_matches(index_df, benchmark, window, slop)
        .groupBy("key")
        .agg(
            _span_union_length(sort_array(collect_set(struct("start", "end")))).alias(
                "n_hit"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        indexed_documents(index_df)
        .join(hits_df, "key", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
                "contaminated"
            ),
            "key",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Drop contaminated documents, preserving all input columns."""
    contaminated_df = (
        measure_contamination(docs, benchmark, window, slop)
        .filter("contaminated")
        .select("key")
    )
    return docs.join(
        hint_shuffle_hash(contaminated_df),
        row_key() == contaminated_df["key"],
        "left_anti",
    )


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of sorted, half-open spans."""

    def make_state(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["total"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["total"]
