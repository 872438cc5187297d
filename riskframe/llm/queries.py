"""Predefined corpus jobs. Each runs one operator over full tables in a data directory and reports on every row.

Texts and token ids are returned as digests; call the operators directly to get the full values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from riskframe.llm import (
    decontamination,
    jaccard_join,
    language_model,
    line_dedup,
    main_text,
    packing,
    quality,
    substring_dedup,
    token_counts,
    warc,
)
from riskframe.llm.parity_sketches import Similarity
from riskframe.sources.folders import create_scratch_folder, temporary_folder
from riskframe.sources.tables import read_table


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each chunk."""
    chunks = packing.split_into_pieces(read_table(spark, data_dir, "documents"))
    return packing.assign_to_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    with temporary_folder(spark, "warc") as folder:
        warc.write_archives(read_table(spark, data_dir, "pages"), f"{folder}/archives")
        captures = warc.read_archives(spark, f"{folder}/archives")
        metadata = captures.withColumn(
            "payload_bytes", octet_length("payload").cast("long")
        ).drop("payload", "url")
        resolved = warc.resolve_revisits(metadata, ["payload_bytes", "payload_digest"])
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and return per-document line counts and text digests."""
    return line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2(coalesce("document.text", lit("")), 256).alias("kept_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    clusters = jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(4, 85)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.extract_main_text(
        pages, main_text.fit_extractor(main_text.generate_synthetic_pages(pages))
    )


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in an earlier document and return per-document word counts and text digests."""
    deduplicated = substring_dedup.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the corpus. Null ids are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    model = language_model.fit_language_model(
        docs.filter(~held_out), create_scratch_folder(spark, "language-model")
    )
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to the trusted documents, and filter decision."""
    docs = read_table(spark, data_dir, "documents")
    return quality.judge_quality(
        docs, quality.fit_quality_model(docs, trusted_documents(spark, data_dir))
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token length, return its document count, its quantile and how much a context of that length retains."""
    return token_counts.with_suffix_sums(
        token_counts.length_histogram(read_table(spark, data_dir, "documents"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram word overlap with the benchmark and the benchmark items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not flagged as toxic."""
    return (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )
