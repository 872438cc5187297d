"""Pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

``DATA`` contains the tables ``documents``, ``labels`` and ``benchmark``. Each stage reads the previous stage's
full output from Parquet, so losing an executor recomputes at most part of one stage. Every stage except the
last preserves its input columns, and all stages accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from riskframe.llm import decontamination, jaccard_join, line_dedup, packing, quality
from riskframe.llm.queries import trusted_documents
from riskframe.llm.runtime import save
from riskframe.session import get_session
from riskframe.sources.folders import write_parquet
from riskframe.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those rejected by a quality model fitted on trusted documents."""
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, trusted_documents(spark, sf_dir))
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and update ``n_chars``. Rows left with empty text are kept."""
    cleaned_df = line_dedup.dedup_lines(docs).select("document.*")
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at Jaccard similarity 0.8 on five-word shingles, keeping one row with the lowest id per cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by benchmark 13-grams."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 4,096-token sequence."""
    return packing.assign_to_sequences(packing.split_into_pieces(docs)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into padded training sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to write the sequences as Parquet")
    arguments = parser.parse_args()
    write_parquet(
        packing.assemble_sequences(run(get_session("corpus-pipeline"), arguments.data)),
        arguments.output,
    )


if __name__ == "__main__":
    main()
