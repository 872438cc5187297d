"""Extract the main text of web pages with a conditional random field over their DOM leaf blocks."""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
)

from riskframe.llm.crf import Chain, ChainModel, fit_chain_model
from riskframe.llm.html_blocks import are_siblings, block_features, parse_leaf_blocks
from riskframe.llm.page_layouts import render_synthetic_page
from riskframe.llm.runtime import Columns, bounded_sample, rows_to_columns, map_texts

MAX_LABELLED_PAGES = 1000
BLOCK_SEPARATOR = "\n\n"


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and ``n_chars`` in a single pass with no shuffle.

    The text consists of the blocks selected by Viterbi decoding, in page order and separated by blank lines. It
    is empty for null pages and pages without content. IDs and URLs are passed through, including nulls.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [main_text(html, model) for html in _decode_html(batch)]
        return batch["page_id"], batch["url"], texts, [len(text) for text in texts]

    html_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), _html_bytes()
    )
    return map_texts(
        html_df, extract_batch, "page_id long, url string, text string, n_chars long"
    )


def main_text(html: str | None, model: ChainModel) -> str:
    """Extract the main text of a single page."""
    blocks = parse_leaf_blocks(html)
    labels = model.decode(Chain(block_features(blocks), are_siblings(blocks)))
    return BLOCK_SEPARATOR.join(
        block.text for block, is_main in zip(blocks, labels) if is_main
    )


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> ChainModel:
    """Train the extractor on at most ``max_pages`` rows of ``html`` and ``main_text``, sampled by hash.

    Executors label each page's blocks by aligning them with the paragraphs of its main text, and extract their
    features. Only the featurized examples are collected to the driver. Rows containing nulls are skipped, and a
    model trained on empty input extracts no text.
    """

    def featurize(batch: pa.RecordBatch) -> Iterator[tuple]:
        for html, target_text in zip(
            _decode_html(batch), batch["main_text"].to_pylist()
        ):
            blocks = parse_leaf_blocks(html)
            paragraphs = [
                " ".join(paragraph.split())
                for paragraph in target_text.split(BLOCK_SEPARATOR)
            ]
            matcher = SequenceMatcher(
                None, [block.text for block in blocks], paragraphs, autojunk=False
            )
            labels = [False] * len(blocks)
            for start, _, size in matcher.get_matching_blocks():
                labels[start : start + size] = [True] * size
            yield [
                sorted(features) for features in block_features(blocks)
            ], are_siblings(blocks), labels

    sample = bounded_sample(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    ).select(_html_bytes(), "main_text")
    schema = (
        "features array<array<string>>, edges array<boolean>, labels array<boolean>"
    )
    rows = (
        map_texts(sample, lambda batch: rows_to_columns(featurize(batch)), schema)
        .toArrow()
        .to_pylist()
    )
    return fit_chain_model([Chain(**row) for row in rows])


def generate_synthetic_pages(
    pages: DataFrame, n_pages: int = MAX_LABELLED_PAGES
) -> DataFrame:
    """Generate about ``n_pages`` training rows for :func:`fit_extractor` from an unlabelled crawl.

    Body text from sampled pages is rendered into random layouts whose main text is known. Small crawls
    are oversampled.
    """

    def render_pages(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
        for html, seed in zip(_decode_html(batch), batch["seed"].to_pylist()):
            yield render_synthetic_page(
                [
                    block.text
                    for block in parse_leaf_blocks(html)
                    if block.link_share < 0.5
                ],
                seed,
            )

    n_repeats = n_pages // max(1, min(pages.count(), n_pages))
    sample = bounded_sample(pages.select("page_id", "html"), n_pages)
    repeated_df = sample.select(
        _html_bytes(), explode(sequence(lit(1), lit(n_repeats)))
    )
    # The sample is a single sorted partition, so the generated IDs stay stable across task retries.
    seeded_df = repeated_df.select("text", monotonically_increasing_id().alias("seed"))
    return map_texts(
        seeded_df,
        lambda batch: rows_to_columns(render_pages(batch)),
        "html string, main_text string",
    )


def _html_bytes() -> Column:
    return coalesce(col("html").cast("string"), lit("")).cast("binary").alias("text")


def _decode_html(batch: pa.RecordBatch) -> Iterator[str]:
    return (
        html.decode("utf-8-sig", errors="replace") for html in batch["text"].to_pylist()
    )
