"""Judging documents by fixed rules and by how much they resemble a trusted sample. Built-in functions only.

Tokens and pairs of tokens are hashed into buckets. The trusted documents and the raw corpus each give
one multinomial over the buckets, and a document's score is the mean log-likelihood ratio of its n-grams
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). Only bucket counts are
shuffled; the verdict is an expression over one row.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass
from functools import partial
from string import punctuation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskframe.llm.columns import WHITE_SPACE, doc_id, let, text
from riskframe.llm.runtime import bounded_sample

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# In nats per n-gram. Zero would reject half of a corpus that is as good as the trusted sample.
MIN_SCORE = -0.2

_WORD = r"[^\x20\x09-\x0D]+"
_NOT_SYMBOLS = r"[^#*$%&|<>]+"
# A run of ASCII punctuation is a token of its own, so "cheap!!" and "pills!!" share a feature.
# Java tests listed characters with one table lookup, but ranges one by one.
_TOKEN = f"[^{WHITE_SPACE}{re.escape(punctuation)}]+|[{re.escape(punctuation)}]+"


@dataclass(frozen=True)
class QualityModel:
    """The log-likelihood ratio, trusted over raw, of each bucket."""

    log_ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """The mean log-likelihood ratio of a text's n-grams; 0 if it has none."""
        # Folded into one array constant when the query is planned.
        table = from_json(lit(json.dumps(self.log_ratios)), "array<double>")

        def mean(buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0.0), lambda so_far, bucket: so_far + get(table, bucket)
            )
            return total / greatest(size(buckets), lit(1))

        return let(ngram_buckets(value, len(self.log_ratios)), mean)


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 2**14,
    prior: float = 10.0,
    max_trusted: int = 100_000,
) -> QualityModel:
    """Count the n-grams of all documents, and of those whose ``doc_id`` is in ``trusted``, in one pass.

    At most ``max_trusted`` ids, chosen by hash, stand for the target; that bounds their broadcast.
    ``prior`` is added to both the observed and the expected trusted count of a bucket, so rare buckets
    say little. Without any trusted document every ratio is 0.
    """
    sample = bounded_sample(trusted.select(doc_id()).dropna().distinct(), max_trusted)
    counts = (
        docs.select(doc_id(), text().alias("text"))
        .join(broadcast(sample.withColumn("trusted", lit(True))), "doc_id", "left")
        .select("trusted", ngram_buckets(col("text"), n_buckets).alias("buckets"))
        # The plain ``explode`` would compute the buckets a second time, to filter out empty arrays.
        .select("trusted", explode_outer("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("trusted").alias("n_trusted"), F.count("*").alias("n_raw"))
        .collect()
    )
    trusted_share = sum(row.n_trusted for row in counts) / max(
        sum(row.n_raw for row in counts), 1
    )
    log_ratios = [0.0] * n_buckets
    for bucket, n_trusted, n_raw in (row for row in counts if row.bucket is not None):
        log_ratios[bucket] = round(
            math.log((n_trusted + prior) / (n_raw * trusted_share + prior)), 6
        )
    return QualityModel(tuple(log_ratios))


def judge_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Per row: ``doc_id``, the fields of :func:`text_statistics`, ``base_failed``, ``kept`` and ``score``.

    A document fails the base rules with fewer than 20 words, as a null or empty text does, or with over
    30% of them repeated. Any other is kept if its score is ``min_score`` or more.
    """
    measured = docs.select(
        doc_id(),
        text_statistics(text()).alias("counts"),
        model.score(text()).alias("score"),
    )
    failed = _fails_base_rules(col("counts.n_words"), col("counts.n_repeat_words"))
    kept = ~failed & (col("score") >= min_score)
    return measured.select(
        "doc_id", "counts.*", failed.alias("base_failed"), kept.alias("kept"), "score"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns and without a shuffle."""
    failed = let(
        _words(text()),
        lambda words: _fails_base_rules(size(words), _count_repeated_words(words)),
    )
    return docs.filter(~failed & (model.score(text()) >= min_score))


def text_statistics(value: Column) -> Column:
    """A struct of five counts.

    ``n_words`` and their code points ``word_chars``; ``n_symbols`` among ``#*$%&|<>``; ``n_dup_lines`` that
    have a word and equal an earlier line; and ``n_repeat_words`` inside 8-word windows that occur twice.
    """
    lines = F.filter(split(value, "\n"), lambda line: line.rlike(_WORD))

    def counts(words: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": F.length(regexp_replace(value, _NOT_SYMBOLS, "")),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return let(_words(value), counts)


def ngram_buckets(value: Column, n_buckets: int) -> Column:
    """The bucket of each token of a text, and of its pair with the next token or the end.

    All pairs of two equal tokens share a bucket, so stuttering shows whichever word is repeated.
    """

    def pair(first: Column, second: Column) -> Column:
        return when(first == second, 0).otherwise(
            pmod(F.hash(first, second), lit(n_buckets))
        )

    tokens = regexp_extract_all(value, lit(_TOKEN), 0)
    singles = transform(tokens, lambda token: pmod(F.hash(token), lit(n_buckets)))
    return let(
        singles,
        lambda buckets: concat(
            buckets, zip_with(buckets, _drop_first(buckets, 1), pair)
        ),
    )


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, size(values))


def _words(value: Column) -> Column:
    return regexp_extract_all(value, lit(_WORD), 0)


def _fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words.cast("long") > MAX_REPEAT_PERCENT * n_words.cast("long")
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _window_hashes(words: Column) -> Column:
    """The XOR of each window's word hashes, shifted by their places. Windows double in length from one word on.

    Two different windows collide with a chance of 2^-57 at most.
    """

    def doubled(hashes: Column, length: int) -> Column:
        later = _drop_first(hashes, length)
        return zip_with(
            hashes,
            later,
            lambda first, second: shiftleft(first, length).bitwiseXOR(second),
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, partial(doubled, length=2**power))
    return F.slice(hashes, 1, size(words) - (REPEAT_WINDOW - 1))


def _count_repeated_words(words: Column) -> Column:
    """Most texts have no window twice. In the others the windows are sorted, which puts equal ones together."""

    def repeated_starts(windows: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            return one["hash"].isin(
                get(windows, place - 1)["hash"], get(windows, place + 1)["hash"]
            )

        return sort_array(F.filter(windows, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def gain(start: Column, place: Column) -> Column:
            return least(start - get(starts, place - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, gain), lit(0), lambda so_far, more: so_far + more
        )

    def count(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda one, start: struct(one.alias("hash"), start.alias("start"))
        )
        exact = let(let(sort_array(windows), repeated_starts), covered)
        return when(_count_duplicates(hashes) == 0, 0).otherwise(exact)

    return when(size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(_window_hashes(words), count)
    )
