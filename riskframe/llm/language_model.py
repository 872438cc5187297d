"""An unpruned, interpolated modified Kneser-Ney model (Chen and Goodman, 1998) for scoring documents.

Each text is tokenized into ASCII-lowercased words followed by an end token. Spark counts the words, then the
highest-order n-grams, and derives each lower order from the one above it. Every order is stored as sorted hash
arrays that the scoring tasks memory-map, so scoring takes a single pass with no shuffle. Tables too large for
one machine use a distributed, sharded lookup instead; see :mod:`riskframe.llm.lookups`.

Each lower-order entry stores both the n-gram's continuation count and its statistics as a context: the total
count of its successors, and the number of successors with a count of one, two, and three or more.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, octet_length, zeroifnull

from riskframe.llm import tallies
from riskframe.llm.columns import doc_id, text_bytes
from riskframe.llm.hash_arrays import HashTable, LookUp, serialize_shard
from riskframe.llm.lookups import MAX_MAPPED_BYTES, map_with_tables
from riskframe.llm.runtime import Columns, map_partitions, map_texts, save
from riskframe.llm.words import Words, hash_rows, lengths_to_offsets, concat_ranges
from riskframe.sources.folders import (
    read_json_record,
    temporary_folder,
    write_json_record,
)

ORDER = 3
SHARD_TOKENS = 2**19
ADDED_COUNT = 0.1

# Word ID 0 is reserved for out-of-vocabulary words.
_START, _FIRST_WORD = 1, 2
_END_HASH = np.uint64(0)
_BATCH_BYTES = 3 * 2**20
# Heuristics for the size of the counts after map-side aggregation. Only used to choose the number of shards.
_BYTES_PER_DISTINCT_WORD = 32
_SENDERS_PER_WORD = 8
# Used when an order's counts of counts are too sparse to estimate discounts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored in ``folder``. Order ``n`` uses ``tables[n - 1]`` and ``spectra[n - 1]``.

    Each frequency spectrum holds the total count, then the number of n-grams with a count of 1, 2, 3, 4 and 5+.
    """

    folder: str
    n_tokens: int
    vocabulary: HashTable
    tables: list[HashTable]
    spectra: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model saved by :func:`fit_language_model`."""
        metadata = read_json_record(spark, f"{folder}/model.json")
        tables = [HashTable(**table) for table in metadata["tables"]]
        return cls(
            folder,
            metadata["n_tokens"],
            HashTable(**metadata["vocabulary"]),
            tables,
            metadata["spectra"],
        )

    def score(
        self, docs: DataFrame, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        Scores are log10 probabilities of the whole text: ``base_score`` under a unigram model with add-0.1
        smoothing, and ``score`` under this model. Out-of-vocabulary words share one extra vocabulary entry.
        A null or empty text contains only the end token. Tables larger than ``max_mapped_bytes`` are never
        loaded in full on an executor.
        """

        def score_batch(
            batch: pa.RecordBatch, vocab_lookup: LookUp, *ngram_lookups: LookUp
        ) -> Columns:
            lengths, words = _look_up_words(batch, vocab_lookup)
            vocab_size = sum(self.spectra[0][1:]) + 1
            base_probs = (words[:, 1] + ADDED_COUNT) / (
                self.n_tokens + ADDED_COUNT * vocab_size
            )
            model_probs = self._probabilities(
                _build_ngrams(words[:, 0], lengths, len(ngram_lookups)),
                vocab_size,
                ngram_lookups,
            )
            starts = lengths_to_offsets(lengths)[:-1]
            n_known = np.add.reduceat(words[:, 1] > 0, starts, dtype=np.int64)
            base_score, score = (
                np.add.reduceat(np.log10(probs), starts)
                for probs in (base_probs, model_probs)
            )
            return (
                batch["doc_id"],
                lengths,
                n_known,
                base_score,
                score,
                10 ** (-score / lengths),
            )

        schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"
        texts = docs.select(doc_id(), text_bytes())
        steps = [[self.vocabulary], self.tables]
        return map_with_tables(
            texts,
            score_batch,
            schema,
            self.folder,
            steps,
            _BATCH_BYTES,
            max_mapped_bytes,
        )

    def _probabilities(
        self, ngrams: np.ndarray, vocab_size: int, lookups: Sequence[LookUp]
    ) -> np.ndarray:
        """Return the probability of each n-gram's last token, interpolating up from the uniform distribution."""
        total, n_once, n_twice, *n_more = self.spectra[0]
        contexts = np.array([[total, n_once, n_twice, sum(n_more)]])
        probabilities = np.full(len(ngrams), 1 / vocab_size)
        for order, (lookup, spectrum) in enumerate(zip(lookups, self.spectra), 1):
            # The extra row is the context of a text's first token.
            entries = lookup(
                np.append(
                    hash_rows(ngrams.T[-order:]), hash_rows([np.uint64(_START)] * order)
                )
            )
            counts = entries[:-1, 0]
            totals = contexts[:, 0]
            discount = np.array([0, *discounts(spectrum)])
            mass = (
                counts
                - discount[np.minimum(counts, 3)]
                + (contexts @ discount) * probabilities
            )
            # Skip contexts with multiple start symbols, which carry no more information than a single one.
            has_context = (totals > 0) & (order < 3 or ngrams[:, 1 - order] != _START)
            probabilities = np.where(
                has_context, mass / np.maximum(totals, 1), probabilities
            )
            if order < len(lookups):
                contexts = entries.take(
                    np.where(ngrams[:, -2] == _START, -1, np.arange(len(ngrams)) - 1),
                    axis=0,
                )[:, 1:]
        return probabilities


def discounts(spectrum: Sequence[int]) -> Sequence[float]:
    """Estimate the Kneser-Ney discounts for counts of one, two, and three or more."""
    if min(spectrum[1:5]) == 0:
        return _FALLBACK_DISCOUNTS
    scale = spectrum[1] / (spectrum[1] + 2 * spectrum[2])
    estimates = [
        count - (count + 1) * scale * spectrum[count + 1] / spectrum[count]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def fit_language_model(
    docs: DataFrame,
    folder: str,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
    fan_out_bits: int = tallies.FAN_OUT_BITS,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> LanguageModel:
    """Fit an n-gram model on all rows and write it to ``folder``, which must be empty and readable by all executors.

    Duplicate rows are counted separately. The number of shards scales with the corpus, at about
    ``shard_tokens`` tokens per shard. A vocabulary larger than ``max_mapped_bytes`` is never loaded in full
    on an executor. Empty input produces a model whose vocabulary contains only the unknown token.
    """
    if order < 1:
        raise ValueError("The order is at least 1")
    spark = docs.sparkSession
    texts = docs.select(text_bytes())
    counter = _NgramCounter(folder, shard_tokens, fan_out_bits)
    vocabulary, n_tokens, vocab_size = counter.count_words(texts)
    shard_bits = [counter.bits_for(vocab_size * _SENDERS_PER_WORD)] + [
        counter.bits_for(n_tokens)
    ] * (order - 1)

    def count_ngrams(batch: pa.RecordBatch, vocab_lookup: LookUp) -> Columns:
        lengths, words = _look_up_words(batch, vocab_lookup)
        return counter.deal(
            _with_unit_counts(_build_ngrams(words[:, 0], lengths, order)),
            order,
            shard_bits[-1],
        )

    partial_counts = map_with_tables(
        texts,
        count_ngrams,
        tallies.SCHEMA,
        folder,
        [[vocabulary]],
        _BATCH_BYTES,
        max_mapped_bytes,
    )
    tables, spectra = map(list, zip(*counter.count_orders(partial_counts, shard_bits)))
    model = LanguageModel(folder, n_tokens, vocabulary, tables, spectra)
    write_json_record(spark, f"{folder}/model.json", asdict(model))
    return model


@dataclass(frozen=True)
class _NgramCounter:
    """Runs the Spark jobs that count n-grams and write the model's tables."""

    folder: str
    shard_tokens: int
    fan_out_bits: int

    def bits_for(self, n_rows: int) -> int:
        return (n_rows // self.shard_tokens).bit_length()

    def deal(self, matrix: np.ndarray, n_keys: int, shard_bits: int) -> Columns:
        return tallies.deal(matrix, n_keys, min(shard_bits, self.fan_out_bits))

    def count_words(self, texts: DataFrame) -> tuple[HashTable, int, int]:
        """Write the vocabulary of word IDs and counts. Return it with the total and distinct token counts."""
        shard_bits = self.bits_for(
            (texts.agg(F.sum(octet_length("text"))).first()[0] or 0)
            // _BYTES_PER_DISTINCT_WORD
        )

        def count_tokens(batch: pa.RecordBatch) -> Columns:
            hashes, counts = np.unique(_hash_tokens(batch)[1], return_counts=True)
            return self.deal(
                np.column_stack([hashes, counts.astype(np.uint64)]), 1, shard_bits
            )

        def assign_word_ids(
            shard: int, hashes: np.ndarray, matrix: np.ndarray
        ) -> tuple:
            # Give frequent words small IDs, which compress well. Ranking within each shard avoids a global sort.
            by_count_desc = np.argsort(matrix[:, 1], kind="stable")[::-1]
            matrix[by_count_desc, 0] = (
                _FIRST_WORD + shard + (np.arange(len(matrix)) << shard_bits)
            )
            return (
                shard,
                serialize_shard(hashes, matrix, shard_bits, wide=True),
                int(matrix[:, 1].sum()),
                len(matrix),
            )

        partial_counts = map_texts(texts, count_tokens, tallies.SCHEMA, _BATCH_BYTES)
        schema = "shard long, content binary, n_tokens long, n_words long"
        with temporary_folder(texts.sparkSession, "words") as temp_dir:
            shards = save(
                tallies.finish(
                    partial_counts,
                    1,
                    shard_bits,
                    assign_word_ids,
                    schema,
                    self.fan_out_bits,
                ),
                temp_dir,
            )
            totals = shards.agg(
                *(zeroifnull(F.sum(name)) for name in ("n_tokens", "n_words"))
            ).first()
            return HashTable.write(shards, self.folder, "words", shard_bits, 2), *totals

    def count_orders(
        self, max_order_counts: DataFrame, shard_bits: Sequence[int]
    ) -> list[tuple[HashTable, list[int]]]:
        """Build each order's table and frequency spectrum from partial counts of the highest-order n-grams.

        ``shard_bits`` has one item per order. An order's intermediate n-grams are deleted once its table and
        the next lower order have been built.
        """
        results = []
        with ExitStack() as cleanup_stack:
            stacks = [cleanup_stack.enter_context(ExitStack()) for _ in shard_bits]
            temp_dirs = [
                stack.enter_context(
                    temporary_folder(max_order_counts.sparkSession, "n-grams")
                )
                for stack in stacks
            ]
            next_ngrams = self._sum(
                max_order_counts, len(shard_bits), shard_bits[-1], temp_dirs.pop()
            )
            for order in range(len(shard_bits), 0, -1):
                ngrams = next_ngrams
                if order > 1:
                    partial_counts = self._shorten(ngrams, order, shard_bits[order - 2])
                    next_ngrams = self._sum(
                        partial_counts,
                        order - 1,
                        shard_bits[order - 2],
                        temp_dirs.pop(),
                    )
                spectrum = ngrams.agg(
                    *(zeroifnull(F.sum(get("spectrum", i))) for i in range(6))
                ).first()
                table = self._write(
                    ngrams,
                    order,
                    shard_bits[order - 1],
                    n_values=1 if order == len(shard_bits) else 5,
                )
                results.insert(0, (table, list(spectrum)))
                stacks.pop().close()
        return results

    def _sum(
        self, partial_counts: DataFrame, order: int, shard_bits: int, temp_dir: str
    ) -> DataFrame:
        def finalize_shard(shard: int, _: np.ndarray, matrix: np.ndarray) -> tuple:
            counts = matrix[:, order].astype(np.int64)
            if order > 2:
                counts = counts[matrix[:, 1] != _START]
            return (
                shard,
                tallies.encode(matrix),
                [counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:]],
            )

        schema = f"{tallies.SCHEMA}, spectrum array<long>"
        return save(
            tallies.finish(
                partial_counts,
                order,
                shard_bits,
                finalize_shard,
                schema,
                self.fan_out_bits,
            ),
            temp_dir,
        )

    def _shorten(self, ngrams: DataFrame, order: int, shard_bits: int) -> DataFrame:
        """Emit partial counts for ``order - 1``: continuation counts for suffixes, context statistics for prefixes."""

        def emit_lower_order_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for _, matrix in tallies.iter_shards(batches):
                counts = matrix[:, order]
                suffixes, prefixes = stacked = np.zeros(
                    (2, len(matrix), order + 4), matrix.dtype
                )
                suffixes[:, : order - 1], prefixes[:, : order - 1] = (
                    matrix[:, 1:order],
                    matrix[:, : order - 1],
                )
                # N-grams at the start of a text have no left context, so they keep their raw counts.
                suffixes[:, order - 1] = np.where(matrix[:, 1] == _START, counts, 1)
                for column, values in enumerate(
                    (counts, counts == 1, counts == 2, counts > 2), order
                ):
                    prefixes[:, column] = values
                yield self.deal(stacked.reshape(-1, order + 4), order - 1, shard_bits)

        return map_partitions(ngrams, emit_lower_order_counts, tallies.SCHEMA)

    def _write(
        self, ngrams: DataFrame, order: int, shard_bits: int, n_values: int
    ) -> HashTable:
        def serialize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard, matrix in tallies.iter_shards(batches):
                yield [shard], [
                    serialize_shard(
                        hash_rows(matrix.T[:order]), matrix[:, order:], shard_bits
                    )
                ]

        shards = map_partitions(
            ngrams, serialize_partition, "shard long, content binary"
        )
        return HashTable.write(
            shards, self.folder, f"order-{order}", shard_bits, n_values
        )


def _hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each text and the hashes of all tokens."""
    words = Words.split(batch["text"].to_pylist(), lower=True)
    return words.counts + 1, np.insert(words.hashes(), words.bounds[1:], _END_HASH)


def _look_up_words(
    batch: pa.RecordBatch, vocab_lookup: LookUp
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each text, and each token's word ID and corpus frequency."""
    lengths, hashes = _hash_tokens(batch)
    encoded = pa.array(hashes).dictionary_encode()
    return lengths, vocab_lookup(hash_rows([encoded.dictionary.to_numpy()])).take(
        encoded.indices.to_numpy(), axis=0
    )


def _build_ngrams(word_ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token, left-padded with start symbols."""
    positions = concat_ranges(lengths_to_offsets(lengths + order - 1)[:-1], lengths)
    id_dtype = np.result_type(np.uint32, np.min_scalar_type(word_ids.max()))
    padded = np.full(positions[-1] + order, _START, id_dtype)
    padded[positions + order - 1] = word_ids
    return np.stack([padded[offset:].take(positions) for offset in range(order)]).T


def _with_unit_counts(ngrams: np.ndarray) -> np.ndarray:
    matrix = np.ones((len(ngrams), ngrams.shape[1] + 1), ngrams.dtype)
    matrix[:, :-1] = ngrams
    return matrix
