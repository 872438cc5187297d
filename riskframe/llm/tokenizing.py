"""Tokenize text on the executors with a pretrained ``tokenizers`` vocabulary."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskframe.llm.words import Words, lengths_to_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Large batches have fewer distinct words per byte.
ENCODING_BATCH_BYTES = 6 * 2**20

_REMEMBERED_BYTES = 48 * 2**20
_WORDS_PER_CALL = 1024
_SPACING_PROBE = (
    " It's  one\ttext,\n\nof the \u0301 12 kinds .\x0b\x0cThat is all\r\n".encode()
)


def default_vocabulary() -> str:
    """Return the path of the default vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def make_text_encoder(
    spark: SparkSession, vocabulary: str | None = None
) -> Callable[[Sequence[bytes]], pa.Array]:
    """Return an executor-side function that encodes each UTF-8 text as token ids, without adding special tokens.

    The vocabulary is broadcast, so the file only needs to exist on the driver.
    """
    definition = spark.sparkContext.broadcast(
        Path(vocabulary or default_vocabulary()).read_bytes()
    )
    return lambda texts: _get_cached_encoder(definition.value).encode(texts)


class Encoder:
    """A tokenizer wrapper that caches token ids per distinct word when whitespace only acts as a separator.

    Falls back to encoding full texts if whitespace affects the token ids.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self.ignores_spacing = self._by_word([_SPACING_PROBE]).equals(
            self._whole([_SPACING_PROBE])
        )

    def encode(self, texts: Sequence[bytes]) -> pa.Array:
        """Return one list of token ids per text."""
        return self._by_word(texts) if self.ignores_spacing else self._whole(texts)

    def _whole(self, texts: Sequence[bytes]) -> pa.Array:
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            self._ids.type,
        )

    def _by_word(self, texts: Sequence[bytes]) -> pa.Array:
        words = Words.split(texts)
        word_indices, distinct_words = words.numbered()
        ids_per_word = self._look_up(distinct_words).take(word_indices)
        return pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(words.bounds), ids_per_word.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        encoded = [
            self._encode_words(new_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        decoded = [word.decode(errors="replace") for word in words.to_pylist()]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(encoding.ids, pa.uint32())
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: bytes) -> Encoder:
    """Return this worker's encoder. Python workers are reused, so many tasks share it and its word cache."""
    return Encoder(definition)
