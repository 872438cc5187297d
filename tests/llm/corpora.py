"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.columns import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "kept",
    "start",
    "node",
    "group",
    "trusted",
    "unwanted",
    "n_words",
    "score",
    "a.b",
)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    extra = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return create_small_df(
        spark,
        ({"doc_id": doc_id, "text": text, **extra} for doc_id, text in rows),
        schema,
    ).coalesce(3)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Return ``n_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, blank, very long and Unicode text; null, extreme and duplicate IDs; duplicate rows."""
    duplicate_text = generate_text(901, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "Ünï\u00a0cödé İ ΣΑΣ 😀 e\u0301 \u0301x a\x00b\x1fc\u2028d\x85e"),
        (9005, generate_text(900, 30_000)),
        (9006, "x" * 20_000),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, generate_text(902, 60)),
        (9008, generate_text(903, 60)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), "one"),
        (2**63 - 1, "ONE"),
    ]


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()
