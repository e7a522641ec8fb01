"""Small synthetic corpora for tests."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeioué"]
# Names that the operators use for output and internal columns.
CONFLICTING_COLUMNS = (
    "_before _group_rows _index _loss _measures _page _part _row _salt _serial _axis0 anchor "
    "component_id digest found host kept licenses n_words node page score secrets shard slot start "
    "text_hash value"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of synthetic words, distinct for each seed."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_corpus_df(rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    rows_with_source = ((*row, "web")[:3] for row in rows)
    doc_rows = [
        (doc_id, text, "en", source, text and len(text) or None)
        for doc_id, text, source in rows_with_source
    ]
    return create_df(DOCUMENT_SCHEMA, doc_rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


# Nulls in every column, blank and very long texts, a duplicate row, and an ID with two texts.
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "web"),
    (3, " \t\n\r\x0b\x0c", "web"),
    (4, "word", None),
    (5, generate_text(5, 80), "web"),
    (5, generate_text(5, 80), "web"),
    (6, generate_text(6, 80), "web"),
    (6, generate_text(60, 80), "web"),
    (None, generate_text(5, 80), "web"),
    (None, None, None),
    (7, generate_text(7, 150_000), "web"),
    (8, "x" * 600_000, "web"),
    (9, "Ünï 😀\x00 \u00a0 cödé\u2028 " * 30, "web"),
]
