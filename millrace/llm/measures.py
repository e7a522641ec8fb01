"""Document-level text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.batches import apply_to_texts
from millrace.llm.frames import unique_column_name
from millrace.llm.words import Words

SYMBOLS = b"#*$%&|<>"
# Bytes that start a UTF-8 code point, excluding ASCII whitespace.
WORD_CHARACTERS = bytes(
    byte for byte in range(256) if byte & 0xC0 != 0x80 and not bytes([byte]).isspace()
)
REPEAT_WINDOW = 5

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_base_rules(
    documents: DataFrame, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Add five count columns computed from ``text``, and a ``base_failed`` flag.

    ``n_words`` counts words delimited by ASCII whitespace, ``word_chars`` their code points, and
    ``n_symbols`` occurrences of ``SYMBOLS``. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once.
    A text fails if it has fewer than ``min_words`` words or over ``max_repeat_percent`` percent of
    them are repeated.

    Null text is treated as empty. Each row is processed in full and independently. Existing columns
    with the output names are overwritten; other columns are preserved.
    """
    measures_col = unique_column_name(documents, "_measures")
    return_type = ", ".join(f"{name} long" for name in _MEASURES)
    df = documents.withColumn(
        measures_col, apply_to_texts(_measures, return_type, "text")
    )
    df = df.withColumns({name: F.col(measures_col)[name] for name in _MEASURES}).drop(
        measures_col
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return df.withColumn("base_failed", (F.col("n_words") < min_words) | is_repetitive)


class ByteCounts:
    """Byte frequency histogram for each text."""

    def __init__(self, words: Words) -> None:
        data = np.frombuffer(words.data, np.uint8)
        texts = (
            data[start:end] for start, end in pairwise(words.text_offsets.tolist())
        )
        self._counts = np.array([np.bincount(text, minlength=256) for text in texts])

    def of(self, characters: bytes) -> np.ndarray:
        """Count the bytes in each text that are in ``characters``."""
        return self._counts[:, list(characters)].sum(axis=1)


def line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    counts = []
    for start, end in pairwise(words.text_offsets.tolist()):
        lines = [line for line in words.data[start:end].split(b"\n") if line.strip()]
        counts.append((len(lines), len(lines) - len(set(lines))))
    return tuple(np.array(counts).T)


def count_repeated_words(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    window_starts, offsets = words.windows(ngram_size)
    ngram_keys = arrays.rolling_hashes(hashes, ngram_size)[window_starts].view(
        np.int64
    ) + arrays.offsets_to_row_indices(offsets)
    duplicate_starts = window_starts[
        pd.Series(ngram_keys).duplicated(keep=False).to_numpy()
    ]
    newly_covered = np.minimum(
        np.diff(duplicate_starts, prepend=-ngram_size), ngram_size
    )
    return arrays.row_sums(
        newly_covered, np.searchsorted(duplicate_starts, words.bounds)
    )


def _measures(texts: pa.Array) -> pa.Array:
    words = Words.split(texts)
    byte_counts = ByteCounts(words)
    return arrays.struct_array(
        n_words=words.counts,
        word_chars=byte_counts.of(WORD_CHARACTERS),
        n_symbols=byte_counts.of(SYMBOLS),
        n_dup_lines=line_counts(words)[1],
        n_repeat_words=count_repeated_words(words, words.hashes(), REPEAT_WINDOW),
    )
