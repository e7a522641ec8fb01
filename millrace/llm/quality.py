"""Interpretable document quality classifier: an additive model that uses only text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays, measures
from millrace.llm.additive_model import AdditiveModel, BoostingConfig
from millrace.llm.batches import apply_to_texts
from millrace.llm.frames import bounded_sample
from millrace.llm.words import Words

_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
_SHORT_WORD_BYTES = 3


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text features keyed by name, in the order of the model's feature indices."""
    words = Words.split(texts)
    hashes = words.hashes()
    counts = measures.ByteCounts(words)
    text_bytes = np.frombuffer(words.data, np.uint8)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts.of(measures.WORD_CHARACTERS), 1)
    n_lines, n_dup_lines = measures.line_counts(words)
    n_repeated = measures.count_repeated_words(words, hashes, measures.REPEAT_WINDOW)
    _, distinct_bounds, frequencies = arrays.row_distinct(hashes, words.bounds)
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_frequency, arrays.offsets_to_row_indices(distinct_bounds), frequencies
    )

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return arrays.row_sums(mask, words.bounds) / n_words

    return {
        "log_words": np.log1p(words.counts),
        "word_length": n_chars / n_words,
        "log_line_words": np.log1p(words.counts / np.maximum(n_lines, 1)),
        "symbols": counts.of(measures.SYMBOLS) / n_chars,
        "punctuation": counts.of(string.punctuation.encode()) / n_chars,
        "capitals": counts.of(string.ascii_uppercase.encode()) / n_chars,
        "digits": counts.of(string.digits.encode()) / n_chars,
        "full_stops": counts.of(b".") / n_words,
        "exclamations": counts.of(b"!?") / n_words,
        "short_words": compute_word_fraction(
            words.ends - words.starts <= _SHORT_WORD_BYTES
        ),
        "words_starting_with_letter": compute_word_fraction(
            _IS_LETTER[text_bytes[words.starts]]
        ),
        "words_ending_in_letter": compute_word_fraction(
            _IS_LETTER[text_bytes[words.ends - 1]]
        ),
        "distinct_words": np.diff(distinct_bounds) / n_words,
        "repeats_of_top_word": np.maximum(max_frequency - 1, 0) / n_words,
        "repeated_phrases": n_repeated / n_words,
        "repeated_lines": n_dup_lines / np.maximum(n_lines, 1),
    }


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train the model on up to ``max_rows`` documents, using ``(doc_id, quality)`` labels.

    Rows are sampled by a hash of ``doc_id``, and only the sample is broadcast and collected. Labels
    other than 0 or 1 and labels with no matching document are ignored. Duplicate labels count once,
    and conflicting labels are both used. With no labels, the model always predicts 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(texts)
        return arrays.list_array(
            np.arange(len(texts) + 1) * matrix.shape[1], matrix.ravel()
        )

    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sample = F.broadcast(bounded_sample(valid_labels.dropna(), "doc_id", max_rows))
    features = apply_to_texts(extract_features, "array<double>", "text").alias(
        "features"
    )
    examples = documents.select("doc_id", "text").join(sample, "doc_id")
    examples = examples.select("doc_id", "quality", features).distinct()
    table = (
        examples.orderBy(F.xxhash64("doc_id"), "quality", "features")
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = arrays.flatten(table["features"])[0].reshape(
        len(table), -1 if len(table) else 0
    )
    return AdditiveModel.fit(feature_matrix, table["quality"].to_numpy(), config)


def add_quality_score(
    documents: DataFrame, model: AdditiveModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the predicted probability that ``text`` is high quality.

    Null texts are scored as empty strings. Each text is scored independently and in full, without
    a shuffle, so identical texts get identical scores. An existing ``output_col`` is overwritten;
    all other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return documents.withColumn(
        output_col, apply_to_texts(score_batch, "double", "text")
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values()))
