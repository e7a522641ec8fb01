"""Detect credentials using well-known regex patterns and token efficiency.

A BPE vocabulary is trained on natural text and code, so it averages three or more characters per
token on such input, but fewer than two on a random string.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import apply_to_texts, cache_per_worker
from millrace.llm.tokenizing import tiktoken_encoding


class _SecretPattern(NamedTuple):
    pattern: str
    measured_group: int
    min_length: int


# Match password or token assignments, AWS access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": _SecretPattern(_ASSIGNMENT_PATTERN, 2, 12),
    "access": _SecretPattern(r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": _SecretPattern(r"[0-9a-f]{16,}", 0, 16),
}
RANDOM_KIND = "random"

# High-entropy values that are not secrets: MD5/SHA digests, subresource integrity values and UUIDs.
_KNOWN_DIGEST = re.compile(
    r"(?i)(?<![0-9a-z])(?:"
    r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|sha(?:1|256|384|512)-[0-9a-z+/]+=*"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r")(?![0-9a-z])"
)
_NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9]+(?![0-9A-Za-z])")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_VOWEL = re.compile(r"(?i)[aeiouy]")
_IDENTIFIER_WORD_RATIO = 0.8


class Span(NamedTuple):
    """A finding, located by zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class TokenEfficiency:
    """Flags strings of at least ``min_length`` characters below ``max_chars_per_token``."""

    min_length: int = 20
    max_chars_per_token: float = 2.0

    def is_random(self, candidate: str, encoding: tiktoken.Encoding) -> bool:
        """Return whether ``candidate`` looks random, ignoring known digests and plain numbers."""
        stripped = _NUMBER.sub("", _KNOWN_DIGEST.sub("", candidate))
        if len(stripped) < self.min_length or _is_identifier(stripped):
            return False
        # Encode in chunks because BPE merging is quadratic in the input length.
        chunks = (
            stripped[start : start + 1024] for start in range(0, len(stripped), 1024)
        )
        n_tokens = sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
        return len(stripped) < self.max_chars_per_token * n_tokens

    def spans(self, texts: pa.Array, encoding: tiktoken.Encoding) -> list[list[Span]]:
        """Return each text's findings, sorted by start offset and then by pattern order."""
        findings: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
            for row, matches in _matches(texts, pattern):
                valid_matches = (
                    match for match in matches if len(match[group]) >= min_length
                )
                findings[row] += (Span(kind, *match.span()) for match in valid_matches)
        for row, matches in _matches(
            texts, f"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"
        ):
            is_covered = _build_coverage_check(findings[row])
            candidates = (match for match in matches if not is_covered(*match.span()))
            findings[row] += (
                Span(RANDOM_KIND, *m.span())
                for m in candidates
                if self.is_random(m[0], encoding)
            )
        return [sorted(spans, key=lambda span: span.start) for spans in findings]


def find_secrets(
    documents: DataFrame, vocabulary: str, detector: TokenEfficiency = TokenEfficiency()
) -> DataFrame:
    """Add a ``secrets`` column listing a :class:`Span` for each finding in ``text``.

    ``vocabulary`` is the content of a tiktoken rank file. Each pattern in ``SECRET_PATTERNS``
    yields leftmost, non-overlapping matches. ``detector`` adds spans of kind ``RANDOM_KIND``,
    unless they are contained in one of those matches.

    Null or empty text has no findings. Each text is scanned independently and in full, without a
    shuffle. An existing ``secrets`` column is replaced; all other columns are preserved.
    """
    get_encoding = cache_per_worker(
        documents.sparkSession, vocabulary, tiktoken_encoding
    )
    return_type = "array<struct<kind:string,start:long,end:long>>"
    spans = apply_to_texts(
        lambda texts: detector.spans(texts, get_encoding()), return_type, "text"
    )
    return documents.withColumn("secrets", spans)


def redact_secrets(
    documents: DataFrame,
    vocabulary: str,
    detector: TokenEfficiency = TokenEfficiency(),
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets that :func:`find_secrets` detects in ``text`` with ``placeholder``.

    Overlapping findings share one placeholder. All rows, columns and null texts are preserved.
    """
    get_encoding = cache_per_worker(
        documents.sparkSession, vocabulary, tiktoken_encoding
    )

    def redact_batch(texts: pa.Array) -> list[str | None]:
        return [
            _redact_spans(text.as_py(), spans, placeholder) if spans else None
            for text, spans in zip(texts, detector.spans(texts, get_encoding()))
        ]

    redacted = apply_to_texts(redact_batch, "string", "text")
    return documents.withColumn("text", F.coalesce(redacted, "text"))


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield ``(row, matches)`` for each matching text, prefiltering with Arrow for speed."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, re.finditer(pattern, texts[row].as_py(), re.ASCII)


def _build_coverage_check(spans: list[Span]) -> Callable[[int, int], bool]:
    intervals = sorted((span.start, span.end) for span in spans)
    starts = [start for start, _ in intervals]
    max_ends = list(accumulate((end for _, end in intervals), max, initial=0))
    return lambda start, end: end <= max_ends[bisect_right(starts, start)]


def _is_identifier(candidate: str) -> bool:
    """Return whether ``candidate`` is mostly words, as in snake_case, camelCase, slugs or paths."""
    parts = _NAME_PART.findall(candidate)
    word_chars = sum(
        len(part) for part in parts if len(part) >= 3 and _VOWEL.search(part)
    )
    return word_chars >= _IDENTIFIER_WORD_RATIO * sum(map(len, parts))


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
