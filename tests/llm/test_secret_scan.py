"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import re
import string
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.secret_scan import (
    RANDOM_KIND,
    TokenEfficiency,
    find_secrets,
    redact_secrets,
)
from millrace.llm.tokenizing import read_vocabulary, tiktoken_encoding
from tests.helpers import records, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_df, with_conflicting_columns

VOCABULARY = read_vocabulary(queries.SECRET_VOCABULARY)
ENCODING = tiktoken_encoding(VOCABULARY)
ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_KEY_NAMES = ["token", "API_Key", "to\N{KELVIN SIGN}en"]
TEXT_FRAGMENTS = [
    *SECRET_KEY_NAMES,
    "=",
    " : ",
    '"',
    "AKIA",
    "ABCDEFG",
    "0123abcd",
    "é😀",
    " ",
]


def scan(text):
    return TokenEfficiency().spans(pa.array([text]), ENCODING)[0]


def find_expected_spans(text):
    matches = [
        ("assign", m) for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_pattern_detection_matches_reference_regexes(text):
    assert [
        span for span in scan(text) if span.kind != RANDOM_KIND
    ] == find_expected_spans(text)


@pytest.mark.parametrize(
    "letters", [string.ascii_letters + "+/", string.ascii_lowercase]
)
def test_detects_random_keys(letters):
    rng = Random(1)
    keys = ["".join(rng.choices(letters + string.digits, k=32)) for _ in range(300)]
    assert sum(scan(f"é😀 {key}.") == [(RANDOM_KIND, 3, 35)] for key in keys) >= 285


@pytest.mark.parametrize(
    "harmless",
    [
        "AbstractSingletonProxyFactoryBean",
        "MAX_CONNECTION_RETRY_COUNT",
        "quarterly_report_2024_03_final_v2",
        "https://example.com/articles/2024/05/how-to-bake-bread",
        "Donaudampfschifffahrtsgesellschaft",
        "123e4567-e89b-12d3-a456-426614174000",
        hashlib.sha256(b"").hexdigest().upper(),
        "commit/" + hashlib.sha1(b"").hexdigest(),
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "-" * 60,
    ],
)
def test_digests_and_identifiers_are_not_flagged_as_random(harmless):
    assert RANDOM_KIND not in [span.kind for span in scan(f"see {harmless} here")]


def test_redacts_secrets_and_leaves_edge_case_rows_unchanged():
    text_with_secrets = 'é token = "0123456789abcdef01" and q7Zx9Kp2Lm4Vw8Rt3Yb6Nc1D.'
    corpus_df = with_conflicting_columns(
        create_corpus_df([*EDGE_CASE_ROWS, (20, text_with_secrets)])
    )
    secrets_df = find_secrets(corpus_df, VOCABULARY).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert collect_tuples(secrets_df) == [
        (20, "assign", 2, 29),
        (20, "hex", 11, 29),
        (20, RANDOM_KIND, 35, 59),
    ]
    redacted_df = redact_secrets(corpus_df, VOCABULARY)
    assert redacted_df.columns == corpus_df.columns
    assert collect_tuples(redacted_df.exceptAll(corpus_df), "text") == [
        ('é [REDACTED]" and [REDACTED].',)
    ]


def test_handles_empty_input():
    assert (
        find_secrets(
            redact_secrets(create_corpus_df([]), VOCABULARY), VOCABULARY
        ).collect()
        == []
    )


def test_query_matches_reference_regexes(spark, sample_dir):
    rows_by_doc = {
        row["doc_id"]: row
        for row in records(queries.secret_spans(spark, str(sample_dir)))
    }
    for document in pq.read_table(sample_dir / "documents.parquet").to_pylist():
        spans, row = find_expected_spans(document["text"]), rows_by_doc.pop(
            document["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
    assert not rows_by_doc
