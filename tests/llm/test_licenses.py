import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.license_templates import TEMPLATES, Template
from millrace.llm.licenses import align_in_band, find_licenses, winnow
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)

MIT = next(template.text for template in TEMPLATES if template.license == "MIT")
TERMS = st.lists(st.integers(0, 3), min_size=1, max_size=20)


def scan_texts(texts, **options):
    rows = collect_tuples(
        find_licenses(create_corpus_df(enumerate(texts)), **options),
        "doc_id",
        "licenses",
    )
    return [matches for _, matches in rows]


@settings(deadline=None, database=None)
@given(TERMS, TERMS, st.integers(-20, 5), st.integers(0, 40))
def test_banded_alignment_matches_naive_smith_waterman(
    template, text, band_start, band_width
):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        if band_start <= j - i <= band_start + band_width:
            match_score = 2 if template[i] == text[j] else -1
            scores[i + 1, j + 1] = max(
                0,
                scores[i, j] + match_score,
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
    assert (
        align_in_band(
            np.array(template), np.array(text), band_start, band_start + band_width
        ).score
        == scores.max()
    )


def test_winnowing_selects_rightmost_minimum_per_window():
    hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    )
    assert winnow(hashes, 4).tolist() == [3, 6, 8, 11, 15]


def test_each_template_matches_its_own_license():
    texts = [
        f"é😀 {generate_text(1, 30)}\n{template.text}\n{generate_text(2, 30)}"
        for template in TEMPLATES
    ]
    for template, text, matches in zip(TEMPLATES, texts, scan_texts(texts)):
        actual = [
            (m["license"], m["coverage"], text[m["start"] : m["end"]]) for m in matches
        ]
        assert actual == [(template.license, 1.0, template.text.rstrip("./"))]


def test_coverage_reflects_license_text_modifications():
    words = MIT.split()
    commented = "\n".join(f" * {line.lower()}" for line in MIT.splitlines())
    reworded = " ".join(
        "other" if i % 10 == 5 else word for i, word in enumerate(words)
    )
    with_insertion = " ".join([*words[:80], generate_text(3, 25), *words[80:]])
    results = scan_texts(
        [
            commented,
            reworded,
            with_insertion,
            " ".join(words[:90]),
            " ".join(words[:20]),
        ]
    )
    coverage = [
        [(m["license"], round(m["coverage"], 1)) for m in matches]
        for matches in results
    ]
    assert coverage == [
        [("MIT", 1.0)],
        [("MIT", 0.9)],
        [("MIT", 1.0)],
        [("MIT", 0.6)],
        [],
    ]


def test_notices_require_matching_license_name_and_may_repeat():
    unknown_notices = [
        "Released under the XYZ License.",
        "Licensed under the Apache License, Version 1.1",
    ]
    results = scan_texts([*unknown_notices, "All rights reserved. " * 3 + MIT])
    assert [len(matches) for matches in results] == [0, 0, 4]


def test_distinguishes_reworded_gnu_notices_by_name_and_version():
    notice = next(
        template.text for template in TEMPLATES if template.license == "GPL-2.0"
    )
    prefix = notice.partition("GNU")[0]
    warranty = notice.partition("later version.")[2]
    fsf_clause = "as published by the Free Software Foundation"
    grants = {
        f"General Public License {fsf_clause}; version 2 of the License": "GPL-2.0",
        f"General Public License version 3 {fsf_clause}": "GPL-3.0",
        f"Lesser General Public License version 2.1 {fsf_clause}": "LGPL-2.1",
        f"Affero General Public License, version 3, {fsf_clause}": "AGPL-3.0",
        f"General Public License {fsf_clause}": "LicenseRef-GNU",
        f"Library General Public License {fsf_clause}; version 2 of the License": "LicenseRef-GNU",
    }
    results = scan_texts([f"{prefix} GNU {grant}. {warranty}" for grant in grants])
    assert [[m["license"] for m in matches] for matches in results] == [
        [name] for name in grants.values()
    ]


def test_grants_without_disclaimer_report_partial_coverage():
    names = ["BSD-2-Clause", "BSD-3-Clause", "ISC"]
    texts = [
        next(template.text for template in TEMPLATES if template.license == name)
        for name in names
    ]
    results = scan_texts(
        [re.split("TH(?:IS|E) SOFTWARE IS", text)[0] for text in texts]
    )
    coverage = [
        [(m["license"], round(m["coverage"], 1)) for m in matches]
        for matches in results
    ]
    assert coverage == [
        [("BSD-2-Clause", 0.4)],
        [("BSD-3-Clause", 0.5)],
        [("ISC", 0.3)],
    ]


def test_detects_short_excerpt_of_long_template():
    words = generate_text(4, 3000).split()
    excerpts = [" ".join(words[start : start + 30]) for start in range(0, 2900, 100)]
    results = scan_texts(excerpts, templates=[Template("Long", " ".join(words))])
    assert [[m["coverage"] for m in matches] for matches in results] == [[0.01]] * len(
        excerpts
    )


def test_accepts_and_validates_custom_templates():
    custom_templates = [Template("House", "for use within the house only")]
    assert (
        scan_texts(["For use within the house ONLY!"], templates=custom_templates)[0][
            0
        ]["license"]
        == "House"
    )
    with pytest.raises(ValueError, match="3 terms"):
        find_licenses(create_corpus_df([]), [Template("Short", "too short")])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_handles_edge_case_rows_and_empty_input(rows):
    licenses_df = find_licenses(with_conflicting_columns(create_corpus_df(rows)))
    assert collect_tuples(licenses_df, "licenses") == [([],)] * len(rows)


def test_query_finds_sample_license_notices(spark, sample_dir):
    notices = {
        "licensed under the apache license, version 2.0": "Apache-2.0",
        "licensed under cc by-nc 4.0": "CC-BY-NC-4.0",
        "licensed under the gnu general public license, version 3": "GPL-3.0",
        "all rights reserved": "LicenseRef-All-Rights-Reserved",
        "released under the mit license": "MIT",
    }
    matches = set(
        collect_tuples(
            queries.license_matches(spark, str(sample_dir)), "doc_id", "license"
        )
    )
    for row in pq.read_table(sample_dir / "documents.parquet").to_pylist():
        text = row["text"].lower()
        assert {
            (row["doc_id"], notices[notice]) for notice in notices if notice in text
        } <= matches
        assert (
            (row["doc_id"], None) in matches or "licens" in text or "reserved" in text
        )
