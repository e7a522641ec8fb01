import math
import re
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.filesystem import FileSystem
from millrace.llm import queries
from millrace.llm.decontamination import LeakRule, drop_leaks, find_leaks, split_answers
from millrace.llm.wand import SCORE_SCALE, BlockMaxIndex, bm25_impacts
from tests.helpers import create_df, records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTIONS = {
    item_id: generate_text(1000 + item_id, 300 if item_id == 0 else 24)
    for item_id in range(30)
}
ANSWERS = {item_id: generate_text(2000 + item_id, 8) for item_id in range(30)}


def benchmark():
    rows = [(item_id, QUESTIONS[item_id], ANSWERS[item_id]) for item_id in QUESTIONS]
    return create_df(
        ITEM_SCHEMA,
        [*rows, rows[1], (40, None, None), (41, "word", ""), (42, "?!", None)],
    )


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [1, 150, 400])
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(threshold)
    term_mask = rng.random((60, 200)) < 0.8 / np.arange(1, 61)[:, None] + 0.02
    impacts = term_mask * rng.integers(1, 100, term_mask.shape)
    query_mask = rng.random((80, 60)) < 0.5
    index = BlockMaxIndex(*np.nonzero(term_mask), impacts[term_mask], block_size)
    scores = query_mask @ impacts
    expected = [
        [*pair, scores[tuple(pair)]]
        for pair in np.argwhere(scores >= threshold).tolist()
    ]
    assert (
        expected
        and sorted(index.above(*np.nonzero(query_mask), threshold).tolist()) == expected
    )


def test_impacts_are_normalized_bm25_scores():
    impacts = bm25_impacts(
        np.array([0, 0]), np.array([1, 3]), np.array([1, 9]), 10, 8.0
    )
    rare_score = math.log(1 + 9.5 / 1.5) * 2.2 / 1.75
    common_score = math.log(1 + 1.5 / 9.5) * 6.6 / 3.75
    assert impacts[0] / SCORE_SCALE == pytest.approx(
        rare_score / (rare_score + common_score)
    )


@pytest.mark.parametrize("index_terms", [1_000_000, 500])
def test_detects_injected_items_at_any_offset(index_terms):
    item_texts = {
        item_id: f"{QUESTIONS[item_id]} {ANSWERS[item_id]}" for item_id in QUESTIONS
    }
    rows = [
        (100 + n, f"{generate_text(n, n)} {item_texts[1]} {generate_text(n + 1, 99)}")
        for n in range(0, 140, 7)
    ]
    reworded = " ".join(
        "other" if i == 12 else w for i, w in enumerate(item_texts[4].split())
    )
    rows += [
        (10, f"{generate_text(10, 5000)} {item_texts[0]}"),
        (12, item_texts[2].upper().replace(" ", ",\n")),
        (13, f"é😀 {QUESTIONS[3]} {generate_text(13, 50)}"),
        (14, reworded),
        (15, " ".join(sorted(item_texts[5].split()))),
    ]
    docs_df = with_conflicting_columns(create_corpus_df([*rows, *EDGE_CASE_ROWS]))
    leaks = records(find_leaks(docs_df, benchmark(), index_terms=index_terms))
    expected = [
        (10, 0),
        (12, 2),
        (13, 3),
        (14, 4),
        *((doc_id, 1) for doc_id in range(100, 240, 7)),
    ]
    assert sorted((leak["doc_id"], leak["item_id"]) for leak in leaks) == expected
    metrics_by_doc = {leak.pop("doc_id"): list(leak.values())[3:] for leak in leaks}
    assert metrics_by_doc[13] == [1.0, 0.0, 3, 3 + len(QUESTIONS[3].rstrip("."))]
    assert metrics_by_doc[14][:2] == [23 / 24, 1.0]


def test_detects_leak_of_only_the_shorter_question_or_answer():
    short_text = generate_text(1, 9)
    long_text = generate_text(2, 50)
    items_df = create_df(
        ITEM_SCHEMA, [(1, short_text, long_text), (2, long_text, short_text)]
    )
    docs_df = create_corpus_df(
        [
            (1, f"{generate_text(3, 150)} {short_text} {generate_text(4, 150)}"),
            (2, generate_text(5, 300)),
        ]
    )
    leaks = collect_tuples(
        find_leaks(docs_df, items_df), "item_id", "question_overlap", "answer_overlap"
    )
    assert leaks == [(1, 1.0, 0.0), (2, 0.0, 1.0)]
    assert collect_tuples(drop_leaks(docs_df, items_df), "doc_id") == [(2,)]


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(min_overlap=0.3, min_terms=5, ngram=3)]
)
def test_find_leaks_matches_brute_force(rule):
    rng, ngram_size = Random(1), rule.ngram

    def generate_words(count):
        return [f"w{int(rng.paretovariate(0.5))}" for _ in range(count)]

    def get_ngrams(terms):
        return [
            tuple(terms[i : i + ngram_size]) for i in range(len(terms) - ngram_size + 1)
        ]

    sizes = (0, 1, 3, 8, 13, 50, 200)
    items = [
        (generate_words(question_len), generate_words(answer_len))
        for question_len in sizes
        for answer_len in sizes
    ]
    items.append((["w1", "w2"] * 10 + generate_words(8), generate_words(30)))
    texts = []
    for question, answer in items:
        for segment in (question, answer, question[-7:] + answer[:7]):
            prefix = segment[: math.ceil(rule.min_overlap * len(segment))]
            scattered = [
                w
                for i in range(0, len(prefix), 4)
                for w in prefix[i : i + 4] + generate_words(40)
            ]
            texts += [
                generate_words(90) + excerpt + generate_words(90)
                for excerpt in (segment, prefix, prefix[1:], scattered)
            ]
    expected = []
    for doc_id, text in enumerate(texts):
        doc_ngrams = set(get_ngrams(text))
        for item_id, (question, answer) in enumerate(items):
            covered = [False] * len(question + answer)
            for i, ngram in enumerate(get_ngrams(question + answer)):
                if ngram in doc_ngrams:
                    covered[i : i + ngram_size] = [True] * ngram_size
            coverage_masks = covered[: len(question)], covered[len(question) :]
            overlaps = [
                sum(mask) / len(mask) if mask else None for mask in coverage_masks
            ]
            if (
                sum(covered) >= rule.min_terms
                and max(filter(None, overlaps)) >= rule.min_overlap
            ):
                expected.append((doc_id, item_id, *overlaps))
    rows = [(item_id, *map(" ".join, qa_pair)) for item_id, qa_pair in enumerate(items)]
    leaks_df = find_leaks(
        create_corpus_df(enumerate(map(" ".join, texts))),
        create_df(ITEM_SCHEMA, rows),
        rule,
        2000,
    )
    columns = ["doc_id", "item_id", "question_overlap", "answer_overlap"]
    assert expected and collect_tuples(leaks_df, *columns) == expected


def test_index_shards_are_not_collected(monkeypatch):
    docs_df = create_corpus_df(QUESTIONS.items())
    monkeypatch.setattr(
        type(docs_df), "toArrow", lambda df: pytest.fail("rows were collected")
    )
    leaks_df = find_leaks(docs_df, benchmark(), index_terms=700)
    monkeypatch.undo()
    assert collect_tuples(leaks_df, "doc_id", "item_id") == [
        (item_id, item_id) for item_id in QUESTIONS
    ]


def test_supports_shared_directory_readable_only_by_spark(monkeypatch):
    monkeypatch.setattr(FileSystem, "uri", lambda fs, path: f"unknown://store/{path}")
    leaks_df = find_leaks(create_corpus_df([(1, QUESTIONS[2])]), benchmark())
    assert collect_tuples(leaks_df, "doc_id", "item_id") == [(1, 2)]


def test_drops_only_contaminated_rows():
    contaminated_rows = [
        (None, QUESTIONS[1]),
        (6, QUESTIONS[2]),
        (30, QUESTIONS[3]),
        (30, QUESTIONS[3]),
    ]
    clean_df = drop_leaks(
        with_conflicting_columns(
            create_corpus_df([*EDGE_CASE_ROWS, *contaminated_rows])
        ),
        benchmark(),
    )
    assert collect_tuples(clean_df) == collect_tuples(
        with_conflicting_columns(create_corpus_df(EDGE_CASE_ROWS))
    )


def test_handles_empty_inputs():
    assert find_leaks(create_corpus_df([]), benchmark()).collect() == []
    assert (
        drop_leaks(create_corpus_df([(1, "text")]), create_df(ITEM_SCHEMA, [])).count()
        == 1
    )


def test_split_answers_uses_last_sentence_as_answer():
    items_df = create_df(
        "item_id long, text string", [(1, "So. Why? Thus. \n"), (2, "One."), (3, None)]
    )
    expected = [(1, "So. Why? ", "Thus."), (2, "One.", None), (3, None, None)]
    assert collect_tuples(split_answers(items_df)) == expected


def test_query_finds_benchmark_items_quoted_in_documents(spark, sample_dir):
    def read_normalized_texts(table, id_column):
        rows = pq.read_table(sample_dir / f"{table}.parquet").to_pylist()
        return [
            (row[id_column], " ".join(re.findall(r"\w+", row["text"].lower())))
            for row in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    documents = read_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item_text in items
        if item_text in text
    ]
    leaks_df = queries.benchmark_leaks(spark, str(sample_dir))
    assert expected and collect_tuples(leaks_df, "doc_id", "item_id") == sorted(
        expected
    )
