import re
from collections import defaultdict
from random import Random

from millrace.llm import queries, sql
from millrace.llm.line_frequency import remove_frequent_lines
from millrace.llm.measures import with_base_rules
from tests.helpers import assert_same_rows, run_sql, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def terms(line):
    return tuple(re.findall(r"[^\W_]+", re.sub("[0-9]+", "0", line.lower())))


def test_cleaned_texts_match_brute_force():
    rng = Random(1)
    boilerplate = [
        "Home | News",
        "HOME - news!",
        "Page 1",
        "page 22",
        "---",
        "",
        "rare",
        "Ünï",
        "ünï",
    ]
    rows = []
    for doc_id in range(400):
        lines = rng.choices(
            boilerplate, [9, 9, 3, 3, 5, 5, 0.3, 1, 1], k=rng.randint(0, 5)
        )
        lines.insert(
            rng.randint(0, len(lines)), generate_text(doc_id, rng.randint(0, 9))
        )
        rows.append(
            (
                doc_id,
                "\n".join(lines),
                rng.choices(["big", "small", None], [30, 1, 6])[0],
            )
        )
    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(text)
        for line in filter(terms, text.split("\n")):
            texts_by_host_line[host, terms(line)].add(text)
    expected = []
    for doc_id, text, host in rows:
        threshold, lines = max(5, 0.05 * len(texts_by_host[host])), text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(texts_by_host_line[host, terms(line)]) <= threshold
        ]
        is_depleted = len(terms("\n".join(retained_lines))) < 0.3 * len(terms(text))
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines) - len(retained_lines),
                is_depleted,
            )
        )
    cleaned_df = remove_frequent_lines(create_corpus_df(rows), max_share=0.05)
    assert (
        collect_tuples(
            cleaned_df, "doc_id", "clean_text", "n_removed_lines", "depleted"
        )
        == expected
    )
    assert {row[3] for row in expected} == {True, False}


def test_frequency_threshold_is_capped_for_large_hosts():
    footers = ["Share this page"] * 101 + ["See also"] * 100 + [""] * 29_799
    rows = [
        (doc_id, f"{generate_text(doc_id, 6)}\n{footer}")
        for doc_id, footer in enumerate(footers)
    ]
    cleaned_df = remove_frequent_lines(create_corpus_df(rows)).filter(
        "n_removed_lines > 0"
    )
    assert collect_tuples(cleaned_df, "doc_id", "clean_text") == [
        (doc_id, generate_text(doc_id, 6)) for doc_id in range(101)
    ]


def test_preserves_edge_case_rows_and_exact_duplicates():
    docs_df = with_conflicting_columns(
        create_corpus_df(
            [*EDGE_CASE_ROWS, *((doc_id, "a copy") for doc_id in range(20, 200))]
        )
    )
    cleaned_df = remove_frequent_lines(with_base_rules(docs_df))
    unchanged_df = cleaned_df.filter(
        "clean_text <=> text AND NOT depleted AND _loss = '_loss'"
    )
    assert unchanged_df.count() == cleaned_df.count() == len(EDGE_CASE_ROWS) + 180


def test_base_rule_counts():
    texts = [None, "", "é#  <b>\n\n \né#  <b>\né# <b>\n \n", "a a a a a a b c d e"]
    texts += [
        "1 2 3 4 5 " * 2,
        "1 2 3 4 5 " * 2 + generate_text(1, 40),
        "1 2 3 4 5 6 7 8 9 😀",
    ]
    metrics_df = with_base_rules(create_corpus_df(enumerate(texts)))
    counts = [row[1:] for row in collect_tuples(metrics_df, "doc_id", *COUNT_COLUMNS)]
    assert counts[:5] == [
        (0, 0, 0, 0, 0, True),
        (0, 0, 0, 0, 0, True),
        (6, 15, 9, 1, 0, True),
        (10, 10, 0, 0, 6, True),
        (10, 10, 0, 0, 10, True),
    ]
    assert (counts[5][0], *counts[5][4:]) == (50, 10, False)
    assert counts[6] == (10, 10, 0, 0, 0, False)


def test_handles_empty_input():
    assert remove_frequent_lines(with_base_rules(create_corpus_df([]))).collect() == []


def test_query_counts_match_reference_sql(spark, sample_dir):
    result_df = queries.line_frequency_filter_results(spark, str(sample_dir))
    expected = run_sql(sample_dir, sql.BASE_RULE_COUNTS)
    assert_same_rows(result_df.select("doc_id", *COUNT_COLUMNS), expected)
    for row in result_df.collect():
        assert row["kept"] == (not row["base_failed"] and row["kept_share"] >= 0.3)
