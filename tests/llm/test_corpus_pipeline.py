import re
from pathlib import Path

import pytest

import corpus_pipeline
from millrace import llm, session
from millrace.workspace import materialize
from tests.helpers import create_df, collect_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(900, 40)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 60 + doc_id % 70)) for doc_id in range(100, 200)
]
# Deliberately corrupted documents and a fake credential for testing.
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 60 + doc_id % 70).replace(" ", " ### "))
    for doc_id in range(200, 240)
]
SECRET = "password=Zq81mmTr0pLx4"
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, CLEAN_DOCS[1][1] + " more"),
    (302, f"{generate_text(302, 50)} {BENCHMARK_ITEM}"),
    (303, f"{generate_text(303, 90)} {SECRET}"),
]


def write_tables(data_dir, docs_df):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[:70]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:30]
    ]
    create_df("doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df("item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_handles_its_injected_documents(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_corpus_df(
            [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS, *EDGE_CASE_ROWS]
        )
    )
    write_tables(tmp_path, docs_df)
    dropped_ids = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.filter("doc_id >= 100").join(
            result_df, "doc_id", "left_anti"
        )
        dropped_ids.append(values(dropped_df, "doc_id"))
        docs_df = result_df
    assert dropped_ids == [
        [doc_id for doc_id, _ in LOW_QUALITY_DOCS],
        [300, 301],
        [302],
        [],
    ]
    redacted = f"{generate_text(303, 90)} [REDACTED]"
    assert collect_tuples(docs_df.filter("doc_id = 303"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert values(chunks_df.filter("start = 0"), "doc_id") == values(docs_df, "doc_id")


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["none", "blank"])
def test_handles_empty_or_blank_corpus(spark, tmp_path, rows):
    write_tables(tmp_path, create_corpus_df(rows))
    # Six whitespace characters are six tokens, and every document gets an end-of-document token.
    chunks = collect_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length"
    )
    assert chunks == [(1, 1), (2, 1), (3, 7)][: len(rows)]


def test_readme_example_runs(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "build_session", lambda: spark)
    readme = Path(llm.__file__).with_name("README.md").read_text()
    (code,) = re.findall(r"(?s)```python\n(.*?)```", readme)
    exec(
        code.replace("/data/crawl", str(sample_dir)).replace(
            "/data/out", str(tmp_path)
        ),
        {},
    )
    assert spark.read.parquet(str(tmp_path / "sequences")).count() > 100
