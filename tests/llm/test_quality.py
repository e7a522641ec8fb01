import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from millrace.llm import queries
from millrace.llm.additive_model import AdditiveModel, BoostingConfig
from millrace.llm.quality import add_quality_score, train_quality_model
from tests.helpers import create_df, records, collect_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_quality_sample(doc_id):
    """Return a (text, label) pair, corrupting every third text in one of three ways."""
    text = generate_text(doc_id, 30 + doc_id % 90)
    corrupted_texts = [
        text.upper(),
        text.replace(" ", " ### "),
        "buy now " * (20 + doc_id % 30),
    ]
    return (text, 1) if doc_id % 3 else (corrupted_texts[doc_id // 3 % 3], 0)


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (3000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(pairs):
        model = AdditiveModel.fit(
            features[:2000], labels[:2000], BoostingConfig(pairs=pairs)
        )
        return model, np.mean(
            (model.probabilities(features[2000:]) > 0.5) == labels[2000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert model.terms[-1].features == (1, 3) and accuracy > 0.95
    assert fit_and_evaluate(pairs=0)[1] < 0.6


def test_noisy_labels_give_calibrated_probabilities():
    rng = np.random.default_rng(2)
    features = rng.uniform(-2, 2, (8000, 3))
    true_probs = 1 / (1 + np.exp(2 - 2 * features[:, 0] ** 2))
    model = AdditiveModel.fit(features, (rng.random(8000) < true_probs).astype(int))
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.04


def test_scores_held_out_documents_and_edge_case_rows():
    corpus_df = with_conflicting_columns(
        create_corpus_df(
            [*((i, make_quality_sample(i)[0]) for i in range(20, 420)), *EDGE_CASE_ROWS]
        )
    )
    labels = [(doc_id, make_quality_sample(doc_id)[1]) for doc_id in range(20, 300)]
    labels += [
        (None, 1),
        (21, None),
        (22, 7),
        (22, 1),
        (5, 0),
        (5, 1),
        (1, 0),
        (9999, 1),
    ]
    model = train_quality_model(
        corpus_df, create_df(LABEL_SCHEMA, labels), max_rows=200
    )
    scores = collect_tuples(add_quality_score(corpus_df, model), "doc_id", "score")
    assert len(scores) == 400 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (dict(scores)[doc_id] >= 0.5) == make_quality_sample(doc_id)[1]
        for doc_id in range(300, 420)
    )
    assert dict(scores)[1] == dict(scores)[2]


def test_handles_empty_labels_and_documents():
    model = train_quality_model(create_corpus_df([]), create_df(LABEL_SCHEMA, []))
    assert values(
        add_quality_score(create_corpus_df([(1, "text")]), model), "score"
    ) == [0.5]
    assert add_quality_score(create_corpus_df([]), model).collect() == []


def test_query_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = pq.read_table(sample_dir / "labels.parquet").to_pylist()
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    scores = {
        row["doc_id"]: row
        for row in records(queries.quality_scores(spark, str(sample_dir)))
    }
    assert [row for row in labels if scores[row["doc_id"]]["held_out"]] == held_out
    is_correct = [
        scores[row["doc_id"]]["predicted"] == row["quality"] for row in held_out
    ]
    assert np.mean(is_correct) > 0.95

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    rerun_scores = records(queries.quality_scores(spark, str(tmp_path)))
    assert {row["doc_id"]: row for row in rerun_scores} == scores
