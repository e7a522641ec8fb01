from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import near_duplicates, queries, sql
from millrace.llm.components import connected_components
from millrace.llm.frames import sift
from millrace.llm.near_duplicates import (
    MinMaxHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.helpers import assert_same_rows, get_query_plan, run_sql, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)


def shingles(text, width):
    words = split_on_whitespace(text.encode().lower().decode())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def cluster_by_brute_force(texts, width):
    sets, labels = [shingles(text, width) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force_when_candidates_span_many_blocks():
    rng, base_text = Random(2), generate_text(1, 100)
    texts = [apply_random_edits(base_text, rng, rng.randint(0, 8)) for _ in range(150)]
    edit_chain = [generate_text(2, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 4))
    texts += edit_chain + [
        generate_text(3, 60) + " " + generate_text(seed, 12) for seed in range(10, 50)
    ]
    texts += [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        "One",
        "oNE",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    config = MinMaxHashConfig(shingle_words=2, block_size=8)
    groups_df = group_near_duplicates(create_corpus_df(enumerate(texts)), config).drop(
        "text_hash"
    )
    assert collect_tuples(groups_df) == cluster_by_brute_force(texts, 2)


@pytest.fixture
def dealt(monkeypatch):
    """Record how many texts each run assigns to tiles for blockwise comparison."""
    counts = []
    open_tiles = near_duplicates._open_tiles

    def spy_open_tiles(*args):
        tiles_df = open_tiles(*args)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_open_tiles", spy_open_tiles)
    return counts


def test_large_bucket_below_threshold_skips_pairwise_comparison(dealt):
    pages = [
        f"{generate_text(1, 80)} page{seed} {generate_text(seed, 12 + seed % 20)}"
        for seed in range(10, 170)
    ]
    versions = [f"{generate_text(2, 100)} {generate_text(seed, 28)}" for seed in (3, 4)]
    texts = pages + [f"{versions[i % 2]} copy{i}" for i in range(160)]
    config = MinMaxHashConfig(band_rows=2, block_size=8)
    groups_df = group_near_duplicates(create_corpus_df(enumerate(texts)), config).drop(
        "text_hash"
    )
    assert collect_tuples(groups_df) == cluster_by_brute_force(texts, 5)
    assert sum(dealt) < len(texts)


def test_finds_pairs_at_similarity_threshold_in_large_bucket():
    def make_page(template, page_id, num_unique_words):
        return " ".join(
            [template, *(f"own{page_id}x{i}" for i in range(num_unique_words))]
        )

    # Each template has 80 shingles, so two pages match if they add at most 20 words in total.
    template_a = generate_text(1, 84)
    template_b = generate_text(2, 84)
    texts = [
        make_page(template_a, i, num_added)
        for i, num_added in enumerate([10, 10, *[11, 30] * 50])
    ]
    texts += [
        make_page(template_b, -i, num_added)
        for i, num_added in enumerate([0, 20, *[21] * 100], 1)
    ]
    Random(4).shuffle(texts)
    config = MinMaxHashConfig(bands=20, band_rows=1, block_size=2)
    actual = collect_tuples(
        group_near_duplicates(create_corpus_df(enumerate(texts)), config).drop(
            "text_hash"
        )
    )
    assert actual == cluster_by_brute_force(texts, 5)
    assert sum(not kept for *_, kept in actual) == 2


def test_shuffles_text_only_for_required_comparisons(setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plans, candidate_counts = [], []

    def spy_connected_components(edges_df):
        plans.append(get_query_plan(edges_df))
        return connected_components(edges_df)

    def spy_sift(*args):
        candidates_df, remaining_df = sift(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df, remaining_df

    monkeypatch.setattr(
        near_duplicates, "connected_components", spy_connected_components
    )
    monkeypatch.setattr(near_duplicates, "sift", spy_sift)
    pairs = [
        f"{generate_text(seed, 100)} {suffix}"
        for seed in range(100, 150)
        for suffix in ("one", "two")
    ]
    pages = [
        f"{generate_text(1, 80)} {generate_text(seed, 20)}" for seed in range(10, 30)
    ]
    config = MinMaxHashConfig(band_rows=2, block_size=8)
    groups_df = group_near_duplicates(
        create_corpus_df(enumerate(pairs + pages)), config
    ).drop("text_hash")
    assert collect_tuples(groups_df) == cluster_by_brute_force(pairs + pages, 5)
    assert plans[0].count(") Exchange") == 1
    assert 0 < candidate_counts[-1] <= len(pages)


def test_handles_edge_case_rows_when_near_duplicates_span_blocks():
    texts = [f"{generate_text(1, 100)} copy{i}" for i in range(12)]
    edge_cases = [
        (3, texts[3]),
        (4, generate_text(2, 100)),
        (5, None),
        (12, ""),
        (None, texts[0]),
    ]
    groups_df = group_near_duplicates(
        create_corpus_df([*enumerate(texts), *edge_cases]),
        MinMaxHashConfig(block_size=2),
    )
    grouped = [(doc_id, 0) for doc_id in [*range(12), 3]]
    expected = [(None, None), *sorted([*grouped, (4, 4), (5, 5), (12, 12)])]
    assert collect_tuples(groups_df, "doc_id", "component_id") == expected


def test_min_max_hash_gives_unbiased_jaccard_estimate():
    config = MinMaxHashConfig(shingle_words=2)
    rng = Random(3)
    errors = []
    for seed in range(200):
        pair = [
            generate_text(seed, 60),
            apply_random_edits(generate_text(seed, 60), rng, 6),
        ]
        sig_a, sig_b = config.signatures(*config.shingle_sets(pa.array(pair)))
        a, b = (shingles(text, 2) for text in pair)
        errors.append(
            (sig_a == sig_b).reshape(2, -1).mean(axis=1) - len(a & b) / len(a | b)
        )
    assert np.abs(np.mean(errors, axis=0)).max() < 0.01
    assert np.mean(errors, axis=1).std() < 0.036


def test_handles_edge_case_rows():
    groups_df = group_near_duplicates(
        with_conflicting_columns(
            create_corpus_df([*EDGE_CASE_ROWS, (10, generate_text(60, 80))])
        )
    )
    expected_ids = [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (5, 5),
        (6, 6),
        (6, 6),
        (7, 7),
        (8, 8),
        (9, 9),
    ]
    rows = collect_tuples(groups_df, "doc_id", "component_id", "kept", "n_shingles")
    assert [row[:2] for row in rows if row[0] and row[2]] == expected_ids
    assert [row[:2] for row in rows if not row[2]] == [(10, 6)]
    assert [row[1:3] for row in rows if row[0] is None] == [(None, True)] * 2
    assert [row[3] for row in rows if row[0] in (1, 2, 3, 4, 7)] == [
        0,
        0,
        0,
        1,
        149_996,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns():
    text = generate_text(1, 200)
    corpus_df = with_conflicting_columns(
        create_corpus_df([(3, text), (2, text + " more"), (2, text + " more")])
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text_hash") == [(2, "text_hash")]


def test_handles_empty_input():
    assert drop_near_duplicates(create_corpus_df([])).count() == 0


def test_config_rejects_odd_band_count():
    with pytest.raises(ValueError, match="even"):
        MinMaxHashConfig(bands=5)


def test_query_matches_reference_sql(spark, sample_dir):
    groups_df = queries.near_duplicate_groups(spark, str(sample_dir))
    assert_same_rows(groups_df, run_sql(sample_dir, sql.WORD_PAIR_COMPONENTS))
