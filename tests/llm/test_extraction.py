"""Tests for main text extraction. All pages and reader comments here are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.llm import queries
from millrace.llm.crf import ChainCrf
from millrace.llm.extraction import extract_main_text, train_extractor
from millrace.llm.html_blocks import extract_leaf_blocks
from millrace.llm.page_labels import label_pages
from tests.helpers import create_df, collect_tuples
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
ARTICLE = [
    "Rivers in spring",
    generate_text(1, 70) + ".",
    "It rose.",
    generate_text(2, 50) + ".",
    generate_text(3, 90) + ".",
]
TITLE = f"<h1>{ARTICLE[0]}</h1>"
FIRST, REST = (
    "".join(f"<p>{text}</p>" for text in part) for part in (ARTICLE[1:3], ARTICLE[3:])
)
NAV_LINKS = "<ul><li><a href=/>Home</a><li><a href=/a>World news</a><li><a href=/b>Sport</a></ul>"
UNRELATED_TEXT = generate_text(4, 45) + "."
LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav>{NAV_LINKS}</nav></header><main><article>
        <header>{TITLE}</header>{FIRST}<aside><p>{UNRELATED_TEXT}</p></aside>{REST}</article>
        <section id=comments><article class=comment><p>{UNRELATED_TEXT}</p></article></section></main>
        <footer><p>{UNRELATED_TEXT}</p></footer>""",
    "classes": f"""<div class="cookie-banner">This site stores cookies on your device.</div>
        <div id=mainMenu>{NAV_LINKS}</div><div class="entry-content">{TITLE}{FIRST}
        <div class="ad-slot"><p>{generate_text(5, 15)}.</p></div>{REST}</div>
        <div class="comment-list"><div class=text><p>{UNRELATED_TEXT}</p></div></div>
        <div class="sidebar"><h3>About</h3><p>{UNRELATED_TEXT}</p></div><div class=foot>Imprint</div>""",
    "unnamed": f"""<div class=c1>{NAV_LINKS}</div><div class=c2>{TITLE}{FIRST}{REST}</div>
        <div class=c3><h3>2 comments</h3><div><p>{UNRELATED_TEXT}</p></div><div><p>{UNRELATED_TEXT}</p></div></div>
        <div class=c4>&copy; 2020 Daily</div>""",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{TITLE}{FIRST}{REST}</table><div>&copy; Daily</div>",
    "form": f"""<article>{TITLE}{FIRST}<form><p>Get our letter every week.</p><input>
        <button>Go</button></form><script>let p = "<p>no</p>"</script>{REST}</article>""",
    "wrapped": f"""<form><div class=menu>{NAV_LINKS}</div><article class="post tag-cookies">
        <header>{TITLE}<div class=entry-meta>By the desk</div></header>{FIRST}{REST}</article>
        <ol class=commentlist>{f"<li><p>{UNRELATED_TEXT}</p>" * 3}</ol></form>""",
    "bare": TITLE + FIRST + REST,
}


@pytest.fixture(scope="module")
def model(spark):
    pages_df = create_df(
        PAGE_SCHEMA,
        [
            (page_id, None, f"<p>{generate_text(page_id, 300)}")
            for page_id in range(10, 40)
        ],
    )
    return train_extractor(label_pages(pages_df))


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<p> a &amp;\n b&#33; <b>c</b>d<br>e <p>&lt;f&gt;", ["a & b! cd e", "<f>"]),
        ("<div>a<p>b</p>c</div>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            "<title>t</title><style>p{}</style><!-- c --><p>a<script>'</p>'</script>b",
            ["ab"],
        ),
        ("<p hidden>a</p><div style='display: none'><p>b</div><p>c</i></div>", ["c"]),
        ("<![odd]><p>a&#" + "9" * 5000 + ";", ["a\ufffd"]),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
        ("<p>a < b" + "<a " * 60_000, ["a < b"]),
    ],
    ids=["inline", "nested", "unseen", "hidden", "broken", "deep", "cut off"],
)
def test_extracts_leaf_blocks(markup, texts):
    assert [block.text for block in extract_leaf_blocks(markup)] == texts


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    crf = ChainCrf(
        pa.array(list("abcd")), rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    )
    feature_ids = rng.integers(0, 4, 17)
    offsets = np.array([0, 6, 6, 7, 12, 17])
    states = crf.decode(
        pa.array([["abcd"[feature_id], "unknown"] for feature_id in feature_ids]),
        offsets,
    )
    for start, end in pairwise(offsets):
        scores = {
            path: sum(crf.weights[pair] for pair in zip(feature_ids[start:end], path))
            + sum(crf.transitions[transition] for transition in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(states[start:end]) == max(scores, key=scores.get)


def test_crf_learns_transitions_when_features_are_uninformative():
    features = pa.array([["first"], *[["other"]] * 5] * 20)
    offsets = np.arange(0, 121, 6)
    labels = np.arange(120) % 3
    assert (
        ChainCrf.fit(features, offsets, labels, 3).decode(features, offsets) == labels
    ).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(model, layout):
    extracted_df = extract_main_text(
        create_df(PAGE_SCHEMA, [(1, "u", LAYOUTS[layout])]), model
    )
    assert extracted_df.first()["text"].split("\n\n") == ARTICLE


def test_handles_edge_case_pages(model):
    long_page = f"<article>{TITLE}{REST * 1500}</article>"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", f"<nav>{NAV_LINKS}</nav>"),
        (3, "u", long_page),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(create_df(PAGE_SCHEMA, [*rows, rows[1]])), model
    )
    text = "\n\n".join([ARTICLE[0], *ARTICLE[3:] * 1500])
    assert collect_tuples(extracted_df, "n_chars", "text") == [
        *[(0, "")] * 4,
        (len(text), text),
    ]
    assert extract_main_text(create_df(PAGE_SCHEMA, []), model).collect() == []


def test_trains_on_custom_labels_and_empty_input():
    schema = "html string, main_text string"
    labeled_rows = [
        (f"<p>{generate_text(n, 50)}</p><pre>code {n}</pre>", f"code {n}")
        for n in range(30)
    ]
    page_df = create_df(
        PAGE_SCHEMA, [(1, "u", f"<p>{UNRELATED_TEXT}</p><pre>more code</pre>")]
    )
    for rows, text in [([*labeled_rows, (None, None)], "more code"), ([], "")]:
        assert (
            extract_main_text(
                page_df, train_extractor(create_df(schema, rows))
            ).first()["text"]
            == text
        )
    assert label_pages(create_df(PAGE_SCHEMA, []), layouts=5).count() == 5


def test_query_extracts_sample_articles(spark, sample_dir):
    expected = []
    for page in pq.read_table(sample_dir / "pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        parts = re.split("</?(?:p|h1)>", re.sub("</?br?>", "", article))
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_tuples(queries.page_main_texts(spark, str(sample_dir))) == sorted(
        expected
    )
