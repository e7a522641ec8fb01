"""Generate labelled training pages for the content extractor from an unlabelled crawl.

Pages that wrap their article in ``<article>`` or ``<main>`` are weakly labelled from that markup. A
model trained only on those pages would overfit to the tags, so words from the sampled pages are
also used to generate synthetic pages. These have random layouts, with and without semantic tags and
class names, and their main text is known by construction.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from html import escape
from random import Random

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import apply_to_texts
from millrace.llm.frames import bounded_sample
from millrace.llm.html_blocks import (
    CONTENT_REGION,
    REGION_NAMES,
    Block,
    extract_leaf_blocks,
)
from millrace.workspace import materialize

BLOCK_SEPARATOR = "\n\n"

# Semantic HTML tags for each page region.
_REGION_TAGS = {
    CONTENT_REGION: ("article", "article", "article", "main"),
    "comments": ("section",),
    "footer": ("footer",),
    "form": ("form",),
    "header": ("header",),
    "menu": ("nav",),
    "related": ("aside",),
    "sidebar": ("aside",),
}
# Sampling weights for paragraph markup and article elements.
_PARAGRAPH_TEMPLATE_WEIGHTS = {
    "<p>{}</p>": 6,
    "<div>{}</div>": 1,
    "<div><p>{}</p></div>": 1,
}
_ARTICLE_TAG_WEIGHTS = {
    "p": 30,
    "h2": 3,
    "h3": 2,
    "ul": 2,
    "ol": 1,
    "table": 1,
    "blockquote": 1,
}
_NON_CONTENT_REGIONS = {
    f"region:{region}" for region in REGION_NAMES if region != CONTENT_REGION
}
_FILLER_WORDS = "lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor.".split()


def label_pages(
    pages: DataFrame,
    max_pages: int = 300,
    layouts: int = 900,
    max_page_chars: int = 50_000,
) -> DataFrame:
    """Build ``(html, main_text)`` training examples from a sample of ``pages``.

    Samples up to ``max_pages`` pages of at most ``max_page_chars`` characters. Returns those that
    can be labelled from their markup, plus approximately ``layouts`` synthetic pages.
    """
    small_pages = pages.select("html").filter(F.length("html") <= max_page_chars)
    # Add a blank page so synthetic pages are generated even if no crawled page is small enough.
    blank_page = pages.sparkSession.range(1, numPartitions=1).select(
        F.lit("").alias("html")
    )
    sample = materialize(
        bounded_sample(small_pages, "html", max_pages).union(blank_page)
    )
    layouts_per_page = math.ceil(layouts / sample.count())

    def label_batch(htmls: pa.Array) -> list:
        return [
            _build_training_examples(html, layouts_per_page)
            for html in htmls.to_pylist()
        ]

    examples = apply_to_texts(
        label_batch, "array<struct<html:string,main_text:string>>", "html"
    )
    return sample.select(examples.alias("examples")).select(F.inline("examples"))


def _build_training_examples(html: str, layouts: int) -> list[tuple[str, str]]:
    blocks = extract_leaf_blocks(html)
    main_text = BLOCK_SEPARATOR.join(
        block.text for block in blocks if _is_marked_as_article(block)
    )
    words = " ".join(block.text for block in blocks).split() + _FILLER_WORDS
    rng = Random(xxhash.xxh3_64_intdigest(html.encode()))
    synthetic_pages = [_SyntheticPageBuilder(rng, words).page() for _ in range(layouts)]
    return [(html, main_text), *synthetic_pages] if main_text else synthetic_pages


def _is_marked_as_article(block: Block) -> bool:
    features = set(block.features)
    if "tag:h1" in features:
        features.discard("region:header")
    in_article = (
        features & {"in:article", "in:main"} and "outside article:False" in features
    )
    return bool(in_article) and not features & _NON_CONTENT_REGIONS


class _SyntheticPageBuilder:
    """Generate one synthetic page, recording its article blocks as the ground-truth main text."""

    def __init__(self, rng: Random, words: list[str]) -> None:
        self._random = rng
        self._words = [word[:30] for word in words]
        self._uses_tags = rng.random() < 0.45
        self._uses_names = rng.random() < 0.65
        self._paragraph = rng.choices(
            list(_PARAGRAPH_TEMPLATE_WEIGHTS),
            list(_PARAGRAPH_TEMPLATE_WEIGHTS.values()),
        )[0]
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        """Generate the page and return ``(html, main_text)``."""
        before = self._some(
            self._notice, self._header, self._menu, self._advert, self._sidebar
        )
        content = self._article() + self._some(self._advert, self._form, self._comments)
        after = self._some(self._sidebar, self._menu) + self._some(
            self._footer, self._notice
        )
        if self._chance(0.3):
            content += self._some(self._sidebar)
            content = (
                f"<main>{content}</main>"
                if self._uses_tags
                else self._region(CONTENT_REGION, content)
            )
        body = before + content + after
        if not self._uses_tags and self._chance(0.15):
            closing_template = self._random.choice(["</table>{}", "<tr><td>{}</table>"])
            body = (
                f"<table><tr><td>{before}<td>{content}{closing_template.format(after)}"
            )
        if self._chance(0.3):
            use_misleading_class = self._uses_names and self._chance(0.25)
            body = f'<div class="{"with-sidebar" if use_misleading_class else "page"}">{body}</div>'
        return f"<html><body>{body}</body></html>", BLOCK_SEPARATOR.join(self._main)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _one(self, *renderers: Callable[[], str]) -> str:
        return self._random.choice(renderers)()

    def _some(self, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._chance(0.55))

    def _several(
        self, render: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _text(
        self, min_words: int, max_words: int, suffix: str = "", is_main: bool = False
    ) -> str:
        start = self._random.randrange(len(self._words))
        n_words = round(self._random.triangular(min_words, max_words, min_words))
        words = [self._words[(start + i) % len(self._words)] for i in range(n_words)]
        text = (" ".join(words).rstrip(".,!? ") or words[0]) + suffix
        if is_main:
            self._main.append(text)
        return escape(text)

    def _region(self, region: str, inner_html: str, may_be_bare: bool = False) -> str:
        if (
            may_be_bare
            and not (self._uses_tags or self._uses_names)
            and self._chance(0.4)
        ):
            return f"<hr>{inner_html}<hr>"
        tag = (
            self._random.choice(_REGION_TAGS.get(region, ["div"]))
            if self._uses_tags
            else "div"
        )
        use_semantic_class = self._uses_names and self._chance(
            0.9 if tag == "div" else 0.5
        )
        class_name = (
            self._random.choice(REGION_NAMES[region]) if use_semantic_class else "box"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a>'

    def _links(self, max_words: int = 3) -> str:
        if self._chance(0.35):
            inline_links = self._several(lambda: self._link(max_words) + " | ", 2, 7)
            return (
                self._paragraph.format(inline_links)
                if self._chance(0.4)
                else inline_links
            )
        return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 2, 7)}</ul>"

    def _aside_text(self, max_words: int, boilerplate_prefix: str = "") -> str:
        text = boilerplate_prefix * self._chance(0.4) + self._text(3, max_words, ".")
        text += f" {self._link()}" * self._chance(0.3)
        return self._paragraph.format(text) if self._chance(0.6) else text

    def _menu(self) -> str:
        return self._region("menu", self._links(), may_be_bare=True)

    def _header(self) -> str:
        tag = self._random.choice(["h1", "h2", "div", "p"])
        site_name = self._link() if self._chance(0.5) else self._text(1, 5)
        subheader = self._some(lambda: self._aside_text(12), self._menu)
        return self._region("header", f"<{tag}>{site_name}</{tag}>{subheader}")

    def _notice(self) -> str:
        return self._region("notice", self._aside_text(40, "We use cookies. "))

    def _advert(self) -> str:
        return self._region("advert", self._aside_text(25, "Advertisement: "))

    def _form(self) -> str:
        call_to_action = self._aside_text(20, "Subscribe. ")
        form_html = f"<form>{call_to_action}<label>{self._text(1, 3)}</label></form>"
        return self._region("form", form_html) if self._chance(0.5) else form_html

    def _sidebar(self) -> str:
        inner_html = self._some(
            lambda: f"<h3>{self._text(1, 4)}</h3>", lambda: self._aside_text(70)
        )
        inner_html += self._links(10) * (not inner_html or self._chance(0.7))
        return self._region(self._random.choice(["sidebar", "related"]), inner_html)

    def _footer(self) -> str:
        inner_html = self._some(self._links) + self._aside_text(30, "&copy; ")
        return self._region("footer", inner_html, may_be_bare="&copy;" in inner_html)

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", *(["article", "span"] if self._uses_names else [])]
        )
        has_author = self._chance(0.6)
        has_link = self._chance(0.4)

        def render_comment() -> str:
            author = f"<div>{self._text(1, 4)}</div>" * has_author
            link = "<a>Reply</a>" * has_link
            return f"<{tag}>{author}<p>{self._text(3, 90, '.')}</p>{link}</{tag}>"

        max_comments = 20 if self._uses_names and self._chance(0.2) else 5
        heading = self._random.choice(
            ["", "<h2>Comments</h2>", f"<h3>{self._text(1, 3)}</h3>"]
        )
        return self._region(
            "comments", heading + self._several(render_comment, 1, max_comments)
        )

    def _article(self) -> str:
        if self._chance(0.04):
            return ""
        body = self._main_block("h1", 12) if self._chance(0.8) else ""
        is_semantic = self._uses_names or self._uses_tags
        if self._uses_names and self._chance(0.3):
            body += self._region("byline", self._text(2, 8))
        if is_semantic and self._chance(0.3):
            body = self._region("header", body)
        div_template = (
            '<div class="content">{}</div>' if self._uses_names else "<div>{}</div>"
        )
        wrapper = self._random.choice(
            ["{}", "{}", "{}", div_template, "<section>{}</section>"]
        )
        for _ in range(self._random.choice([1, 1, 2, 3])):
            body += wrapper.format(self._several(self._main_part, 1, 6))
            if self._uses_names and self._chance(0.2):
                body += self._advert()
            if self._chance(0.15):
                body += self._one(
                    self._form, *[self._sidebar, self._footer] * is_semantic
                )
        if self._uses_names and self._chance(0.15):
            body += self._one(self._comments, self._notice, self._menu)
        return (
            body
            if not is_semantic and self._chance(0.3)
            else self._region(CONTENT_REGION, body)
        )

    def _main_block(self, tag: str, max_words: int, suffix: str = "") -> str:
        words = self._text(1, max_words, suffix, is_main=True).split(" ")
        if len(words) > 5 and self._chance(0.2):
            words[2:4] = [f'<a href="/">{words[2]} {words[3]}</a>']
        return (self._paragraph if tag == "p" else f"<{tag}>{{}}</{tag}>").format(
            " ".join(words)
        )

    def _main_part(self) -> str:
        tag = self._random.choices(
            list(_ARTICLE_TAG_WEIGHTS), list(_ARTICLE_TAG_WEIGHTS.values())
        )[0]
        if tag in ("ul", "ol"):
            return f"<{tag}>{self._several(lambda: self._main_block('li', 20), 2, 5)}</{tag}>"
        if tag == "table":
            cells = self._several(lambda: self._main_block("td", 8), 2, 6)
            return f"<table><tr>{cells}</tr></table>"
        if tag in ("h2", "h3"):
            return self._main_block(tag, 8) + self._main_block("p", 140, ".")
        return self._main_block(
            tag, 8 if self._chance(0.15) else 140, "." * self._chance(0.9)
        )
