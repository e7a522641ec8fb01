"""Extract leaf text blocks from HTML, with features for block classification."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Layout containers that group blocks, and block elements that only structure text.
_CONTAINER_TAGS = {
    "article",
    "aside",
    "body",
    "center",
    "dialog",
    "div",
    "fieldset",
    "footer",
    "form",
    "header",
    "html",
    "main",
    "menu",
    "nav",
    "section",
}
_TEXT_BLOCK_TAGS = {
    "address",
    "blockquote",
    "caption",
    "dd",
    "details",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "hr",
    "legend",
    "li",
    "ol",
    "p",
    "pre",
    "summary",
    "table",
    "td",
    "th",
    "tr",
    "ul",
}
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS
# Void elements, and elements whose content is not rendered as page text.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_HIDDEN_TAGS = {
    "button",
    "iframe",
    "noscript",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
}
# Open blocks that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

CONTENT_REGION = "content"
# Tag names and class, id and role keywords that identify each page region.
REGION_NAMES = {
    CONTENT_REGION: ("article", "content", "entry", "main", "post", "story"),
    "advert": ("ad", "ads", "advert", "banner", "promo", "sponsor"),
    "byline": ("author", "byline", "meta", "tags"),
    "comments": ("comment", "discussion", "feedback", "replies", "reply", "response"),
    "footer": (
        "bottom",
        "colophon",
        "contentinfo",
        "copyright",
        "foot",
        "footer",
        "legal",
    ),
    "form": ("form", "login", "newsletter", "search", "signup", "subscribe"),
    "header": ("brand", "head", "header", "logo", "masthead", "top", "topbar"),
    "menu": (
        "breadcrumb",
        "menu",
        "nav",
        "navbar",
        "navigation",
        "pager",
        "pagination",
    ),
    "notice": (
        "alert",
        "consent",
        "cookie",
        "dialog",
        "gdpr",
        "modal",
        "notice",
        "popup",
    ),
    "related": ("popular", "recommended", "related", "share", "social", "teaser"),
    "sidebar": ("aside", "complementary", "rail", "side", "sidebar", "widget"),
}
_REGION_BY_NAME = {
    name: region for region, names in REGION_NAMES.items() for name in names
}
# Short keywords must match exactly. Long ones also match as a prefix ("comments", "commentlist").
_REGION_NAME_PATTERN = re.compile(
    "|".join(
        name + "$" * (len(name) < 6)
        for name in sorted(_REGION_BY_NAME, key=len, reverse=True)
    )
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_BOILERPLATE_PATTERN = re.compile(
    r"(?i)©|\b(?:advertis|comments|cookies|reply|sponsored|subscribe)"
)
_BOILERPLATE_MAX_CHARS = 200
_ARTICLE_CHARS = 300
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{64,};?")


class Block(NamedTuple):
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed."""

    text: str
    features: list[str]


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible text blocks in document order. Parsing of malformed HTML is best-effort."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    leaves = parser.leaves
    total_prose_chars = max(sum(len(leaf.text) - leaf.link_chars for leaf in leaves), 1)
    max_prose_chars = max(
        (leaf.element.container.prose_chars for leaf in leaves), default=0
    )
    names_by_region = _inherited_regions(parser.regions, total_prose_chars)
    content_elements = (
        leaf.element
        for leaf in leaves
        if names_by_region[leaf.element.region] == (CONTENT_REGION,)
    )
    has_article = any("in:article" in element.ancestry for element in content_elements)
    has_content = any(CONTENT_REGION in names for names in names_by_region.values())
    blocks, previous_container = [], None
    for index, (text, link_chars, element) in enumerate(leaves):
        container, regions = element.container, names_by_region[element.region]
        region_feature = f"nearest:{regions[0] if regions else ''}"
        word_count_feature = f"words:{_log2_bucket(text.count(' ') + 1)}"
        link_density_feature = f"links:{_ratio_bucket(link_chars, len(text))}"
        features = [
            *element.ancestry,
            *(f"region:{region}" for region in regions),
            f"tag:{element.tag}",
            region_feature,
            f"tag:{element.tag} {region_feature} in content:{CONTENT_REGION in regions}",
            f"in other region:{bool(set(regions) - {CONTENT_REGION})} title:{element.tag == 'h1'}",
            f"outside content:{has_content and CONTENT_REGION not in regions}",
            f"outside article:{has_article and 'in:article' not in element.ancestry}",
            word_count_feature,
            link_density_feature,
            f"{word_count_feature} {link_density_feature}",
            f"sentence:{text[-1] in '.!?'}",
            f"stock:{len(text) < _BOILERPLATE_MAX_CHARS and bool(_BOILERPLATE_PATTERN.search(text))}",
            f"edge:{index == 0} {index == len(leaves) - 1}",
            f"box share:{_ratio_bucket(container.prose_chars, total_prose_chars)}",
            f"box links:{_ratio_bucket(container.link_chars, container.link_chars + container.prose_chars)}",
            f"box blocks:{_log2_bucket(container.blocks)}",
            f"box largest:{container.prose_chars == max_prose_chars} titled:{container.has_title}",
            f"box continued:{container is previous_container}",
        ]
        blocks.append(Block(text, features))
        previous_container = container
    return blocks


@dataclass(eq=False)
class _Container:
    """Aggregate statistics for a container's blocks, excluding those in nested containers."""

    blocks: int = 0
    prose_chars: int = 0
    link_chars: int = 0
    has_title: bool = False


@dataclass(eq=False)
class _Region:
    """An element labelled with region ``names``, with totals over all its descendant blocks."""

    names: Sequence[str]
    outer: _Region | None
    prose_chars: int = 0
    has_title: bool = False


class _Element(NamedTuple):
    tag: str
    ancestry: tuple[str, ...]
    region: _Region
    container: _Container
    inner_container: _Container
    is_seen: bool


class _Leaf(NamedTuple):
    text: str
    link_chars: int
    element: _Element


class _BlockParser(HTMLParser):
    """Parser that tracks open elements on a stack, so deep nesting and unmatched tags stay cheap."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.leaves: list[_Leaf] = []
        self.regions = [_Region((), None)]
        self._elements = [
            _Element("body", (), self.regions[0], body := _Container(), body, True)
        ]
        self._open_blocks = self._elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS and self._elements[-1].is_seen:
            self._end_leaf()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag in _VOID_TAGS:
            return
        self._elements.append(self._child(tag, dict(attrs)))
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(self._elements[-1])

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._elements.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                if element.is_seen:
                    self._end_leaf()
                self._open_blocks.pop()
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._elements[-1].is_seen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some Python versions raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Drop an unterminated tag, as browsers do, to avoid quadratic time on some Python versions."""
        if _MARKUP_START_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_leaf()

    def _child(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        """Create an element that inherits its parent's state. ``html`` and ``body`` add no region."""
        _, ancestry, region, container, inner_container, is_visible = self._elements[-1]
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if tag in _BLOCK_TAGS and tag not in ("html", "body"):
            ancestry = ancestry if f"in:{tag}" in ancestry else (*ancestry, f"in:{tag}")
            container = _Container() if tag in _CONTAINER_TAGS else inner_container
            # Text directly in a cell belongs to the table, but nested blocks form a layout column.
            inner_container = _Container() if tag == "td" else container
            if names := _region_names(tag, attributes):
                self.regions.append(region := _Region(names, region))
        is_visible = is_visible and tag not in _HIDDEN_TAGS and not is_hidden
        return _Element(tag, ancestry, region, container, inner_container, is_visible)

    def _end_leaf(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open_blocks[-1]
            link_chars = min(self._link_chars, len(text))
            self.leaves.append(_Leaf(text, link_chars, element))
            element.container.blocks += 1
            element.container.link_chars += link_chars
            for totals in (element.container, element.region):
                totals.prose_chars += len(text) - link_chars
                totals.has_title |= element.tag == "h1"
        self._pieces, self._link_chars = [], 0


def _region_names(tag: str, attributes: dict[str, str | None]) -> list[str]:
    identifiers = " ".join(
        [tag, *(attributes.get(name) or "" for name in ("class", "id", "role"))]
    )
    matches = (
        _REGION_NAME_PATTERN.match(token.lower())
        for token in _NAME_TOKEN_PATTERN.findall(identifiers)
    )
    return sorted({_REGION_BY_NAME[match[0]] for match in matches if match})


def _inherited_regions(
    regions: Sequence[_Region], total_prose_chars: int
) -> dict[_Region, tuple[str, ...]]:
    """Map each region to its own names and those of its ancestors, innermost first.

    An element containing the title and most of the prose is treated as the article wrapper, even
    if it is a form or has a class like "with-sidebar", so only its content label is kept. For all
    other elements, non-content labels take precedence, as in "comment-content".
    """
    root, *descendants = regions
    for region in reversed(descendants):
        region.outer.prose_chars += region.prose_chars
        region.outer.has_title |= region.has_title
    names_by_region = {root: ()}
    for region in descendants:
        if region.has_title and region.prose_chars > max(
            total_prose_chars / 2, _ARTICLE_CHARS
        ):
            own_names = [name for name in region.names if name == CONTENT_REGION]
        else:
            own_names = [
                name for name in region.names if name != CONTENT_REGION
            ] or region.names
        names_by_region[region] = tuple(
            dict.fromkeys([*own_names, *names_by_region[region.outer]])
        )
    return names_by_region


def _log2_bucket(count: int) -> int:
    return min(count.bit_length(), 7)


def _ratio_bucket(numerator: int, denominator: int) -> int:
    return -(-4 * numerator // max(denominator, 1))
