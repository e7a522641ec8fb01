"""Main-text extraction from web pages using a conditional random field over HTML leaf blocks.

Each block has one of four states: before, inside, interrupting or after the article. Labelling the
blocks as a sequence gives short paragraphs context and helps exclude long reader comments.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import counts_to_offsets, flatten
from millrace.llm.batches import apply_to_texts, sanitize_text
from millrace.llm.crf import ChainCrf
from millrace.llm.frames import bounded_sample
from millrace.llm.html_blocks import extract_leaf_blocks
from millrace.llm.page_labels import BLOCK_SEPARATOR
from millrace.workspace import materialize

_STATES = _BEFORE, _MAIN, _INTERRUPTION, _AFTER = range(4)


def train_extractor(
    labelled: DataFrame, max_pages: int = 2000, max_page_blocks: int = 400
) -> ChainCrf:
    """Fit the model to ``(html, main_text)`` rows, where blank lines separate main-text blocks.

    Samples at most ``max_pages`` pages, then skips those with more than ``max_page_blocks`` blocks.
    A null ``main_text`` means the page has no main text. A model trained on no labelled pages
    extracts nothing.
    """

    def build_sequences(htmls: pa.Array, main_texts: pa.Array) -> list:
        return [
            _build_training_sequence(*page)
            for page in zip(htmls.to_pylist(), main_texts.to_pylist())
        ]

    sample = bounded_sample(
        materialize(labelled.select("html", "main_text")), "html", max_pages
    )
    return_type = "features array<array<string>>, states array<int>"
    sequence_col = apply_to_texts(
        build_sequences, return_type, "html", sanitize_text("main_text")
    )
    sequences = sample.select(sequence_col.alias("chain")).select("chain.*")
    table = sequences.filter(F.size("states") <= max_page_blocks).toArrow()
    states, offsets = flatten(table["states"])
    return ChainCrf.fit(
        table["features"].combine_chunks().flatten(), offsets, states, len(_STATES)
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, and its length in code points as ``n_chars``.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with
    blank lines in page order. Null or empty HTML and pages without an article yield empty text.
    Pages are processed independently and never truncated, so duplicate rows give duplicate results.
    Existing ``text`` and ``n_chars`` columns are overwritten, and all others are preserved. No
    shuffle is required.
    """

    def extract_batch(htmls: pa.Array) -> list[str]:
        blocks_by_page = [extract_leaf_blocks(html) for html in htmls.to_pylist()]
        offsets = counts_to_offsets([len(blocks) for blocks in blocks_by_page])
        features = [block.features for blocks in blocks_by_page for block in blocks]
        is_main = (
            model.decode(pa.array(features, pa.list_(pa.string())), offsets) == _MAIN
        )
        return [
            BLOCK_SEPARATOR.join(
                block.text for block in compress(blocks, is_main[start:end])
            )
            for blocks, (start, end) in zip(blocks_by_page, pairwise(offsets))
        ]

    extracted = pages.withColumn(
        "text", apply_to_texts(extract_batch, "string", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _build_training_sequence(html: str, main_text: str) -> dict:
    """Return the features and ground-truth states of a page's blocks."""
    blocks = extract_leaf_blocks(html)
    main_blocks = [" ".join(text.split()) for text in main_text.split(BLOCK_SEPARATOR)]
    states = np.full(len(blocks), _BEFORE)
    matcher = SequenceMatcher(
        None, [block.text for block in blocks], main_blocks, autojunk=False
    )
    for start, _, size in matcher.get_matching_blocks()[:-1]:
        states[:start][states[:start] == _AFTER] = _INTERRUPTION
        states[start:] = _AFTER
        states[start : start + size] = _MAIN
    return {"features": [block.features for block in blocks], "states": states.tolist()}
