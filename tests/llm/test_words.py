import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.batches import apply_to_texts, batch_slices
from millrace.llm.words import Words
from tests.helpers import values
from tests.llm.corpus import split_on_whitespace

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "a",
    "B",
    "É",
    "😀",
    "\x00",
    "—",
    "7",
    ".",
    "abcdefgh",
    "\u00a0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=1
)


def to_word_lists(words):
    flat_words = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return [flat_words[start:end] for start, end in pairwise(words.bounds)]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_on_whitespace_and_hashes_words_without_collisions(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    assert to_word_lists(words) == [split_on_whitespace(text) for text in texts]
    flat_words = sum(to_word_lists(words), [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_terms_preserve_code_point_offsets(texts):
    terms = Words.terms(pa.array(texts))
    for index, text in enumerate(texts):
        matches = list(re.finditer(r"\w+", text))
        assert to_word_lists(terms)[index] == [match[0].lower() for match in matches]
        assert list(zip(*terms.code_points(index))) == [
            match.span() for match in matches
        ]


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (70 - i) for i in range(71)]
    assert len(set(Words.split(pa.array([" ".join(variants)])).hashes().tolist())) == 71


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 2), max_size=120), st.integers(1, 50))
def test_rolling_hashes_and_min_match_brute_force(numbers, width):
    windows = [
        tuple(numbers[start : start + width])
        for start in range(len(numbers) - width + 1)
    ]
    hashes = arrays.rolling_hashes(arrays.mix64(np.array(numbers, int)), width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
    assert arrays.rolling_min(np.array(numbers), width).tolist() == list(
        map(min, windows)
    )


def test_batching_does_not_split_texts():
    texts = pa.array(["abc", "", "defghijkl", "m", "no"])
    assert list(batch_slices(texts, 4)) == [slice(0, 3), slice(3, 5)]


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # Synthetic byte sequence that is not valid UTF-8.
    df = spark.range(1).select(F.unhex(F.lit("61FF2062")).cast("string").alias("text"))
    term_count = apply_to_texts(lambda texts: Words.terms(texts).counts, "long", "text")
    assert values(df.select(term_count.alias("n")), "n") == [2]
