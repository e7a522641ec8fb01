"""Token ids from a published vocabulary file."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from millrace.llm.words import utf8_buffer

TOKEN_BYTES = 4

# How byte-level BPE vocabularies of the GPT-2 family split a text before they merge its bytes.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_BYTES = 24 * 2**20
_CACHE_CHUNKS = 64
_WORDS_PER_CALL = 1024

# The last two UTF-8 bytes of each white space character beyond ASCII.
_WIDE_SPACE_TAILS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file in ``folder``, by default in ``$TOKENIZER_DIR``."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )


def tiktoken_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The encoding of a rank file, whose lines hold a token in base64 and its rank."""
    lines = (line.split() for line in vocabulary.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class BatchEncoder:
    """Gives the ids of a ``tokenizers`` vocabulary, without added special tokens.

    Byte-level BPE never merges across the start of a run of white space. With such a vocabulary the
    texts are cut there, and each distinct word is encoded once and remembered, up to a bound. Any
    other vocabulary encodes whole texts. The ids are the same either way.
    """

    def __init__(self, vocabulary: str) -> None:
        # A task has one core, and each further thread would keep a heap of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(vocabulary))
        # As Arrow arrays, the words and their ids take a fifth of the memory of a dict.
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts as little-endian 32-bit numbers, and the bounds of each text."""
        data, offsets = utf8_buffer(texts)
        is_cut = (
            _find_word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.string(), len(cuts) - 1, buffers
        ).dictionary_encode()
        ids, word_bounds = utf8_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            np.frombuffer(ids, "<u4"),
            word_bounds[np.searchsorted(cuts, offsets)] // TOKEN_BYTES,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. Looking the known ones up in them hashes the smaller side."""
        in_words = pc.index_in(self._known["word"], words)
        found = self._known["ids"].filter(in_words.is_valid())
        places = np.full(len(words), -1)
        places[in_words.drop_null().to_numpy()] = np.arange(len(found))
        new = words.filter(is_new := places < 0)
        places[is_new] = len(found) + np.arange(len(new))
        ids = pa.array(self._encode_each(new), pa.binary())
        if (
            self._known.get_total_buffer_size() + new.nbytes + ids.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new, "ids": ids})]
            )
            if self._known["word"].num_chunks > _CACHE_CHUNKS:
                self._known = self._known.combine_chunks()
        return pa.concat_arrays([*found.chunks, ids]).take(places)

    def _encode_each(self, words: pa.Array) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, "<u4").tobytes()


def _supports_per_word_encoding(vocabulary: dict) -> bool:
    splitter = vocabulary.get("pre_tokenizer") or {}
    takes_spaces = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in vocabulary.get("added_tokens", [])
    )
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not (
            splitter.get("add_prefix_space")
            or vocabulary.get("normalizer")
            or takes_spaces
        )
    )


def _find_word_ends(data: bytes) -> np.ndarray:
    """Marks each space or line feed that follows a character that is surely no white space."""
    padded = np.frombuffer(b"  " + data + b".", np.uint8)
    ends = ((padded[2:] == 0x20) | (padded[2:] == 0x0A)) & (padded[1:-1] > 0x20)
    wide = np.flatnonzero(ends & (padded[1:-1] >= 0x80))
    tails = padded[wide].astype(np.int32) << 8 | padded[wide + 1]
    ends[wide[np.isin(tails, _WIDE_SPACE_TAILS)]] = False
    return ends
