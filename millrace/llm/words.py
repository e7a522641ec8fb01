"""Word tokenization and hashing that operate directly on a text batch's UTF-8 buffer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.arrays import counts_to_offsets, mix64, concat_ranges

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
_OTHER_SEPARATORS = r"[^\pL\pM\pN\x00-\x7f]"

# Words are read in 8-byte lanes, so the buffer is padded. Words longer than _LONG_WORD bytes are
# hashed individually.
_LANE = 8
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_LANE + 1)], np.uint64)
_LONG_WORD = 4 * _LANE


def utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as byte ranges in a shared buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. ``bounds[t]`` indexes the first word of text ``t``.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace without normalizing the text."""
        return cls._runs(texts, _NOT_SPACE)

    @classmethod
    def terms(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase alphanumeric terms, preserving code point offsets."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
        )
        return cls._runs(normalized, _LETTER_OR_DIGIT)

    @classmethod
    def _runs(cls, texts: pa.Array, word_byte_table: bytes) -> Words:
        data, offsets = utf8_buffer(texts)
        data += b" " * _LANE
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches and processes."""
        lanes = np.ndarray(len(self.data) - _LANE + 1, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(lengths)
            ^ lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, _LANE)]
        )
        pending_idx = np.flatnonzero(lengths > _LANE)
        for offset in range(_LANE, _LONG_WORD, _LANE):
            remaining = lengths[pending_idx] - offset
            lane = (
                lanes[self.starts[pending_idx] + offset]
                & _LANE_MASKS[np.minimum(remaining, _LANE)]
            )
            hashes[pending_idx] = mix64(hashes[pending_idx] ^ lane)
            pending_idx = pending_idx[remaining > _LANE]
        for i in pending_idx:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of every n-gram within a text, and per-text offsets."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts_to_offsets(counts)

    def code_points(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets, in code points, of each word in the given text."""
        start, end = self.text_offsets[text_idx : text_idx + 2]
        char_offsets = counts_to_offsets(
            np.frombuffer(self.data, np.uint8)[start:end] & 0xC0 != 0x80
        )
        word_slice = slice(*self.bounds[text_idx : text_idx + 2])
        return (
            char_offsets[self.starts[word_slice] - start],
            char_offsets[self.ends[word_slice] - start],
        )
