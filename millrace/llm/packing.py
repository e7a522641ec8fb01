"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece with length in ``(capacity / (k + 1), capacity / k]`` belongs to size class ``k``, and a
sequence of that class holds exactly ``k`` pieces. Pieces are classified independently, so each task
packs its own partition in a single pass, with one open sequence per class and no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.batches import (
    batch_slices,
    limit_arrow_batches,
    cache_per_worker,
    sanitize_text,
)
from millrace.llm.tokenizing import TOKEN_BYTES, BatchEncoder

SEQUENCE_SCHEMA = (
    "sequence_id long, size_class int, n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id:long,doc_tokens:long,start:long,length:long,offset:long>>"
)
MIXED_CLASS = 0

# Each distinct word is looked up once per batch, so larger batches save more lookups.
_BATCH_BYTES = 2 * 2**20
_SEQUENCES_PER_TASK = 2**33


class Piece(NamedTuple):
    """A contiguous slice of a document's token IDs, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        doc_id, doc_tokens, start, token_ids = self
        head = Piece(doc_id, doc_tokens, start, token_ids[:length])
        return head, Piece(doc_id, doc_tokens, start + length, token_ids[length:])


class HarmonicPacker:
    """Track one task's open sequences and yield completed ones as ``(size_class, pieces)``."""

    def __init__(self, capacity: int, classes: int, max_slack: int) -> None:
        self._capacity = capacity
        self._classes = classes
        self._max_slack = max_slack
        self._open: dict[int, list[Piece]] = defaultdict(list)
        self._mixed_room = capacity

    def add(self, remaining: Piece) -> Iterator[tuple[int, list[Piece]]]:
        """Add a document, splitting it if its slot would have over ``max_slack`` unused tokens."""
        while length := len(remaining.ids):
            size_class = max(self._capacity // length, 1)
            if self._capacity // size_class - length > self._max_slack:
                size_class += 1
            if size_class > self._classes:
                yield from self._add_mixed(remaining)
                return
            piece, remaining = remaining.cut(self._capacity // size_class)
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield size_class, self._open.pop(size_class)

    def close(self) -> Iterator[tuple[int, list[Piece]]]:
        """Flush open sequences, concatenating their pieces so at most one is partially filled."""
        for size_class in sorted(self._open.keys() - {MIXED_CLASS}):
            for piece in self._open.pop(size_class):
                yield from self._add_mixed(piece)
        yield from self._open.items()

    def _add_mixed(self, remaining: Piece) -> Iterator[tuple[int, list[Piece]]]:
        while len(remaining.ids):
            piece, remaining = remaining.cut(self._mixed_room)
            self._open[MIXED_CLASS].append(piece)
            self._mixed_room -= len(piece.ids)
            if not self._mixed_room:
                self._mixed_room = self._capacity
                yield MIXED_CLASS, self._open.pop(MIXED_CLASS)


def pack_sequences(
    documents: DataFrame,
    tokenizer_json: str,
    eos_token_id: int,
    capacity: int = 2048,
    classes: int = 32,
    max_slack: int = 24,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence, with the schema ``SEQUENCE_SCHEMA``.

    Each document is encoded with ``tokenizer_json``, the contents of a ``tokenizers`` file, and
    terminated with ``eos_token_id``. Every token belongs to exactly one piece. ``token_ids`` stores
    a sequence's unpadded token IDs as little-endian 32-bit integers. Sequence IDs are unique but
    not consecutive across tasks.

    Standard harmonic packing can leave half a sequence empty. To limit this, a piece that would
    leave more than ``max_slack`` tokens of its slot unused is split to fill a slot of the next
    class, and the remainder is packed the same way. Set ``max_slack=capacity`` to disable this.
    ``classes`` is the number of size classes; pieces too short for the last one are concatenated
    into ``MIXED_CLASS`` sequences.

    Null and empty texts encode to just ``eos_token_id``, and long texts span multiple sequences.
    All rows are packed, including duplicates and rows with a null ID. Other columns are ignored,
    and empty input produces empty output. Each partition is sorted first so that task retries are
    deterministic.
    """
    if min(capacity, classes) < 1 or max_slack < 0:
        raise ValueError(
            "capacity and classes must be positive, and max_slack not negative"
        )
    limit_arrow_batches(documents.sparkSession)
    get_encoder = cache_per_worker(documents.sparkSession, tokenizer_json, BatchEncoder)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))
    eos = np.array([eos_token_id], "<u4")

    def iter_sequences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[list[tuple[int, list[Piece]]]]:
        packer = HarmonicPacker(capacity, classes, max_slack)
        for batch in batches:
            for row_slice in batch_slices(batch["text"], _BATCH_BYTES):
                token_ids, bounds = get_encoder().encode(batch["text"][row_slice])
                doc_ids = batch["doc_id"][row_slice].to_pylist()
                sequences = []
                for doc_id, (start, end) in zip(doc_ids, pairwise(bounds)):
                    ids_with_eos = np.concatenate([token_ids[start:end], eos])
                    sequences.extend(
                        packer.add(Piece(doc_id, len(ids_with_eos), 0, ids_with_eos))
                    )
                yield sequences
        yield list(packer.close())

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for sequences in iter_sequences(batches):
            rows = [
                _row(seq_id, *sequence)
                for seq_id, sequence in enumerate(sequences, next_id)
            ]
            next_id += len(rows)
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its sequence ID, size class, position and ``token_ids``."""
    pieces = sequences.select(
        "sequence_id", "size_class", "token_ids", F.inline("pieces")
    )
    start_byte = F.col("offset") * TOKEN_BYTES + 1
    n_bytes = F.col("length") * TOKEN_BYTES
    return pieces.withColumn("token_ids", F.substring("token_ids", start_byte, n_bytes))


def _row(sequence_id: int, size_class: int, pieces: list[Piece]) -> dict:
    piece_metadata, offset = [], 0
    for doc_id, doc_tokens, start, token_ids in pieces:
        piece_metadata.append((doc_id, doc_tokens, start, len(token_ids), offset))
        offset += len(token_ids)
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": offset,
        "token_ids": b"".join(piece.ids for piece in pieces),
        "pieces": piece_metadata,
    }
