import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.packing import MIXED_CLASS, HarmonicPacker, Piece, pack_sequences
from millrace.llm.tokenizing import BatchEncoder, read_vocabulary
from tests.helpers import records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY = read_vocabulary(queries.PACKING_VOCABULARY)
TOKENIZER = Tokenizer.from_str(VOCABULARY)
ENCODER = BatchEncoder(VOCABULARY)
SPACES = [
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u1680",
    "\u180e",
    "\u2003",
    "\u3000",
]
TEXT_FRAGMENTS = [
    *SPACES,
    " ",
    "the",
    "'s",
    "É",
    "à",
    "12",
    "!",
    "😀",
    "\x00",
    "<|endoftext|>",
]


def ids_of(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, bounds = ENCODER.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == list(
        map(ids_of, texts)
    )


def test_other_vocabulary_type_falls_back_to_full_text_encoding():
    vocabulary = read_vocabulary("word_bpe_49k.json")
    ids, _ = BatchEncoder(vocabulary).encode(pa.array(["Two  Words", ""]))
    assert ids.tolist() == ids_of("Two  Words", Tokenizer.from_str(vocabulary))


@pytest.mark.parametrize("max_slack", [0, 24, 2048])
def test_class_k_sequence_contains_k_pieces_of_that_class(max_slack):
    packer, sequences = HarmonicPacker(2048, 32, max_slack), []
    for length in range(1, 4200, 3):
        sequences += packer.add(Piece(length, length, 0, np.arange(length)))
    sequences += packer.close()
    assert sum(len(p.ids) for _, pieces in sequences for p in pieces) == sum(
        range(1, 4200, 3)
    )
    for k, pieces in sequences:
        lengths = [len(piece.ids) for piece in pieces]
        assert 0 < min(lengths) and sum(lengths) <= 2048
        if k != MIXED_CLASS:
            assert [2048 // length for length in lengths] == [k] * k
            assert 2048 // k - min(lengths) <= max_slack


def test_packs_each_token_of_edge_case_rows_exactly_once():
    sequences = records(
        pack_sequences(
            with_conflicting_columns(create_corpus_df(EDGE_CASE_ROWS)),
            VOCABULARY,
            1,
            64,
        )
    )
    token_counts = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        assert len(ids) == sequence["n_tokens"] <= 64
        for piece in sequence["pieces"]:
            piece_tokens = ids[piece["offset"] : piece["offset"] + piece["length"]]
            token_counts.update(
                (piece["doc_id"], *indexed_token)
                for indexed_token in enumerate(piece_tokens, piece["start"])
            )
    expected = [(doc_id, [*ids_of(text), 1]) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert token_counts == Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in expected
        for indexed_token in enumerate(ids)
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)


def test_packing_is_independent_of_row_order_within_partition():
    corpus_df = create_corpus_df(
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)
    ).coalesce(1)
    by_id_df, by_text_df = (
        corpus_df.sortWithinPartitions(column) for column in ("doc_id", "text")
    )
    assert records(pack_sequences(by_id_df, VOCABULARY, 1, 128)) == records(
        pack_sequences(by_text_df, VOCABULARY, 1, 128)
    )


def test_handles_empty_input():
    assert pack_sequences(create_corpus_df([]), VOCABULARY, 1).count() == 0


def test_query_packs_all_documents_with_little_padding(spark, sample_dir):
    documents = pq.read_table(sample_dir / "documents.parquet").to_pylist()
    tokens_by_doc = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 1], "<u4") for row in documents
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in records(queries.packed_pieces(spark, str(sample_dir))):
        doc_tokens, start, length = (
            tokens_by_doc[piece["doc_id"]],
            piece["start"],
            piece["length"],
        )
        assert piece["ids_crc32"] == zlib.crc32(doc_tokens[start : start + length])
        assert piece["doc_tokens"] == len(doc_tokens)
        spans_by_doc[piece["doc_id"]].append((start, length))
        spans_by_sequence[piece["sequence_id"]].append((piece["offset"], length))

    def measure_contiguous_spans(spans):
        starts, lengths = zip(*sorted(spans))
        assert starts == tuple(accumulate(lengths[:-1], initial=0))
        return sum(lengths)

    assert all(
        measure_contiguous_spans(spans_by_doc[doc_id]) == len(doc_tokens)
        for doc_id, doc_tokens in tokens_by_doc.items()
    )
    sequence_lengths = [
        measure_contiguous_spans(spans) for spans in spans_by_sequence.values()
    ]
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.98 * 2048
