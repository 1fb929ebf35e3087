"""Tests that harmonic bin packing places every token exactly once, with little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from storekpi.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    piece_lengths,
    assign_pieces_to_sequences,
)
from storekpi.llm.queries import packed_pieces
from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_text,
    table,
    token_ids,
)
from tests.support.comparison import rows_of
from tests.support.tables import read_rows


def sequence_lengths(packed_df, capacity: int) -> list[list[int]]:
    """Return piece lengths per sequence, asserting contiguous IDs and offsets and no overflow."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        rows_of(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sum(sequences[sequence_id]) and offset + length <= capacity
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return list(sequences.values())


def test_piece_lengths_are_within_max_gap_of_their_slot_size():
    assert piece_lengths(2748, 1024, 8) == [1024, 1024, 512, 170, 18]
    assert piece_lengths(2748, 1024, 1024) == [1024, 1024, 700]
    for num_tokens in range(1, 2100):
        lengths = piece_lengths(num_tokens, 1024, 8)
        assert sum(lengths) == num_tokens
        assert all(1024 // (1024 // length) - length <= 8 for length in lengths)


def test_packs_fixed_piece_count_per_size_class_and_mixes_leftovers(spark):
    lengths = [51, 100] + [34, 50] * 3 + [40] + [26, 33] * 5 + [1] * 7
    packed_df = assign_pieces_to_sequences(
        table(spark, [(n, -1) for n in lengths], "length int, offset int"), 100
    )
    *full_sequences, mixed_sequence = sequence_lengths(packed_df, 100)
    assert Counter(map(len, full_sequences)) == {1: 2, 2: 3, 3: 3}
    assert all(
        100 // length == len(pieces) for pieces in full_sequences for length in pieces
    )
    assert mixed_sequence == [40, 33] + [1] * 7
    assert_extra_columns_preserved(packed_df)


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="from 1 to 100 tokens"):
        assign_pieces_to_sequences(table(spark, [(length,)], "length int"), 100)


def test_packs_every_token_of_edge_case_rows_exactly_once(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 0)]),
        (None, "no id"),
        *[(50, generate_text(70, 1))] * 3,
    ]
    packed_df = assign_pieces_to_sequences(
        tokenize_and_split(table(spark, rows), BYTE_BPE, 0, 64, max_gap=2), 64
    )
    sequence_lengths(packed_df, 64)
    sequences = {
        row.sequence_id: (np.frombuffer(row.ids, "<u4"), sum(row.lengths))
        for row in assemble_sequences(packed_df, 50_256, 64).collect()
    }
    assert all(
        len(ids) == 64 and (ids[num_tokens:] == 50_256).all()
        for ids, num_tokens in sequences.values()
    )

    actual = Counter(
        (
            piece.doc_id,
            piece.start + i,
            sequences[piece.sequence_id][0][piece.offset + i],
        )
        for piece in packed_df.collect()
        for i in range(piece.length)
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*token_ids(BYTE_BPE, text), 0])
    )


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        assign_pieces_to_sequences(tokenize_and_split(table(spark, []), BYTE_BPE, 0)), 0
    ).isEmpty()


def test_supplied_documents_pack_with_under_one_percent_padding(spark, supplied):
    packed_df = packed_pieces(spark, supplied)
    sequences = sequence_lengths(packed_df, 1024)
    assert sum(map(sum, sequences)) > 0.99 * 1024 * len(sequences)

    documents = read_rows(supplied, "documents")
    tokens_by_doc = {
        row["doc_id"]: np.array([*token_ids(BYTE_BPE, row["text"]), 0], "<u4")
        for row in documents
    }
    packed_token_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(rows_of(packed_df)):
        assert (start, doc_tokens) == (
            packed_token_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        packed_token_counts[doc_id] += length
    assert packed_token_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
