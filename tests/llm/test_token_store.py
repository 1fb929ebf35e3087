"""Tests for directly addressable codes (DACs) and the token store built on them."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from storekpi.llm.addressable_codes import CHUNK_WIDTHS, Segment, encode_segment
from storekpi.llm.queries import stored_token_digests
from storekpi.llm.ragged import Ragged
from storekpi.llm.token_store import TokenStore
from storekpi.sources.literals import create_literal_table
from tests.llm.support import EDGE_CASE_TEXTS, WORD_BPE, generate_text, table, token_ids
from tests.support.comparison import rows_of
from tests.support.tables import read_rows


@pytest.mark.parametrize("chunk_bits", CHUNK_WIDTHS)
@pytest.mark.parametrize("count", [1, 512, 513, 3000])
def test_token_lookup_reads_bounded_bytes_per_level(chunk_bits, count):
    ids = (np.random.default_rng(count).zipf(1.2, count) % 200_000).astype("<u4")
    doc_ids = pa.array([None, -5], pa.int64())
    data = encode_segment(doc_ids, Ragged.of_lengths(ids, [1, count - 1]), chunk_bits)
    read_sizes = []
    segment = Segment(
        lambda offset, size: read_sizes.append(size) or data[offset : offset + size]
    )

    read_sizes.clear()
    assert [segment.token(index) for index in range(count)] == ids.tolist()
    assert max(read_sizes) <= 64 and len(read_sizes) <= count * (
        1 + 3 * 16 // chunk_bits
    )
    with pytest.raises(IndexError):
        segment.token(count)

    decoded_doc_ids, tokens = segment.documents()
    assert decoded_doc_ids == doc_ids and tokens.offsets.tolist() == [0, 1, count]
    assert np.array_equal(tokens.values, ids)


def test_more_than_65536_symbols_use_a_third_level():
    ids = np.arange(70_000, dtype="<u4")[::-1]
    data = encode_segment(pa.array([1]), Ragged.of_lengths(ids, [len(ids)]))
    segment = Segment(lambda offset, size: data[offset : offset + size])
    assert np.array_equal(segment.documents()[1].values, ids)
    assert [segment.token(index) for index in range(0, 70_000, 997)] == ids[
        ::997
    ].tolist()


def test_store_round_trips_edge_cases_in_order_and_supports_random_access(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(60_000, 0),
        *[generate_text(40, seed) for seed in range(60)],
    ]
    rows = [(None, "no id"), *enumerate(texts), *[(99, "a row that repeats")] * 3]
    store = TokenStore.write(
        table(spark, rows[::-1]),
        str(tmp_path / "my store"),
        WORD_BPE,
        2,
        segment_text_bytes=600,
    )

    expected = [[*token_ids(WORD_BPE, text), 2] for _, text in rows]
    offsets = accumulate(map(len, expected), initial=0)
    assert rows_of(store.documents().orderBy("start")) == [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), offset, ids in zip(rows, offsets, expected)
    ]
    assert (
        store.segments().count()
        > store.segments().select("file").distinct().count()
        > 1
    )

    tokens = [token for ids in expected for token in ids]
    valid_positions = [*range(0, len(tokens), 331), len(tokens) - 1]
    positions_df = create_literal_table(
        spark, zip([None, -1, len(tokens), *valid_positions]), "position bigint"
    )
    assert sorted(rows_of(store.tokens_at(positions_df))) == [
        (p, tokens[p]) for p in valid_positions
    ]
    assert sum(file.stat().st_size for file in tmp_path.glob("*/*.dac")) < 2 * len(
        tokens
    )


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        TokenStore.write(table(spark, []), str(tmp_path), WORD_BPE, 2)
        .documents()
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(table(spark, []), str(tmp_path), WORD_BPE, 2)


def test_supplied_document_digests_match_token_crc32(spark, supplied):
    expected, offset = [], 0
    for row in sorted(read_rows(supplied, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*token_ids(WORD_BPE, row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(rows_of(stored_token_digests(spark, supplied))) == expected
