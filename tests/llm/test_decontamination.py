"""Tests for greedy string tiling and benchmark contamination detection. All items are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from storekpi.llm.decontamination import (
    SeedBloomFilter,
    find_overlaps,
    flag_contaminated,
)
from storekpi.llm.queries import benchmark_contamination
from storekpi.llm.string_tiling import greedy_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_text,
    table,
)
from tests.support.comparison import assert_same_rows, rows_of
from tests.support.tables import read_rows

ITEM_SCHEMA = "item_id bigint, text string"
TOKENS_STRATEGY = st.lists(st.integers(1, 3), max_size=30)


def brute_force_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern = [*pattern, object()]
    text = [*text, object()]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = 0
                while pattern[p + length] == text[t + length]:
                    length += 1
                longest_match = (
                    (p, t, length) if length > longest_match[2] else longest_match
                )
        p, t, length = longest_match
        if length < min_match:
            return tiles
        tiles.append(longest_match)
        pattern[p : p + length], text[t : t + length] = [object()] * length, [
            object()
        ] * length


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(TOKENS_STRATEGY, TOKENS_STRATEGY, st.integers(1, 4))
def test_tiling_matches_brute_force(pattern, text, min_match):
    tiles = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == brute_force_tiles(pattern, text, min_match)


def test_reordered_passages_are_tiled_at_correct_offsets(spark):
    words = generate_text(20, 0).split()
    text = " ".join(
        ["intro", *words[12:], "—", "aside,", *words[:6], "and", *words[7:11]]
    ).upper()
    overlaps_df = find_overlaps(
        table(spark, [(1, text)]), table(spark, [(9, " ".join(words))], ITEM_SCHEMA)
    )
    [(doc_id, _, item_id, coverage, tiles)] = overlaps_df.collect()
    assert (doc_id, item_id, coverage, tiles) == (
        1,
        9,
        14 / 20,
        [(1, 12, 8), (10, 0, 6)],
    )


@pytest.mark.parametrize(
    "session, filter_bits", [("spark", 1 << 28), ("spark_without_broadcast", 64)]
)
def test_finds_all_pairs_despite_common_phrases_or_saturated_bloom_filter(
    request, monkeypatch, session, filter_bits
):
    monkeypatch.setattr(SeedBloomFilter, "MOST_BITS", filter_bits)
    spark = request.getfixturevalue(session)
    rng = Random(0)
    items = [
        f"{generate_text(9, 0)} {generate_text(rng.randrange(2, 16), seed)}".split()
        for seed in range(1, 25)
    ]
    docs = []
    for _ in range(40):
        item = rng.choice(items)
        starts = [rng.randrange(len(item)) for _ in range(3)]
        docs.append(
            [
                word
                for start in starts
                for word in item[start : start + rng.randrange(14)]
            ]
        )

    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            coverage = sum(
                length for *_, length in brute_force_tiles(item, doc, 5)
            ) / len(item)
            expected += [(doc_id, item_id, coverage)] * (coverage >= 0.5)
    overlaps_df = find_overlaps(
        table(spark, enumerate(map(" ".join, docs))),
        table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
    )
    assert (
        sorted(rows_of(overlaps_df.select("doc_id", "item_id", "coverage"))) == expected
    )
    assert len(expected) > 20


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text(20, 0)
    repetitive_item = "la " * 20
    at_threshold = generate_text(10, 0)
    below_threshold = generate_text(9, 0)
    docs = [
        (1, f"{generate_text(150_000, 1)} {item}"),
        (2, at_threshold),
        (2, at_threshold),
        (2, below_threshold),
        (None, item),
    ]
    docs += [(3, "la " * 5000), *[(4, text) for text in EDGE_CASE_TEXTS[:5]]]
    items = [
        (8, item),
        (8, item),
        (7, item),
        (None, repetitive_item),
        (1, None),
        (2, ""),
        (3, "x"),
    ]
    flagged_df = flag_contaminated(
        table(spark, docs).withColumn("coverage", lit("old")),
        table(spark, items, ITEM_SCHEMA),
    )
    assert_same_rows(
        rows_of(
            flagged_df.select(
                "doc_id", "contaminated", "n_items", "item_id", "coverage"
            )
        ),
        [(1, True, 2, 7, 1.0), (None, True, 2, 7, 1.0), (3, True, 1, None, 1.0)]
        + [(2, True, 2, 7, 0.5), (2, True, 2, 7, 0.5), (2, False, 0, None, None)]
        + [(4, False, 0, None, None)] * 5,
    )
    assert_extra_columns_preserved(flagged_df)


def test_empty_tables_flag_nothing(spark):
    rows = [(1, generate_text(20, 0))]
    assert flag_contaminated(
        table(spark, []), table(spark, rows, ITEM_SCHEMA)
    ).isEmpty()
    flagged_df = flag_contaminated(table(spark, rows), table(spark, [], ITEM_SCHEMA))
    assert rows_of(flagged_df.select("contaminated")) == [(False,)]


def test_supplied_documents_are_flagged_iff_they_contain_a_benchmark_item(
    spark, supplied
):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalize_text(row) for row in read_rows(supplied, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_rows(supplied, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    flagged_df = benchmark_contamination(spark, supplied).select(
        "doc_id", "contaminated"
    )
    assert dict(rows_of(flagged_df)) == expected and any(expected.values())
