"""Tests for quality feature counts, quantile sketches and the thresholds derived from them."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from storekpi.llm import quantile_sketch
from storekpi.llm.quality import (
    COUNT_COLUMNS,
    SYMBOLS,
    count_features,
    evaluate_quality,
)
from storekpi.llm.queries import document_quality, read_table
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_matches_sql,
    generate_text,
    table,
    split_words,
)
from tests.support.comparison import assert_same_rows, rows_of

SCHEMA = "doc_id bigint, text string, lang string, source string"
TEXT_FRAGMENTS = [*"ab \n\t\r\v#<5é\xa0🌶", "a b c d ", "a a a a a ", "\nsame line\n"]


def brute_force_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in SYMBOLS for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(character.isalpha() or not character.isascii() for character in text),
        sum(word == previous_word for previous_word, word in zip(words, words[1:])),
    )


def generate_text_with_symbols(seed: int) -> str:
    """Generate random text with every word prefixed by a symbol."""
    return " ".join(f"#{word}" for word in generate_text(50, seed).split())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    )
)
def test_counts_match_brute_force(texts):
    counts = count_features(pa.array(texts * 2, pa.string()))
    expected = [brute_force_counts(text or "") for text in texts * 2]
    assert list(zip(*[counts[name] for name in COUNT_COLUMNS])) == expected


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 2700).tolist()
    df = table(
        spark,
        [(n % 7, value) for n, value in enumerate([None, *values])],
        "k int, v double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["k"], "v"), []
    )
    assert sorted(rows_of(merged_df)) == sorted(
        rows_of(quantile_sketch.build_sketches(df, [], "v"))
    )
    probabilities = {"a": 0.05, "b": 0.25, "c": 0.5, "d": 0.99, "e": 1.0}
    weight, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()))
    assert weight == 3000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_thresholds_depend_on_language_and_source(request, session):
    rows = [(0, generate_text(50, seed), "en", "news") for seed in range(300)]
    rows += [
        (0, generate_text_with_symbols(seed), "en", "social") for seed in range(30)
    ]
    rows += [
        (0, generate_text_with_symbols(seed), "xx", f"site{seed}") for seed in range(30)
    ]
    groups = [
        ("en", "news"),
        ("en", "social"),
        ("en", "rare"),
        ("xx", "rare"),
        (None, None),
    ]
    rows += [
        (doc_id, generate_text_with_symbols(99), *group)
        for doc_id, group in enumerate(groups, 1)
    ]
    quality_df = evaluate_quality(table(request.getfixturevalue(session), rows, SCHEMA))
    rejected_rows = rows_of(
        quality_df.where("NOT kept").select("doc_id", "failed_rules")
    )
    assert sorted(rejected_rows) == [
        (1, ["symbols"]),
        (3, ["symbols"]),
        (5, ["symbols"]),
    ]


def test_applies_each_rule_and_handles_edge_case_rows(spark):
    # Each corrupted text has a single deliberate defect.
    cases = {
        1: (None, True, []),
        2: ("", True, []),
        3: (generate_text(19, 0), True, []),
        4: (generate_text(20, 0), False, []),
        5: (
            f"{generate_text(15, 0)} {generate_text(70, 1)} {generate_text(15, 0)}",
            False,
            [],
        ),
        6: (
            f"{generate_text(15, 0)} {generate_text(69, 1)} {generate_text(15, 0)}",
            True,
            [],
        ),
        7: (generate_text(50, 0) + "\nshare this" * 4, False, ["repeated_lines"]),
        8: (
            " ".join(word * 4 for word in generate_text(50, 0).split()),
            False,
            ["word_length"],
        ),
        9: (" ".join(map(str, range(10_000, 10_050))), False, ["letters"]),
        10: (
            " ".join(f"{word} {word}" for word in generate_text(20, 0).split()),
            False,
            ["doubled_words"],
        ),
        11: (generate_text(300_000, 0), False, []),
    }
    rows = [(None, generate_text(50, 0), None, None)] * 40
    rows += [(doc_id, text, None, None) for doc_id, (text, *_) in cases.items()]
    quality_df = evaluate_quality(
        table(spark, rows, SCHEMA).withColumn("N_Words", lit("old"))
    )
    assert_same_rows(
        rows_of(quality_df.select("doc_id", "base_failed", "failed_rules", "kept")),
        [(None, False, [], True)] * 40
        + [
            (doc_id, base_failed, failed_rules, not (base_failed or failed_rules))
            for doc_id, (_, base_failed, failed_rules) in cases.items()
        ],
    )
    assert_extra_columns_preserved(quality_df)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(table(spark, [], SCHEMA)).isEmpty()


def test_supplied_documents_match_expected_counts_and_labels(spark, supplied):
    quality_df = document_quality(spark, supplied)
    assert_matches_sql(quality_df, "document_counts", supplied, "documents")
    labelled_df = quality_df.where("NOT base_failed").join(
        read_table(spark, supplied, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.01
