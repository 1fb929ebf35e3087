"""Tests for the vectorised text helpers and the encoder against plain Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from storekpi.llm import encoding
from storekpi.llm.encoding import Encoder, load_encoder
from storekpi.llm.files import publish
from storekpi.llm.ragged import GOLDEN_GAMMA, Ragged, hash_words, is_space, karp_rabin
from storekpi.llm.tasks import iter_sorted_groups, text_slices
from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    generate_text,
    token_ids,
    split_words,
)

TEXT_FRAGMENTS = [
    *"ab Z\n\t\r.,'5é\0\x1f\x85\xa0 　́Σ東🌶",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@DETERMINISTIC_SETTINGS
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    text_bytes = Ragged.of_texts(pa.array(["skipped", *texts], pa.string())[1:])
    hashes = hash_words(text_bytes, ~is_space(text_bytes.values))
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@pytest.mark.parametrize("width", [1, 2, 5, 8, 13, 20, 21])
def test_karp_rabin_matches_polynomial_hash_of_each_window(width):
    values = np.random.default_rng(0).integers(2**63, size=20).tolist()
    expected = [
        sum(
            value * int(GOLDEN_GAMMA) ** power
            for power, value in enumerate(values[i : i + width][::-1])
        )
        for i in range(21 - width)
    ]
    assert karp_rabin(np.array(values, np.uint64), width).tolist() == [
        n % 2**64 for n in expected
    ]


@pytest.mark.parametrize("file", [BYTE_BPE, WORD_BPE], ids=["bytes", "words"])
@DETERMINISTIC_SETTINGS
@given(TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(file, texts):
    ids = load_encoder(file).encode(pa.array(texts, pa.string()), end_id=7)
    assert [row.tolist() for row in ids.rows()] == [
        [*token_ids(file, text), 7] for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_CACHED_WORDS", 50)
    encoder = Encoder(BYTE_BPE)
    for seed in range(3):
        text = generate_text(400, seed, vocabulary=200)
        assert encoder.encode(pa.array([text])).values.tolist() == token_ids(
            BYTE_BPE, text
        )


def test_falls_back_to_full_text_encoding_when_splitting_would_change_ids(tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    tokenizer_path = str(tmp_path / "prefixed.json")
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(tokenizer_path)
    texts = [*EDGE_CASE_TEXTS, "one, two.\nthree"]
    ids = Encoder(tokenizer_path).encode(pa.array(texts))
    assert [row.tolist() for row in ids.rows()] == [
        token_ids(tokenizer_path, text) for text in texts
    ]


def test_slicing_and_grouping_preserve_rows_and_order():
    arrow_table = pa.table(
        {"key": [1, 1, 1, 2, 3, 3], "text": ["a" * 9, None, "", "b" * 50, "c", "d"]}
    )
    batches = [*arrow_table.to_batches(2), arrow_table.to_batches()[0].slice(0, 0)]
    assert pa.Table.from_batches(text_slices(iter(batches), 10)) == arrow_table
    groups = [
        group["key"].to_pylist() for group in iter_sorted_groups(iter(batches), "key")
    ]
    assert groups == [[1, 1, 1], [2], [3, 3]]


def test_publish_is_atomic_and_idempotent(tmp_path):
    path = tmp_path / "part one"
    with pytest.raises(InterruptedError), publish(path.as_uri()) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not path.exists()
    for _ in range(2):
        with publish(path.as_uri()) as stream:
            stream.write(b"whole")
    assert path.read_bytes() == b"whole"
