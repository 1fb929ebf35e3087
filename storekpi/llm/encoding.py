"""Encode text with a `tokenizers` vocabulary file, tokenizing each distinct word only once."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from storekpi.llm.ragged import Ragged, is_space, concat_ranges

# Larger slices contain more repeated words, so they need fewer lookups per byte.
ENCODING_SLICE_BYTES = 3 << 20

_CACHED_WORDS = 600_000
_CACHED_WORD_BYTES = 48
_WORDS_PER_CALL = 2048

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_END = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# Texts used to detect tokenizers whose output depends on context across word boundaries.
_PROBE_TEXTS = (
    "One of the words, and one more.\nIt's here... isn't it,\n\nU.S. 1,000.5 e.g., www.a.com",
    "  two  spaces \n a\tb\r\nc  d  é. ΟΔΟΣ. x;\ny:\n z ",
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return a vocabulary's path in `directory` (default: TOKENIZER_DIR). Executors must have it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A caching encoder that matches full-text tokenization, without adding special tokens.

    Word-level vocabularies never merge across whitespace, or from a letter into a comma or period.
    Texts are split at those boundaries, and only words missing from a bounded cache are tokenized.
    Falls back to encoding whole texts if splitting changes the ids of the probe texts.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache: dict[bytes, bytes] = {}
        probes = pa.array(_PROBE_TEXTS)
        self._may_cut = np.array_equal(
            self._by_word(probes).values, self._whole(probes).values
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Encode each text as little-endian uint32 ids, plus `end_id` if set. Nulls count as empty."""
        ids = self._by_word(texts) if self._may_cut else self._whole(texts)
        if end_id is None:
            return ids
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _whole(self, texts: pa.Array) -> Ragged:
        return self._tokenize(texts.fill_null("").to_pylist())

    def _tokenize(self, texts: list[str]) -> Ragged:
        ids = [
            row.ids
            for row in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        return Ragged.of_lengths(
            np.fromiter(chain.from_iterable(ids), "<u4"), list(map(len, ids))
        )

    def _by_word(self, texts: pa.Array) -> Ragged:
        data = Ragged.of_texts(texts)
        boundaries = _find_word_boundaries(data)
        words = Ragged(data.values, boundaries).to_binary().dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        indexes = words.indices.to_numpy()
        lengths = encoded.lengths[indexes]
        ids = Ragged.of_lengths(
            encoded.values[concat_ranges(encoded.offsets[indexes], lengths)], lengths
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)]
        )

    def _look_up(self, words: list[bytes]) -> Ragged:
        packed = list(map(self._cache.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indexes = cache_misses[start : start + _WORDS_PER_CALL]
            encoded = self._tokenize(
                [words[index].decode() for index in indexes]
            ).to_binary()
            for index, ids in zip(indexes, encoded.to_numpy(zero_copy_only=False)):
                packed[index] = ids
                if len(words[index]) <= _CACHED_WORD_BYTES:
                    self._cache[words[index]] = ids
        if len(self._cache) > _CACHED_WORDS:
            # Evict the newest entries, since the words seen last tend to be the rarest.
            while len(self._cache) > 0.8 * _CACHED_WORDS:
                self._cache.popitem()
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return Ragged.of_lengths(np.frombuffer(b"".join(packed), "<u4"), lengths)


@lru_cache(maxsize=1)
def load_encoder(file: str) -> Encoder:
    """Return the worker's encoder, whose cache is reused across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(file)


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets at which texts can be split, including their starts and ends."""
    data = texts.values
    ends_visible = (data > 0x20) & (data != 0x7F)
    non_ascii = np.flatnonzero(data >= 0x80)
    ends_visible[non_ascii] = ~_IS_UNICODE_SPACE_END[data[non_ascii - 1]]
    lowercased = data | 0x20
    is_alpha = (lowercased >= ord("a")) & (lowercased <= ord("z"))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & is_space(data[1:])
    is_boundary[1:-1] |= is_alpha[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[2:-1] |= ends_visible[:-2] & (data[1:-1] == ord("\n")) & is_alpha[2:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
