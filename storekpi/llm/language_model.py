"""A naive Bayes language classifier over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from storekpi.llm.frames import unit_hash
from storekpi.llm.ragged import Ragged, is_letter
from storekpi.llm.tasks import Batches, Columns, map_batches, text_slices
from storekpi.sources.literals import create_literal_table

# Language code for a text that matches none of the model's languages.
UNDETERMINED = "und"

MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS

# Smoothing weight: the expected fraction of a language's trigrams that were unseen in training.
_NOVELTY = 0.01

# Once a language has this many examples, a trigram found in only one is treated as label noise.
_EXAMPLES_TO_OUTVOTE = 10

# Each byte appears in three overlapping trigrams, so trigrams are far from independent.
_OVERLAP = 3

# Lookup table that maps letter bytes to themselves and all other bytes to 0, a word boundary.
_LETTERS_ONLY = np.where(is_letter(np.arange(256)), np.arange(256), 0).astype(np.uint8)


@dataclass(frozen=True)
class TextModel:
    """Trigram log-likelihood ratios for each of `languages`, relative to a uniform distribution."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, rows_per_language: int = 2000) -> TextModel:
        """Train on the full `text` of about `rows_per_language` sampled rows per `lang`.

        Rows without a language or letters are ignored; if no rows remain, the model has no
        languages. Raises `ValueError` if there are more than `MAX_LANGUAGES` distinct labels.
        """
        rows = labelled.select("lang", "text").where(col("lang") != UNDETERMINED)
        row_counts = rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        if len(row_counts) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
        fractions = [
            (language, rows_per_language / count) for language, count in row_counts
        ]
        fractions = create_literal_table(
            labelled.sparkSession, fractions, "lang string, share double"
        )
        sample = rows.join(broadcast(fractions), "lang").where(
            unit_hash("text") < col("share")
        )

        schema = "lang string, bucket int, n bigint, texts bigint"
        # At most one row per language and bucket is collected to the driver.
        totals = (
            map_batches(sample.drop("share").distinct(), _count_trigrams, schema)
            .groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
            .toArrow()
        )
        languages, lang_idx = np.unique(totals["lang"].to_numpy(), return_inverse=True)
        counts, doc_freq = tables = np.zeros((2, len(languages), _BUCKETS), np.float32)
        tables[:, lang_idx, totals["bucket"].to_numpy()] = totals["n"], totals["texts"]
        counts[
            (doc_freq == 1)
            & (doc_freq.max(axis=1, keepdims=True) >= _EXAMPLES_TO_OUTVOTE)
        ] = 0
        odds = _NOVELTY + (1 - _NOVELTY) * _BUCKETS * counts / counts.sum(
            axis=1, keepdims=True
        )
        return cls(tuple(languages), np.log(odds) / _OVERLAP)

    def vote(self, texts: pa.Array) -> Columns:
        """Return each text's `has_letters` flag and `vote`, its likelihoods normalized to sum to 1.

        The last entry is for `UNDETERMINED`, under which all trigrams are equally likely.
        """
        trigrams = _hash_trigrams(texts)
        buckets = trigrams.values.astype(np.intp)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for lang_idx, log_odds in enumerate(self.log_odds):
            scores[:, lang_idx] = trigrams.sums(log_odds.take(buckets), np.float64)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        probs = odds / odds.sum(axis=1, keepdims=True)
        votes = Ragged.of_lengths(probs.ravel(), np.full(len(texts), probs.shape[1]))
        return {"has_letters": trigrams.lengths > 0, "vote": votes.to_lists()}


def _hash_trigrams(texts: pa.Array) -> Ragged:
    """Return the hash bucket of the trigram centred on each lowercased letter byte."""
    text_bytes = Ragged.of_texts(pc.utf8_lower(texts))
    letters = _LETTERS_ONLY.take(text_bytes.values)
    prev_bytes, next_bytes = np.zeros((2, len(letters) + 1), np.uint32)
    prev_bytes[1:], next_bytes[:-1] = letters, letters
    prev_bytes[text_bytes.offsets] = next_bytes[text_bytes.offsets] = 0
    codes = (prev_bytes[:-1] << 16) | (next_bytes[1:] << 8) | letters
    buckets = (codes * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    return Ragged(buckets, text_bytes.offsets).where(letters > 0)


def _count_trigrams(batches: Batches) -> Iterator[Columns]:
    for batch in text_slices(batches):
        labels = batch["lang"].dictionary_encode()
        trigrams = _hash_trigrams(batch["text"])
        doc_keys, counts = np.unique_counts(
            trigrams.owners * _BUCKETS + trigrams.values
        )
        doc_idx, buckets = np.divmod(doc_keys, _BUCKETS)
        lang_keys = labels.indices.to_numpy()[doc_idx] * _BUCKETS + buckets
        lang_keys, key_idx, doc_freq = np.unique(
            lang_keys, return_inverse=True, return_counts=True
        )
        yield {
            "lang": labels.dictionary.take(lang_keys // _BUCKETS),
            "bucket": lang_keys % _BUCKETS,
            "n": np.bincount(key_idx, counts).astype(np.int64),
            "texts": doc_freq,
        }
