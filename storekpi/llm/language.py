"""Language identification that combines a document's text with its source metadata.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the corpus itself, with each document's vote based on its
text alone. A host's votes are smoothed towards those of its domain, the domain's towards those of
its domain suffix, and the suffix's towards the corpus. A document's own vote is excluded from its
prior (leave-one-out), so that its text is not counted twice.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract,
    when,
    zeroifnull,
    zip_with,
)

from storekpi.llm.frames import PassthroughColumns, text_or_empty
from storekpi.llm.language_model import UNDETERMINED, TextModel
from storekpi.operators.joins import join_dimension
from storekpi.sources.folders import materialize
from storekpi.sources.literals import literal_column

_RESULT_COLUMNS = ("language", "confidence", "kept")

# Ordered from coarsest to finest.
_HOST_LEVELS = ("suffix", "domain", "host")

# Prior probability that a declared language is correct, before it is updated from the corpus.
_DECLARATION_TRUST = 0.9

# A suffix is the TLD, or a generic second-level label plus a country-code TLD (e.g. co.uk).
_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"


def declared_language(html: Column) -> Column:
    """Extract the primary language from the `html` tag's `lang` or `xml:lang`, or "" if absent."""
    pattern = r"""(?i)<html(?=\s)[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    return lower(regexp_extract(html, pattern, 1))


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase hostname, without user info or port, or "" if absent."""
    return lower(
        regexp_extract(url, r"^\s*(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])", 1)
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    host: Column | None = None,
    declared: Column | None = None,
    keep: Sequence[str] | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.65,
    smoothing: float = 5.0,
) -> DataFrame:
    """Return the `keep` columns (all by default) plus `language`, `confidence` and `kept`.

    `language` is the most probable language of the full `text`, and `confidence` its probability.
    `kept` is true if the confidence is at least `min_confidence` and the language is in `wanted`,
    which defaults to all of the model's languages. At each level, the parent group's prior has the
    weight of `smoothing` documents. `host` may be any source identifier, with or without dots.

    A text without letters, including a null or empty one, is "und" with confidence 0. A text that
    resembles no known language is also "und". Neither is kept. Null or unknown declared languages
    are ignored, and null hosts are grouped as one host. Ties are broken alphabetically. Every row
    is scored and contributes a vote, including duplicates. Input columns with the same name as a
    result column are overwritten. Empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs, keep, _RESULT_COLUMNS)
    labels = lit([*model.languages, UNDETERMINED])
    num_classes = len(model.languages) + 1
    host, declared = [
        lit("") if c is None else text_or_empty(c) for c in (host, declared)
    ]
    features = docs.select(
        *passthrough.hide(),
        host.alias("host"),
        array_position(labels, declared).cast("int").alias("declared"),
        "text",
    )
    # Safe to broadcast: the model has a fixed bucket count and a bounded number of languages.
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    fields = "has_letters boolean, vote array<double>"
    scored, rows = passthrough.measure_texts(
        features, lambda texts: model_bc.value.vote(texts), fields
    )

    votes = materialize(
        scored.where("has_letters")
        .groupBy("host", "declared")
        .agg(_sum_elementwise("vote", num_classes))
    )
    declaration_votes = np.zeros((num_classes + 1, num_classes))
    for position, vote in (
        votes.groupBy("declared").agg(_sum_elementwise("vote", num_classes)).collect()
    ):
        declaration_votes[position] = vote

    corpus_votes = lit(declaration_votes.sum(axis=0).tolist())
    prior = lit([1 / num_classes] * num_classes)
    for group_votes in (
        corpus_votes,
        *[col(f"{level}_votes") for level in _HOST_LEVELS],
    ):
        prior = _smooth_vote_shares(group_votes, prior, smoothing)
    likelihoods = _declaration_likelihoods(declaration_votes, smoothing).tolist()
    declared_likelihood = literal_column(likelihoods, "array<array<double>>")[
        col("declared")
    ]
    joint = zip_with(zip_with("vote", prior, _multiply), declared_likelihood, _multiply)

    # Unlike a projection, a generator is evaluated once however often a later filter references it.
    rows = join_dimension(
        rows,
        materialize(_aggregate_host_votes(votes, num_classes)),
        "host",
        "left",
        scored,
    ).select(
        *passthrough.aliases,
        explode(array(when(col("has_letters"), joint))).alias("joint"),
    )
    prediction = element_at(
        labels, array_position("joint", array_max("joint")).cast("int")
    )
    language = coalesce(prediction, lit(UNDETERMINED))
    confidence = zeroifnull(array_max("joint") / _array_sum(col("joint")))
    is_target_language = language.isin(
        list(model.languages if wanted is None else wanted)
    )
    return rows.select(
        *passthrough.restore(),
        language.alias("language"),
        confidence.alias("confidence"),
        (is_target_language & (confidence >= min_confidence)).alias("kept"),
    )


def _aggregate_host_votes(votes: DataFrame, num_classes: int) -> DataFrame:
    """Return each host with its vote totals at the host, domain and suffix levels."""
    domain = regexp_extract("host", rf"(?:^|\.)([^.]+\.{_DOMAIN_SUFFIX_PATTERN})", 1)
    with_levels = votes.withColumns(
        {
            "suffix": regexp_extract("host", rf"\.({_DOMAIN_SUFFIX_PATTERN})", 1),
            "domain": when(domain != "", domain).otherwise(col("host")),
        }
    )

    def sum_votes(*keys: str) -> DataFrame:
        return with_levels.groupBy(*keys).agg(
            _sum_elementwise("vote", num_classes).alias(f"{keys[-1]}_votes")
        )

    # Each join has its own shuffle on both sides, so adaptive execution can split a skewed suffix.
    hosts = sum_votes(*_HOST_LEVELS).join(
        sum_votes("suffix", "domain").drop("suffix"), "domain"
    )
    return hosts.join(materialize(sum_votes("suffix")), "suffix").drop(
        "suffix", "domain"
    )


def _declaration_likelihoods(
    declaration_votes: np.ndarray, smoothing: float
) -> np.ndarray:
    """Estimate P(declared | language), one row per declaration. Row 0 (undeclared) is uniform."""
    counts = declaration_votes[1:]
    num_classes = len(counts)
    prior = (
        _DECLARATION_TRUST * np.eye(num_classes)
        + (1 - _DECLARATION_TRUST) / num_classes
    )
    return np.vstack(
        [
            np.ones(num_classes),
            (counts + smoothing * prior) / (counts.sum(0) + smoothing),
        ]
    )


def _sum_elementwise(column: str, size: int) -> Column:
    return array(*[F.sum(col(column)[index]) for index in range(size)]).alias(column)


def _smooth_vote_shares(votes: Column, prior: Column, smoothing: float) -> Column:
    """Return a group's leave-one-out vote shares, with `smoothing` pseudo-counts from `prior`."""
    counts = zip_with(votes, "vote", lambda total, own: greatest(total - own, lit(0.0)))
    scales = array_repeat(1 / (_array_sum(counts) + smoothing), F.size(votes))
    return zip_with(
        zip_with(counts, prior, lambda n, p: n + smoothing * p), scales, _multiply
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _multiply(left: Column, right: Column) -> Column:
    return left * right
