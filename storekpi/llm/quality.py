"""Document quality filters with adaptive thresholds per language and source.

Each metric is summarised in one quantile sketch per language and source. A document is rejected
if a metric is an outlier relative to its group's quartiles. Symbol-heavy sources therefore keep
their typical documents, and clean sources lose nothing to a fixed percentile cutoff.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    greatest,
    inline,
    lit,
    size,
    struct,
    to_json,
    when,
)

from storekpi.llm import quantile_sketch
from storekpi.llm.frames import PassthroughColumns
from storekpi.llm.ragged import (
    Ragged,
    covered_by_windows,
    find_runs,
    hash_spans,
    hash_windows,
    is_letter,
    is_space,
    mix64,
)
from storekpi.llm.tasks import Columns
from storekpi.operators.joins import join_dimension
from storekpi.sources.folders import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


class QualityRule(NamedTuple):
    """A metric, defined as a SQL expression over the count columns, and which bounds apply to it.

    `least_spread` is a floor on a group's interquartile range (IQR). It matters, for example,
    when a metric is 0 in most documents.
    """

    name: str
    measure: str
    least_spread: float
    has_lower: bool = False
    has_upper: bool = True


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.6, has_lower=True),
    QualityRule("symbols", "n_symbols / n_words", 0.03),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", 0.15),
    QualityRule("doubled_words", "n_doubled_words / n_words", 0.06),
    QualityRule(
        "letters", "n_letters / word_chars", 0.1, has_lower=True, has_upper=False
    ),
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_doubled_words",
)
_RESULT_COLUMNS = ("base_failed", "kept", "failed_rules")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def evaluate_quality(
    docs: DataFrame,
    keep: Sequence[str] | None = None,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Return the `keep` columns (default: all) with `COUNT_COLUMNS` and the quality results.

    Counts cover the full `text`. Words are delimited by ASCII whitespace. `n_lines` counts
    non-blank lines, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts
    words covered by 8-grams that occur more than once, and `n_doubled_words` counts words equal to
    the previous word. Non-ASCII characters count as letters.

    `base_failed` flags documents with fewer than 20 words or over 30% repeated words, including
    all null or empty texts. The remaining documents determine the thresholds for their `lang` and
    `source`: `iqr_multiplier` IQRs beyond the quartiles. A group with fewer than `min_group_size`
    documents falls back to the merged sketch of its language, then of the corpus. `failed_rules`
    lists the violated rules, and `kept` is true if all checks passed.

    Rows are not deduplicated before evaluation or computing thresholds. A null language or source
    forms its own group. Result columns overwrite input columns of the same name. Empty input
    produces empty output.
    """
    passthrough = PassthroughColumns(docs, keep, COUNT_COLUMNS + _RESULT_COLUMNS)
    texts = docs.select(
        *passthrough.hide(),
        to_json(array("lang")).alias("language"),
        to_json(array("lang", "source")).alias("group"),
        "text",
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    counts_schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    counts_df, docs_with_counts = [
        df.withColumn("base_failed", expr(base_failed))
        for df in passthrough.measure_texts(texts, count_features, counts_schema)
    ]

    thresholds = materialize(
        _compute_thresholds(counts_df, rules, iqr_multiplier, min_group_size)
    )
    violations = [
        when(~_is_within_limits(rule, col("limits")[rule.name]), rule.name)
        for rule in rules
    ]
    return (
        join_dimension(docs_with_counts, thresholds, "group", "left", raw=counts_df)
        .withColumn("failed_rules", array_compact(array(*violations)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .select(*passthrough.restore(), *COUNT_COLUMNS, *_RESULT_COLUMNS)
    )


def count_features(texts: pa.Array) -> Columns:
    """Compute `COUNT_COLUMNS` for a batch of texts."""
    data = Ragged.of_texts(texts)
    space_mask = is_space(data.values)
    starts, ends = find_runs(data, ~space_mask)
    words = Ragged(hash_spans(data.values, starts.values, ends), starts.offsets)
    continuation_bytes = data.lengths - pc.utf8_length(texts).fill_null(0).to_numpy()

    line_starts, line_ends = find_runs(data, data.values != ord("\n"))
    count_words_before = starts.values.searchsorted
    has_word = count_words_before(line_ends) > count_words_before(line_starts.values)
    lines = Ragged(
        hash_spans(data.values, line_starts.values, line_ends), line_starts.offsets
    )
    lines = lines.where(has_word)
    is_duplicate_line = np.ones(len(lines.values), bool)
    is_duplicate_line[np.unique(_salt_hashes_by_row(lines), return_index=True)[1]] = (
        False
    )

    windows, window_starts = hash_windows(words, REPEAT_WINDOW)
    repeat_starts = window_starts[_is_duplicated(_salt_hashes_by_row(windows))]
    return {
        "n_words": words.lengths,
        "word_chars": words.sums(ends - starts.values) - continuation_bytes,
        "n_symbols": np.diff(
            np.flatnonzero(_IS_SYMBOL[data.values]).searchsorted(data.offsets)
        ),
        "n_dup_lines": lines.sums(is_duplicate_line),
        "n_repeat_words": words.sums(
            covered_by_windows(repeat_starts, REPEAT_WINDOW, len(ends))
        ),
        "n_lines": lines.lengths,
        "n_letters": data.sums(is_letter(data.values)) - continuation_bytes,
        "n_doubled_words": words.sums(
            np.diff(_salt_hashes_by_row(words), prepend=np.uint64(0)) == 0
        ),
    }


def _rule_metric(rule: QualityRule) -> Column:
    return when(~col("base_failed"), expr(rule.measure).cast("double"))


def _is_within_limits(rule: QualityRule, limits: Column) -> Column:
    return _rule_metric(rule).between(limits["lower"], limits["upper"])


def _compute_thresholds(
    counts_df: DataFrame,
    rules: Sequence[QualityRule],
    iqr_multiplier: float,
    min_group_size: int,
) -> DataFrame:
    """Return one row per `group`, with each rule's `lower` and `upper` bound in `limits`."""
    metrics = [
        struct(lit(r.name).alias("rule"), _rule_metric(r).alias("value")) for r in rules
    ]
    metrics_df = counts_df.select("language", "group", inline(array(*metrics)))
    keys = ["rule", "language", "group"]
    # Also roll each sketch up to the language and corpus levels, identified by empty keys.
    rollup_expr = (
        "stack(3, language, `group`, language, '', '', '') AS (language, `group`)"
    )
    sketches = quantile_sketch.build_sketches(metrics_df, keys, "value")
    merged = quantile_sketch.merge(
        sketches.selectExpr("rule", "bucket", "weight", rollup_expr), keys
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged, keys, {"low": 0.25, "high": 0.75}
    )

    def aggregate_limits(rule: QualityRule) -> Column:
        margin = iqr_multiplier * greatest(
            col("high") - col("low"), lit(rule.least_spread)
        )
        lower = col("low") - margin if rule.has_lower else lit(-np.inf)
        upper = col("high") + margin if rule.has_upper else lit(np.inf)
        limits = struct(lower.alias("lower"), upper.alias("upper"))
        return F.max(when(col("rule") == rule.name, limits)).alias(rule.name)

    limits_by_scope = materialize(
        quartiles.groupBy("language", "group").agg(
            (F.min("weight") >= min_group_size).alias("is_large"),
            struct(*map(aggregate_limits, rules)).alias("limits"),
        )
    )
    language_limits = limits_by_scope.where("`group` = '' AND is_large").selectExpr(
        "language", "limits wider"
    )
    corpus_limits = limits_by_scope.where("language = ''").select("limits")
    return (
        join_dimension(
            limits_by_scope.where("`group` <> ''"), language_limits, "language", "left"
        )
        .withColumn("widest", corpus_limits.scalar())
        .selectExpr(
            "`group`", "if(is_large, limits, coalesce(wider, widest)) AS limits"
        )
    )


def _salt_hashes_by_row(hashes: Ragged) -> np.ndarray:
    """Add a per-row salt so that hashes match only within the same row."""
    salts = mix64(np.arange(len(hashes.lengths), dtype=np.uint64))
    return hashes.values + np.repeat(salts, hashes.lengths)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return pc.is_in(pa.array(values), pa.array(duplicates)).to_numpy(
        zero_copy_only=False
    )
