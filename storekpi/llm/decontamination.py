"""Detect benchmark items in training documents, even when their passages are reordered.

Every tile starts with a seed: an n-gram of `min_match` words that both sides share. A single pass
over the corpus reduces each document to the words in seeds that pass a Bloom filter built from the
benchmark. Those seeds are joined with the benchmark's, and pairs that share enough of them go
through greedy string tiling. No text is shuffled, and neither filtering step can drop a pair that
meets the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from storekpi.llm.frames import PassthroughColumns
from storekpi.llm.ragged import (
    Ragged,
    covered_by_windows,
    hash_windows,
    hash_words,
    is_letter,
    mix64,
)
from storekpi.llm.string_tiling import greedy_tiles
from storekpi.llm.tasks import Batches, Columns, map_batches, map_texts
from storekpi.operators.joins import join_dimension
from storekpi.sources.folders import materialize

# Punctuation and spaces from Latin-1, the General Punctuation block and CJK text.
_UNICODE_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# Seeds that occur more often than this in the benchmark are pruned from the join where possible.
_COMMON_SEED_THRESHOLD = 8

_OVERLAPS_SCHEMA = (
    "doc_id bigint, version bigint, item_id bigint, coverage double,"
    " tiles array<struct<doc_start: bigint, item_start: bigint, length: bigint>>"
)
_RESULT_COLUMNS = ("contaminated", "n_items", "item_id", "coverage")


@dataclass(frozen=True)
class SeedBloomFilter:
    """A Bloom filter capped at 32 MB. Saturation only lets more false positives into the join."""

    words: np.ndarray

    BITS_PER_SEED = 64
    MOST_BITS = 1 << 28
    SHIFTS = (0, 12, 24, 36)

    @classmethod
    def of(cls, seeds: DataFrame) -> SeedBloomFilter:
        n_bits = min(cls.MOST_BITS, cls.BITS_PER_SEED << seeds.count().bit_length())
        probes = ", ".join(
            f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}" for shift in cls.SHIFTS
        )
        nonzero_words = (
            seeds.selectExpr(f"explode(array({probes})) AS bit")
            .groupBy(expr("bit div 64 AS word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def find(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indexes of the seeds that may be in the filter."""
        hits = np.arange(len(seeds))
        for shift in self.SHIFTS:
            bit = (seeds[hits] >> shift).view(np.int64) & (64 * len(self.words) - 1)
            hits = hits[(self.words[bit >> 6] >> (bit & 63)) & 1 == 1]
        return hits


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Return document-item pairs whose tiles cover at least `threshold` of the item's words.

    Words are lowercased alphanumeric runs from the full `text` of both tables, and a tile has at
    least `min_match` of them. Returns `doc_id`, `version` (a text hash that distinguishes rows
    with the same id), `item_id`, `coverage`, and `tiles` with word offsets.

    Text that is null, empty or shorter than a tile matches nothing. Null ids are treated like any
    other id, and duplicate rows count once. Other columns are ignored. The result is empty if
    either table is empty.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be positive, and threshold above 0 and at most 1"
        )
    items = map_texts(
        benchmark.select(col("item_id").cast("bigint"), "text").distinct(),
        partial(_extract_item_features, min_match),
        "pattern array<bigint>, seeds array<bigint>",
    )
    items = materialize(items.withColumn("item", monotonically_increasing_id()))
    seeds = items.selectExpr(
        "item", "size(pattern) AS words", "posexplode(seeds) AS (place, seed)"
    )

    seed_filter = docs.sparkSession.sparkContext.broadcast(SeedBloomFilter.of(seeds))
    excerpts = map_texts(
        docs.select(*_document_key_columns(), "text"),
        lambda texts: _extract_candidate_tokens(seed_filter.value, min_match, texts),
        "tokens array<bigint>, places array<bigint>, seeds array<bigint>",
    )
    excerpts = excerpts.where("size(seeds) > 0").withColumn(
        "excerpt", monotonically_increasing_id()
    )
    excerpts = materialize(excerpts)

    doc_seeds = excerpts.select(
        "excerpt", explode(array_distinct("seeds")).alias("seed")
    )
    candidates = (
        join_dimension(
            doc_seeds,
            materialize(_build_seed_index(seeds, min_match, threshold)),
            "seed",
        )
        .groupBy("excerpt", "item")
        .agg(
            expr(
                f"(max(unindexed) + {min_match} * sum(places)) / max(words) AS at_most"
            )
        )
        .where(col("at_most") >= threshold)
    )
    pairs = join_dimension(materialize(candidates), items.drop("seeds"), "item")
    pairs = pairs.join(excerpts.drop("seeds"), "excerpt")
    overlaps = map_batches(pairs, partial(_tile_batches, min_match), _OVERLAPS_SCHEMA)
    return overlaps.where(col("coverage") >= threshold).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] | None = None, **kwargs
) -> DataFrame:
    """Return each row's `keep` columns (default: all) with a summary of its `find_overlaps` matches.

    Adds `contaminated`, `n_items`, and the `item_id` and `coverage` of the item with the highest
    coverage, breaking ties by lowest id. The last two are null for clean rows. Input columns with
    these names are replaced.
    """
    best = F.min(struct((-col("coverage")).alias("rank"), "item_id", "coverage")).alias(
        "best"
    )
    keys = ["version", struct("doc_id").alias("doc")]
    summaries = materialize(
        find_overlaps(docs, benchmark, **kwargs)
        .groupBy(*keys)
        .agg(best, count("*").alias("n"))
    )
    passthrough = PassthroughColumns(docs, keep, _RESULT_COLUMNS)
    df = docs.select(*passthrough.hide(), *_document_key_columns()).select(
        *passthrough.aliases, *keys
    )
    return df.join(summaries, ["version", "doc"], "left").select(
        *passthrough.restore(),
        isnotnull("n").alias("contaminated"),
        zeroifnull("n").alias("n_items"),
        "best.item_id",
        "best.coverage",
    )


def _document_key_columns() -> list[Column]:
    return [col("doc_id").cast("bigint"), xxhash64("text").alias("version")]


def _build_seed_index(seeds: DataFrame, min_match: int, threshold: float) -> DataFrame:
    """Build an inverted index from seeds to items, with per-item occurrence counts in `places`.

    Common phrases would pair many items with many documents, so an item's frequent seeds are
    pruned as long as the `unindexed` words they can cover stay below the threshold.
    """
    by_frequency = Window.partitionBy("item").orderBy(desc("count"), "place")
    gap = col("place") - lag("place").over(by_frequency)
    covered = F.sum(least(F.abs(gap), lit(min_match))).over(by_frequency)
    is_pruned = (col("count") > _COMMON_SEED_THRESHOLD) & (
        col("covered") / col("words") < threshold
    )
    unindexed = F.max(when(is_pruned, col("covered")).otherwise(0))
    return (
        seeds.join(materialize(seeds.groupBy("seed").count()), "seed")
        .withColumn("covered", covered)
        .withColumn("unindexed", unindexed.over(Window.partitionBy("item")))
        .where(~is_pruned)
        .groupBy("item", "words", "unindexed", "seed")
        .agg(count("*").alias("places"))
    )


def _hash_alphanumeric_words(texts: pa.Array) -> Ragged:
    data = Ragged.of_texts(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_SEPARATORS, " ")
    )
    is_digit = (data.values >= ord("0")) & (data.values <= ord("9"))
    return hash_words(data, is_letter(data.values) | is_digit)


def _extract_item_features(min_match: int, texts: pa.Array) -> Columns:
    words = _hash_alphanumeric_words(texts)
    seeds, _ = hash_windows(words, min_match)
    return {
        "pattern": words.to_lists(),
        "seeds": Ragged(mix64(seeds.values), seeds.offsets).to_lists(),
    }


def _extract_candidate_tokens(
    seed_filter: SeedBloomFilter, min_match: int, texts: pa.Array
) -> Columns:
    """Extract the words in candidate seeds, with a 0 sentinel after each run so no tile spans a gap."""
    words = _hash_alphanumeric_words(texts)
    windows, starts = hash_windows(words, min_match)
    seeds = mix64(windows.values)
    hits = seed_filter.find(seeds)
    covered = covered_by_windows(starts[hits], min_match, len(words.values))
    indexes = np.flatnonzero(covered | np.roll(covered, 1))
    tokens = Ragged(
        words.values[indexes] * covered[indexes], indexes.searchsorted(words.offsets)
    )
    return {
        "tokens": tokens.to_lists(),
        "places": Ragged(
            indexes - words.offsets[tokens.owners], tokens.offsets
        ).to_lists(),
        "seeds": Ragged(seeds[hits], hits.searchsorted(windows.offsets)).to_lists(),
    }


def _tile_batches(min_match: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        coverages, tilings = [], []
        for row in zip(batch["pattern"], batch["tokens"], batch["places"]):
            pattern, tokens, positions = [cell.values.to_numpy() for cell in row]
            tiles = greedy_tiles(
                pattern.view(np.uint64), tokens.view(np.uint64), min_match
            )
            coverages.append(sum(tile.length for tile in tiles) / len(pattern))
            tilings.append(sorted((positions[t], p, length) for p, t, length in tiles))
        key_columns = {name: batch[name] for name in ("doc_id", "version", "item_id")}
        yield {**key_columns, "coverage": coverages, "tiles": tilings}
