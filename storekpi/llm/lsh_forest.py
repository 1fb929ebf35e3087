"""An LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures.

Each tree assigns a document a label built from MinHash values. The sorted labels form the tree's
prefix trie, where every node is a contiguous range. Similar documents share long prefixes, so the
search starts at the leaves and shortens the prefix until it meets the target recall on this corpus.

A label is a 64-bit integer. No prefix shorter than `root_depth` is ever needed, so those leading
MinHash values and the tree index are hashed into the high bits. Each deeper level adds one digit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, shiftright

from storekpi.llm.ragged import Ragged, mix64
from storekpi.llm.tasks import Batches, Columns, map_batches
from storekpi.session import get_shuffle_partitions
from storekpi.sources.folders import materialize

_DIGITS = 4
_DIGIT_BITS = 4
_DIGIT_COLLISION_PROBABILITY = 0.5**_DIGIT_BITS
_MAX_ROOT_DEPTH = 16

# Assume this many unobserved pairs exactly at the threshold (the statistical rule of three).
_UNSEEN_PAIRS = 3


@dataclass(frozen=True)
class LshForest:
    """Finds pairs with a Jaccard similarity of at least `threshold`, at the target `recall`."""

    threshold: float = 0.8
    recall: float = 0.999999
    trees: int = 32

    def __post_init__(self):
        if self.trees < 2 or (1 - self.threshold) ** self.trees > 1 - self.recall:
            raise ValueError(
                "The forest needs more trees to reach this recall at this threshold"
            )

    @property
    def root_depth(self) -> int:
        """The longest prefix that meets the target recall even if all pairs are at the threshold."""
        return max(
            depth
            for depth in range(1, _MAX_ROOT_DEPTH + 1)
            if (1 - self.threshold**depth) ** self.trees <= 1 - self.recall
        )

    @property
    def leaf_depth(self) -> int:
        return self.root_depth + _DIGITS

    def labels(self, shingles: Ragged) -> Ragged:
        """Compute each document's label in every tree. Documents without shingles get no labels."""
        has_shingles = shingles.lengths > 0
        starts = shingles.offsets[:-1][has_shingles]
        # Multiplying by an odd number permutes the odd 32-bit integers.
        values = (shingles.values >> 32).astype(np.uint32) | 1
        seeds = np.arange(1, self.leaf_depth * self.trees + 1, dtype=np.uint64)
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in mix64(seeds).astype(np.uint32) | 1
        ]
        levels = np.array(minhashes, np.uint64).reshape(
            self.leaf_depth, self.trees, len(starts)
        )

        labels = mix64(seeds[: self.trees, None])
        for level in levels[: self.root_depth]:
            labels = mix64(labels + level)
        for level in levels[self.root_depth :]:
            labels = (labels << _DIGIT_BITS) | (mix64(level) >> (64 - _DIGIT_BITS))
        return Ragged.of_lengths(labels.T.ravel(), self.trees * has_shingles)

    def plant(self, signatures: DataFrame) -> DataFrame:
        """Build the tries by sorting each `doc_id`'s `labels`, pruning those with no shared root.

        Returns `doc_id`, `label` and `reach`, an upper bound on the label's longest shared prefix.
        Range partitioning spreads a skewed node across tasks in proportion to its size.
        """
        entries = (
            signatures.select("doc_id", explode("labels").alias("label"))
            .repartitionByRange(
                get_shuffle_partitions(signatures.sparkSession), "label", "doc_id"
            )
            .sortWithinPartitions("label")
        )
        schema = "doc_id bigint, label bigint, reach tinyint"
        return materialize(map_batches(entries, self._prune, schema))

    def nodes(self, tries: DataFrame, depth: int) -> DataFrame:
        """Return each `doc_id` with the `node`s at `depth` it may share with other documents."""
        node = shiftright("label", _DIGIT_BITS * (self.leaf_depth - depth))
        return tries.where(col("reach") >= depth).select("doc_id", node.alias("node"))

    def choose_depth(self, tries: DataFrame, signatures: DataFrame) -> int:
        """Return the greatest prefix depth whose estimated recall meets the target."""
        similarities, pair_counts = self._survey(tries, signatures)
        depth = self.leaf_depth
        while depth > self.root_depth:
            miss_probs = (1 - self._match_chance(similarities, depth)) ** self.trees
            if np.average(miss_probs, weights=pair_counts) <= 1 - self.recall:
                break
            depth -= 1
        return depth

    def _match_chance(self, similarity: np.ndarray, depth: int) -> np.ndarray:
        """Return the probability that two documents share a `depth`-level prefix in one tree."""
        digit_match_prob = similarity + (1 - similarity) * _DIGIT_COLLISION_PROBABILITY
        return similarity**self.root_depth * digit_match_prob ** (
            depth - self.root_depth
        )

    def _survey(
        self, tries: DataFrame, signatures: DataFrame
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the number of pairs in the corpus for each similarity at or above the threshold.

        One pair is sampled per shared leaf, and its similarity is estimated from its labels in the
        other trees. Leaves are weighted by document count rather than pair count, so that large
        groups do not dominate small ones.
        """
        samples = (
            self.nodes(tries, self.leaf_depth)
            .groupBy("node")
            .agg(
                expr("min(doc_id) AS a"),
                expr("max(doc_id) AS b"),
                expr("count(*) AS n"),
            )
            .where("n > 1")
            .groupBy("a", "b")
            .agg(expr("sum(n - 1) AS weight"))
        )
        for side in "ab":
            samples = samples.join(
                signatures.selectExpr(f"doc_id {side}", f"labels of_{side}"), side
            )
        masks = [
            ((1 << _DIGIT_BITS) - 1) << (_DIGIT_BITS * digit)
            for digit in range(_DIGITS)
        ]
        diff_sql = " + ".join(f"int((x ^ y) & {mask} <> 0)" for mask in masks)
        hamming = expr(
            f"reduce(zip_with(of_a, of_b, (x, y) -> {diff_sql}), 0, (m, n) -> m + n)"
        )
        histogram = samples.groupBy(hamming).sum("weight").collect()

        distances, weights = np.array(histogram, float).reshape(-1, 2).T
        similarities = 1 - distances / (
            _DIGITS * (self.trees - 1) * (1 - _DIGIT_COLLISION_PROBABILITY)
        )
        meets_threshold = similarities >= self.threshold
        similarities = similarities[meets_threshold]
        weights = weights[meets_threshold]
        pair_counts = weights / (
            self.trees * self._match_chance(similarities, self.leaf_depth)
        )
        return np.append(similarities, self.threshold), np.append(
            pair_counts, _UNSEEN_PAIRS
        )

    def _prune(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            diff_bits = (labels[1:] ^ labels[:-1]).view(np.uint64)
            matched = sum(
                diff_bits >> (_DIGIT_BITS * height) == 0
                for height in range(_DIGITS + 1)
            )
            # The first and last labels may fully match their neighbours in adjacent batches.
            prefix_lens = np.pad(
                matched + self.root_depth - 1, 1, constant_values=self.leaf_depth
            )
            max_depth = np.maximum(prefix_lens[:-1], prefix_lens[1:])
            mask = max_depth >= self.root_depth
            yield {
                "doc_id": batch["doc_id"].filter(mask),
                "label": labels[mask],
                "reach": max_depth[mask],
            }
