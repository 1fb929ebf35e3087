"""A self-join of documents on the Jaccard similarity of their word shingles.

Exact duplicates are reduced to one representative, and an LSH forest generates the candidates.
Candidate pairs are never materialized. Instead, documents that share forest nodes are partitioned
into blocks of bounded size and replicated to other blocks with which they share a node. Each
resulting comparison group is compared exactly in one task, and no pair is compared twice.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from storekpi.llm.frames import PassthroughColumns, with_group_first
from storekpi.llm.lsh_forest import LshForest
from storekpi.llm.ragged import Ragged, hash_windows, hash_words, is_space, mix64
from storekpi.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    iter_sorted_groups,
)
from storekpi.operators.components import connected_components
from storekpi.operators.joins import join_dimension
from storekpi.sources.folders import materialize

# A document counts as at least this many shingles, which caps the number of documents per block.
_MIN_WEIGHT = 512

# Shared shingles are counted by multiplying binary matrices of at most this many cells.
_TILE_CELLS = 1 << 21


class _SimilarPairs(NamedTuple):
    """The similar pairs in a comparison group, as indices into its documents."""

    doc_ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


class JaccardJoin:
    """Matches documents whose `width`-word shingle sets meet the forest's similarity threshold.

    Words are obtained by lowercasing the full `text` and splitting on ASCII whitespace. A text
    with fewer than `width` words is one shingle. Null, empty and blank texts match nothing.
    Rows with a null `doc_id` are dropped, and duplicate rows count once. If an id has several
    texts, the one with the smallest hash is used. Other columns are ignored. Empty input produces
    empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        forest: LshForest | None = None,
        width: int = 5,
        block_shingles: int = 1 << 19,
    ):
        self._forest = forest = forest or LshForest()
        self._width = width
        self._docs = docs.where("doc_id IS NOT NULL")
        self._texts = self._docs.selectExpr(
            "bigint(doc_id)", "xxhash64(text) AS version", "text"
        )

        fields = "fingerprint binary, shingles bigint, labels array<bigint>"
        self._signatures = materialize(
            map_texts(self._texts, partial(_compute_signatures, forest, width), fields)
            .groupBy("doc_id")
            .agg(
                expr(
                    "min_by(struct(fingerprint, shingles, labels), version) AS signature"
                )
            )
            .select("doc_id", "signature.*")
        )
        non_empty = self._signatures.where("shingles > 0")
        self._members = materialize(
            with_group_first(non_empty.drop("labels"), "fingerprint", "doc_id").drop(
                "fingerprint"
            )
        )
        representatives = self._members.where("doc_id = first")

        tries = forest.plant(non_empty.join(representatives, "doc_id", "left_semi"))
        self.depth = forest.choose_depth(tries, non_empty)
        self._seats = _plan_comparison_groups(
            forest.nodes(tries, self.depth), representatives, block_shingles
        )

    def members(self) -> DataFrame:
        """Map each `doc_id` to the `representative_id` of the documents with identical words."""
        return self._everyone().selectExpr("doc_id", "first AS representative_id")

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once: `doc_a` < `doc_b`, and `jaccard`."""
        return self._verify(_list_pairs, "doc_a bigint, doc_b bigint, jaccard double")

    def classes(self) -> DataFrame:
        """Return each `doc_id` with its `class_id` and `n_links`.

        A class is a connected component of the match graph, identified by its smallest id.
        `n_links` counts the other documents that match this one, including exact duplicates.
        """
        summaries = materialize(
            self._verify(
                _summarize_matches, "first bigint, links bigint, local_root bigint"
            )
        )
        matched = materialize(
            summaries.groupBy("first").agg(
                expr("sum(links) links"), expr("min(local_root) node")
            )
        )
        # Components are already merged per group, so only documents in several groups add edges.
        edges = summaries.join(matched, "first").select("local_root", "node").distinct()
        roots = matched.join(connected_components(edges), "node", "left")
        return join_dimension(self._everyone(), roots, "first", "left").selectExpr(
            "doc_id",
            "coalesce(root, node, first) AS class_id",
            "copies - 1 + zeroifnull(links) AS n_links",
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping one full row for the smallest id in each class."""
        passthrough = PassthroughColumns(self._docs, None, [])
        version = xxhash64("text").alias("version")
        rows = self._docs.select(
            col("doc_id").cast("bigint"), version, *passthrough.hide()
        )
        return (
            rows.groupBy("doc_id")
            .agg(min_by(struct(*passthrough.aliases), "version").alias("row"))
            .join(
                materialize(self.classes().where("doc_id = class_id")),
                "doc_id",
                "left_semi",
            )
            .select("row.*")
            .select(*passthrough.restore())
        )

    def _everyone(self) -> DataFrame:
        empty_docs = self._signatures.where("shingles = 0").selectExpr(
            "doc_id", "doc_id", "1L"
        )
        return self._members.select("doc_id", "first", "copies").union(empty_docs)

    def _verify(
        self, to_columns: Callable[[_SimilarPairs], Columns], schema: str
    ) -> DataFrame:
        texts = self._texts.groupBy("doc_id").agg(
            min_by("text", "version").alias("text")
        )
        groups = (
            texts.join(self._seats, "doc_id")
            .repartition("meeting")
            .sortWithinPartitions("meeting", "doc_id")
        )
        compare = partial(_find_similar_pairs, self._forest.threshold, self._width)

        def process_partition(batches: Batches) -> Iterator[Columns]:
            return (
                to_columns(compare(group))
                for group in iter_sorted_groups(batches, "meeting")
            )

        return map_batches(groups, process_partition, schema)


def hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Return the 64-bit hashes of each text's shingles, in order and including duplicates."""
    text_bytes = Ragged.of_texts(pc.utf8_lower(texts))
    words = hash_words(text_bytes, ~is_space(text_bytes.values))
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    shingles, _ = hash_windows(
        Ragged.of_lengths(padded, words.lengths + pad_lengths), width
    )
    return Ragged(mix64(shingles.values), shingles.offsets)


def _compute_signatures(forest: LshForest, width: int, texts: pa.Array) -> Columns:
    shingles = hash_shingles(texts, width)
    hash_sums = [
        shingles.sums(hashes, np.uint64)
        for hashes in (shingles.values, mix64(shingles.values))
    ]
    fingerprints = Ragged.of_lengths(
        np.column_stack(hash_sums).ravel(), np.full(len(texts), 2)
    )
    return {
        "fingerprint": fingerprints.to_binary(),
        "shingles": shingles.lengths,
        "labels": forest.labels(shingles).to_lists(),
    }


def _plan_comparison_groups(
    nodes: DataFrame, representatives: DataFrame, capacity: int
) -> DataFrame:
    """Assign each `doc_id` to comparison groups (`meeting`) that pair `host` with `guest` rows.

    A document's blocking key (`cell`) is the smallest id it shares a node with, and a cell above
    `capacity` is split into blocks. Given two blocks, documents from the one in the smaller cell
    are replicated to the other as guests. If the guests also exceed `capacity`, they are salted
    (`lane`), and the hosts are replicated for each salt value. Totals are materialized before
    they are joined back, so that adaptive query execution can split skewed keys.
    """
    node_stats = nodes.groupBy("node").agg(
        expr("min(doc_id) AS cell"), expr("count(*) AS n")
    )
    nodes = materialize(
        nodes.join(materialize(node_stats.where("n > 1").drop("n")), "node")
    )
    weight = greatest("shingles", lit(_MIN_WEIGHT)).alias("weight")
    cells = nodes.groupBy("doc_id").agg(F.min("cell").alias("cell"))
    cells = materialize(
        cells.join(representatives.select("doc_id", "copies", weight), "doc_id")
    )

    def compute_loads(df: DataFrame, key: str) -> DataFrame:
        totals = df.groupBy(key).agg(F.sum("weight").alias("load"))
        return materialize(totals.withColumn("parts", ceil(col("load") / capacity)))

    block = xxhash64("cell", pmod(xxhash64("doc_id"), "parts")).alias("block")
    doc_blocks = cells.join(compute_loads(cells, "cell"), "cell")
    doc_blocks = materialize(
        doc_blocks.select("doc_id", "copies", "weight", "load", block)
    )

    node_docs = nodes.select("doc_id", "node").join(doc_blocks, "doc_id")
    node_blocks = node_docs.selectExpr("node", "struct(load, block) AS host").distinct()
    replicas = materialize(
        node_docs.join(node_blocks, "node")
        .where("struct(load, block) < host")
        .select("doc_id", "copies", "weight", "host.block")
        .distinct()
    )

    replica_loads = compute_loads(replicas, "block")
    guest_rows = replicas.join(replica_loads, "block").selectExpr(
        "doc_id",
        "copies",
        "block",
        "pmod(xxhash64(block, doc_id), parts) AS lane",
        "false AS host",
    )
    host_rows = doc_blocks.join(replica_loads, "block", "left").selectExpr(
        "doc_id",
        "copies",
        "block",
        "explode(sequence(0, nvl(parts, 1) - 1)) lane",
        "true AS host",
    )
    return materialize(
        guest_rows.union(host_rows).selectExpr(
            "doc_id",
            "copies",
            "xxhash64(block, lane) meeting",
            "host",
            "NOT host OR lane = 0 guest",
        )
    )


def _find_similar_pairs(
    threshold: float, width: int, meeting: pa.Table
) -> _SimilarPairs:
    """Return the `host`/`guest` pairs whose exact Jaccard similarity meets the threshold."""
    num_docs = len(meeting)
    is_host = meeting["host"].to_numpy()
    host_idx = np.flatnonzero(is_host)
    guest_idx = np.flatnonzero(meeting["guest"].to_numpy())
    shingles = hash_shingles(meeting["text"].combine_chunks(), width)

    shingle_ids = (
        pa.array(shingles.values)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    keys = np.sort(shingle_ids * num_docs + shingles.owners)
    shingle_ids, doc_idx = np.divmod(keys[np.diff(keys, prepend=-1) > 0], num_docs)
    set_sizes = np.bincount(doc_idx, minlength=num_docs)
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    num_shared = int(is_shared.sum())
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    doc_idx = doc_idx[shared_mask]

    intersections = np.zeros((len(host_idx), len(guest_idx)))
    tile_width = max(1, _TILE_CELLS // num_docs)
    for start in range(0, num_shared, tile_width):
        tile_slice = slice(*col_idx.searchsorted([start, start + tile_width]))
        tile = np.zeros((num_docs, min(tile_width, num_shared - start)), np.float32)
        tile[doc_idx[tile_slice], col_idx[tile_slice] - start] = 1
        intersections += tile[host_idx] @ tile[guest_idx].T

    similarity = intersections / (
        set_sizes[host_idx, None] + set_sizes[guest_idx] - intersections
    )
    is_unique_pair = ~is_host[guest_idx] | (host_idx[:, None] < guest_idx)
    rows, cols = np.nonzero((similarity >= threshold) & is_unique_pair)
    doc_ids = meeting["doc_id"].to_numpy()
    copies = meeting["copies"].to_numpy()
    return _SimilarPairs(
        doc_ids, copies, host_idx[rows], guest_idx[cols], similarity[rows, cols]
    )


def _list_pairs(links: _SimilarPairs) -> Columns:
    return {
        "doc_a": links.doc_ids[np.minimum(links.left, links.right)],
        "doc_b": links.doc_ids[np.maximum(links.left, links.right)],
        "jaccard": links.similarity,
    }


def _summarize_matches(links: _SimilarPairs) -> Columns:
    """Return each matched document's match count and the smallest id in its local component."""
    src = np.append(links.left, links.right)
    dst = np.append(links.right, links.left)
    match_counts = np.zeros_like(links.copies)
    np.add.at(match_counts, src, links.copies[dst])

    prev_roots = None
    roots = np.arange(len(match_counts))
    while not np.array_equal(prev_roots, roots):
        prev_roots, roots = roots, roots.copy()
        np.minimum.at(roots, prev_roots[src], prev_roots[dst])
        roots = roots[roots]
    has_matches = match_counts > 0
    return {
        "first": links.doc_ids[has_matches],
        "links": match_counts[has_matches],
        "local_root": links.doc_ids[roots[has_matches]],
    }
