"""Connected components of a graph with integer node ids.

Each partition first runs union-find on its local edges. Components that span partitions are then
merged by alternating large-star and small-star steps (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014), which roughly halve path lengths in each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from storekpi.operators.totals import with_group_aggregate
from storekpi.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    `edges` has two non-null bigint columns. Direction, duplicates and self-loops are ignored.
    """
    links = materialize(_union_find_per_partition(edges.toDF("a", "b").where("a <> b")))
    while not _has_converged(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


def _union_find_per_partition(edges: DataFrame) -> DataFrame:
    """Run union-find within each partition. Rebalancing keeps partitions at the advisory size."""

    # Nested, so that it is pickled by value and executors don't need the library installed.
    def union_find(batches):
        import pyarrow as pa

        parents = {}

        def find_root(node):
            while (parent := parents.get(node, node)) != node:
                parents[node] = parents.get(parent, parent)
                node = parent
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                if min_root != max_root:
                    parents[max_root] = min_root
        nodes = list(parents)
        columns = {"node": nodes, "root": [find_root(node) for node in nodes]}
        yield pa.record_batch(
            columns, pa.schema({"node": pa.int64(), "root": pa.int64()})
        )

    return edges.hint("rebalance").mapInArrow(union_find, "node bigint, root bigint")


def _has_converged(links: DataFrame) -> bool:
    """Return whether every linked node has one root and is not itself the root of another."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (node, upward)")
    node_status = endpoints.groupBy("node").agg(
        expr("sum(upward) > 0 AND count(*) > 1 AS tangled")
    )
    return node_status.where("tangled").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = links.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    return (
        with_group_aggregate(
            symmetric_edges, ["centre"], F.min, "neighbour", "lowest", ["neighbour"]
        )
        .where("neighbour > centre")
        .selectExpr("neighbour AS node", "least(centre, lowest) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    return (
        with_group_aggregate(links, ["node"], F.min, "root", "lowest", ["root"])
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )
