"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups are assigned in descending size order to the least-loaded shard, tracked in a min-heap. The
few groups large enough to cause skew are scheduled together on the driver. The rest are
hash-partitioned into lanes that are scheduled in parallel, each starting from an equal share of
the shard loads produced by the large groups.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from storekpi.llm.frames import PassthroughColumns, RowNumbering
from storekpi.llm.tasks import Batches, Columns, map_batches, find_run_boundaries
from storekpi.operators.joins import join_dimension
from storekpi.session import get_shuffle_partitions
from storekpi.sources.folders import materialize
from storekpi.sources.literals import create_literal_table

_MAX_LANES = 4096
_MAX_LARGE_GROUPS = 1 << 18

# A group is large if fewer than this many groups of its size fit in one lane's share of a shard.
_GROUPS_PER_SHARE = 4

_ASSIGNMENTS_SCHEMA = "group bigint, shard int"


class ShardBalancer:
    """A min-heap of shards ordered by load. Ties go to the lowest shard id."""

    def __init__(self, loads: Sequence[float]):
        self._heap = sorted((load, shard) for shard, load in enumerate(loads))

    def assign(self, sizes: Iterable[int]) -> list[int]:
        """Assign each size in order to the least-loaded shard and return the shard ids."""
        shard_ids = []
        for size in sizes:
            load, shard = self._heap[0]
            heapq.heapreplace(self._heap, (load + size, shard))
            shard_ids.append(shard)
        return shard_ids

    def loads(self) -> list[float]:
        return [load for load, _ in sorted(self._heap, key=lambda entry: entry[1])]


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    n_shards: int,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (default: all) with a `shard` and a consecutive `slot` within it.

    Rows with the same `group_key`, including null, get the same shard and adjacent slots, even if
    this skews the shard. A null or negative `size` is treated as 0. Duplicate rows each get a slot.
    Size ties are broken by a hash of the group key, so the result is independent of partitioning.
    Existing `shard` and `slot` columns are overwritten. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    passthrough = PassthroughColumns(df, keep, ["shard", "slot"])
    # Hash collisions are harmless: the colliding groups are just placed in the same shard.
    keyed_df = materialize(
        df.select(
            *passthrough.hide(),
            xxhash64(group_key).alias("group"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
        )
    )
    groups = materialize(keyed_df.groupBy("group").agg(F.sum("size").alias("size")))
    assigned_df = join_dimension(
        keyed_df, materialize(_schedule_groups(groups, n_shards)), "group"
    )

    ordered_df = assigned_df.withColumn(
        "tie", xxhash64(to_json(struct("size", *passthrough.aliases)))
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    ordered_df = ordered_df.repartitionByRange(n_partitions, "shard", "group", "tie")
    numbered_df = RowNumbering(ordered_df, "shard", ["group", "tie"]).rows()
    return numbered_df.select(
        *passthrough.restore(), "shard", col("position").alias("slot")
    )


def _schedule_groups(groups: DataFrame, n_shards: int) -> DataFrame:
    n_groups, total_size = groups.agg(count("*"), zeroifnull(F.sum("size"))).first()
    n_lanes = min(_MAX_LANES, 1 + math.isqrt(n_groups // n_shards))
    # Fewer than this many groups can exceed the size threshold, which bounds the collect below.
    max_large_groups = min(_MAX_LARGE_GROUPS, _GROUPS_PER_SHARE * n_shards * n_lanes)
    is_large = col("size") > total_size / max_large_groups

    large_groups = sorted(
        groups.where(is_large).collect(), key=lambda row: (-row["size"], row["group"])
    )
    balancer = ShardBalancer([0] * n_shards)
    large_assignments = zip(
        [row["group"] for row in large_groups],
        balancer.assign(row["size"] for row in large_groups),
    )

    small_groups = (
        groups.where(~is_large)
        .withColumn("lane", pmod("group", lit(n_lanes)))
        .repartition("lane")
        .sortWithinPartitions("lane", desc("size"), "group")
    )
    shares = [load / n_lanes for load in balancer.loads()]
    small_assignments = map_batches(
        small_groups, partial(_schedule_lanes, shares), _ASSIGNMENTS_SCHEMA
    )
    return small_assignments.union(
        create_literal_table(
            groups.sparkSession, large_assignments, _ASSIGNMENTS_SCHEMA
        )
    )


def _schedule_lanes(shares: list[float], batches: Batches) -> Iterator[Columns]:
    current_lane = balancer = None
    for batch in batches:
        lanes = batch["lane"].to_numpy()
        sizes = batch["size"].to_pylist()
        shard_ids = []
        boundaries = find_run_boundaries(lanes)
        for start, end in zip(boundaries, boundaries[1:]):
            if lanes[start] != current_lane:
                current_lane = lanes[start]
                balancer = ShardBalancer(shares)
            shard_ids += balancer.assign(sizes[start:end])
        yield {"group": batch["group"], "shard": shard_ids}
