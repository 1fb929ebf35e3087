"""Tests for longest-processing-time (LPT) sharding."""

import zlib
from collections import Counter, defaultdict
from random import Random

from pyspark.sql.functions import col, lit

from storekpi.llm.queries import document_shards
from storekpi.llm.sharding import assign_shards
from tests.llm.support import assert_extra_columns_preserved, table
from tests.support.comparison import rows_of
from tests.support.tables import read_rows

SCHEMA = "id bigint, family string, weight bigint"


def run_sharding(df, num_shards: int):
    return assign_shards(df, col("family"), col("weight"), num_shards)


def get_shard_loads(rows: list[tuple]) -> list[int]:
    """Return each shard's load, asserting that no group spans shards and slots are contiguous."""
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for group, size, shard, slot in rows:
        shards_by_group[group].add(shard)
        slots_by_shard[shard].append(slot)
        loads[shard] += max(size or 0, 0)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [loads[shard] for shard in sorted(loads)]


def test_assigns_largest_group_first_to_least_loaded_shard(spark):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (2, None, 7),
        (None, None, None),
        (3, "b", 6),
        (4, "", 5),
    ]
    rows += [(5, "c" * 500_000, 4), (6, "b", -9)]
    sharded_df = run_sharding(
        table(spark, rows, SCHEMA).withColumn("Shard", lit("old")), 2
    )
    assignments = rows_of(sharded_df.select("family", "weight", "shard", "slot"))
    assert get_shard_loads(assignments) == [8 + 5 + 4, 7 + 6] and len(
        assignments
    ) == len(rows)
    assert_extra_columns_preserved(sharded_df)


def test_balances_shards_with_skewed_group_regardless_of_partitioning(spark):
    rng = Random(0)
    rows = [(n, f"g{n // 2}", int(rng.lognormvariate(5, 1))) for n in range(6000)]
    rows += [(-1, "hot", 250)] * 3000
    df = table(spark, rows, SCHEMA)
    columns = ["family", "weight", "shard", "slot"]
    assignments = rows_of(run_sharding(df, 8).select(columns))
    skewed_load, *other_loads = get_shard_loads(assignments)
    assert skewed_load == 3000 * 250 and max(other_loads) < 1.005 * min(other_loads)
    assert sorted(
        rows_of(run_sharding(df.repartition(7), 8).select(columns))
    ) == sorted(assignments)


def test_empty_input_returns_no_rows(spark):
    assert run_sharding(table(spark, [], SCHEMA), 4).isEmpty()


def test_supplied_document_shards_are_balanced_by_byte_size(spark, supplied):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(supplied, "documents")
    }
    rows = document_shards(spark, supplied).collect()
    assert sorted(
        (r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in rows
    ) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    loads = get_shard_loads(
        [(texts[row.doc_id], row.size, row.shard, row.slot) for row in rows]
    )
    assert len(loads) == 16 and max(loads) < 1.02 * min(loads)
