"""Skew-aware joins for rows that cannot be pre-aggregated, where one key may hold a third of them."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from storekpi.concurrency import map_concurrently
from storekpi.operators.frequent import frequent_values
from storekpi.session import get_shuffle_partitions
from storekpi.sources.literals import literal_column
from storekpi.sources.sizes import fits_broadcast_threshold

# Keys below this share of the rows are never salted, which caps the salted keys at 2,000.
_MIN_HOT_KEY_SHARE = 0.001

# The hot keys of a stream are not known in advance, so all its keys get this many salts.
_STREAMING_SALT_COUNT = 16


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    raw: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension of unbounded size, using an inner, left, semi or anti join.

    The dimension is broadcast if it fits the broadcast threshold. Otherwise both sides are
    shuffled, and each hot value of the first join key is salted in proportion to its share of
    the rows. Detecting hot keys takes an extra scan of the key column. If `facts` is the output
    of a shuffle, pass the pre-shuffle rows as `raw` to avoid running that shuffle twice.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast_threshold(dimension):
        return facts.join(broadcast(dimension), keys, how)
    source_df = facts if raw is None else raw
    salt_count = (
        lit(_STREAMING_SALT_COUNT)
        if facts.isStreaming
        else _compute_salt_counts(source_df, keys[0])
    )
    return _join_salted(
        [facts, dimension],
        [lit(1) if salt_count is None else salt_count, None],
        keys,
        how,
    )


def join_facts(
    dfs: Sequence[DataFrame],
    on: str | Sequence[str],
    raw: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Inner-join fact tables with one shuffle each. Any of them may be skewed on the first key.

    If the inputs were shuffled, pass their pre-shuffle rows as `raw`, as for `join_dimension`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    spark = dfs[0].sparkSession
    salt_counts = map_concurrently(
        spark, lambda df: _compute_salt_counts(df, keys[0]), raw or dfs
    )
    # Force a sort-merge join: duplicates compress so well that a large table can look broadcastable.
    return _join_salted([df.hint("merge") for df in dfs], salt_counts, keys, "inner")


def _compute_salt_counts(df: DataFrame, key: str) -> Column | None:
    """Return the salt count for each row's key, or None if no key exceeds a shuffle partition."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys = frequent_values(
        df, key, max(1 / num_partitions, _MIN_HOT_KEY_SHARE)
    ).collect()
    if not hot_keys:
        return None
    # Salts are hash-partitioned, so several per partition are needed to balance the load.
    entries = [
        {
            "key": row[key],
            "salts": math.ceil(
                4 * num_partitions * row.estimated_rows / row.total_rows
            ),
        }
        for row in hot_keys
    ]
    entry_type = f"struct<key: {df.schema[key].dataType.simpleString()}, salts: int>"
    salt_counts = map_from_entries(literal_column(entries, f"array<{entry_type}>"))
    return when(
        col(key).isin([row[key] for row in hot_keys]), salt_counts[col(key)]
    ).otherwise(1)


def _join_salted(
    dfs: Sequence[DataFrame], salts: Sequence[Column | None], keys: list[str], how: str
) -> DataFrame:
    """Join with one salt per row on each salted side, replicating the other sides for every salt."""
    join_keys = list(keys)
    for side, salt_count in enumerate(salts):
        if salt_count is None:
            continue
        # The partition id spreads exact duplicates. Unlike a random number or a row number, it is
        # deterministic across task retries. Null keys never match, so they can take any salt.
        hashable_columns = [
            name for name, dtype in dfs[side].dtypes if "map<" not in dtype
        ]
        row_hash = F.hash(*hashable_columns, spark_partition_id())
        row_salt = when(isnull(keys[0]), row_hash).otherwise(pmod(row_hash, salt_count))
        all_salts = explode(sequence(lit(0), salt_count - 1))
        join_keys.append(f"_salt{side}")
        dfs = [
            df.withColumn(join_keys[-1], row_salt if index == side else all_salts)
            for index, df in enumerate(dfs)
        ]
    return reduce(lambda left, right: left.join(right, join_keys, how), dfs).drop(
        *join_keys[len(keys) :]
    )
