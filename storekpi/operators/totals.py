"""Helpers for combining partial aggregates."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, pmod, xxhash64

# `with_group_aggregate` spreads each group over at most this many salts.
_GROUP_SALT_COUNT = 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each non-key column by key, replacing null sums with 0.

    This replaces a chain of full outer joins. It takes a single shuffle regardless of the number
    of inputs, with map-side partial aggregation.
    """
    unioned_df = union_by_name(dfs)
    measures = [name for name in unioned_df.columns if name not in keys]
    return unioned_df.groupBy(*keys).agg(
        *[expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in measures]
    )


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[str], Column],
    column: str,
    output_column: str,
    salt_columns: Sequence[str],
) -> DataFrame:
    """Add the group's sum, minimum or maximum of `column` to each row. Keys must not be null.

    A plain window would move an entire group into one task. Instead, each group is salted by
    hashing `salt_columns`, and only one partial aggregate per salt goes through the window.
    """
    salted_df = df.withColumn(
        "_piece", pmod(xxhash64(*salt_columns), _GROUP_SALT_COUNT)
    )
    group_aggregates = (
        salted_df.groupBy(*keys, "_piece")
        .agg(aggregate(column).alias(output_column))
        .withColumn(
            output_column, aggregate(output_column).over(Window.partitionBy(*keys))
        )
    )
    return salted_df.join(group_aggregates, [*keys, "_piece"]).drop("_piece")
