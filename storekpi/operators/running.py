"""Running totals and ranks that avoid sorting an entire group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    rank,
    row_number,
    signum,
    xxhash64,
    zeroifnull,
)

from storekpi.functions.clock import DAY, time_slot
from storekpi.operators.frequent import frequent_values
from storekpi.session import get_shuffle_partitions

# A year of one key's events is split into this many buckets per shuffle partition.
_YEARLY_BUCKETS_PER_PARTITION = 8

# An interval's duplicates must reach this share of the rows to be hot, capping hot ones at 2,000.
_MIN_HOT_KEY_SHARE = 0.001

# Values are ranked in log-scale buckets, each about 0.4% wide, down to the minimum magnitude.
_BUCKETS_PER_LOG_UNIT = 256
_MIN_MAGNITUDE = 1e-6


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    bucket: Column,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add `<column>_so_far`, the running sum or maximum per key, including ties.

    `bucket` splits each key's rows into ranges and must be non-decreasing in `order_by`. Buckets
    are sorted independently; only one summary row per bucket is combined across them. `keys`,
    `order_by` and `bucket` must not contain nulls.
    """
    # A non-nullable bucket adds no null filter to either branch of the plan, so they share work.
    df = df.withColumn("_bucket", coalesce(bucket, lit(0)))
    aggregates = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = df.groupBy(*keys, "_bucket").agg(
        *[
            agg(agg(name)).over(preceding_window).alias(f"_{name}")
            for name, agg in aggregates.items()
        ]
    )

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(order_by)
    partial_totals = {
        f"{name}_so_far": agg(name).over(bucket_window)
        for name, agg in aggregates.items()
    }
    totals = {}
    for name in sums:
        totals[f"{name}_so_far"] = zeroifnull(f"_{name}") + zeroifnull(f"{name}_so_far")
    for name in maxima:
        totals[f"{name}_so_far"] = greatest(f"_{name}", f"{name}_so_far")
    # Apply the window first so that the join can reuse its sort.
    return (
        df.withColumns(partial_totals)
        .join(bucket_offsets, [*keys, "_bucket"])
        .withColumns(totals)
        .drop("_bucket", *[f"_{name}" for name in aggregates])
    )


def with_running_totals_by_time(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    bucket: str | None = None,
) -> DataFrame:
    """Apply `with_running_totals` by timestamp, using time buckets that shrink as the cluster grows.

    A bucket covers several days at 8 shuffle partitions and about 15 minutes at 4,000. The output
    of `intervals_to_events` is already bucketed; pass its `bucket` column name to avoid a shuffle.
    """
    bucket_expr = (
        col(bucket) if bucket else _time_bucket(events.sparkSession, time_column)
    )
    return with_running_totals(events, keys, time_column, bucket_expr, sums, maxima)


def intervals_to_events(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Emit two events per distinct interval: `opened` is 1 `at` its start and -1 `at` its end.

    A single shuffle deduplicates and partitions the events by key and time `bucket`. An interval
    is shuffled as one row, or two if it ends in another bucket. Timestamps must not be null.
    """
    spark = intervals.sparkSession
    # `with_running_totals` leaves non-nullable buckets unchanged, preserving their partitioning.
    endpoint_buckets = [
        coalesce(_time_bucket(spark, name), lit(0)) for name in (start, end)
    ]
    # Deduplicate by sorting, because `distinct` would hold the intervals in two hash tables.
    other_columns = [name for name in intervals.columns if name not in (*keys, start)]
    dedup_window = Window.partitionBy(*keys, "bucket").orderBy(start, *other_columns)
    return (
        _deduplicate_hot_rows(intervals, [*keys, start, end])
        .withColumn("bucket", explode(array_distinct(array(*endpoint_buckets))))
        .repartition(*keys, "bucket")
        .withColumn(
            "_first_copy", row_number().over(dedup_window) == rank().over(dedup_window)
        )
        .where("_first_copy")
        .drop("_first_copy")
        .selectExpr("*", f"stack(2, {start}, 1, {end}, -1) AS (at, opened)")
        .where(_time_bucket(spark, "at") == col("bucket"))
    )


def with_rank(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Rank a non-null numeric column within each key, in ascending order.

    Adds `rank`, which is 1 plus the number of lower values, and `mean_rank`, which gives tied
    values the average of their positions.
    """
    magnitude = log1p(F.abs(value_column) / _MIN_MAGNITUDE)
    bucket = floor(signum(value_column) * magnitude * _BUCKETS_PER_LOG_UNIT)
    counts = df.groupBy(*keys, value_column).agg(count("*").alias("ties"))
    ranks = with_running_totals(
        counts, keys, value_column, bucket, sums=["ties"]
    ).selectExpr(
        *keys,
        value_column,
        "ties_so_far - ties + 1 AS rank",
        "ties_so_far - (ties - 1) / 2 AS mean_rank",
    )
    # Both sides are shuffled only for this join, so AQE can split skewed partitions.
    return df.join(ranks, [*keys, value_column])


def _time_bucket(spark: SparkSession, time_column: str) -> Column:
    buckets_per_year = _YEARLY_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    return time_slot(time_column, math.ceil(365 * DAY / buckets_per_year))


def _deduplicate_hot_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate rows that are frequent enough to cause skew. Detection reads only `columns`."""
    fingerprint = xxhash64(*columns)
    min_share = max(1 / get_shuffle_partitions(df.sparkSession), _MIN_HOT_KEY_SHARE)
    hot_fingerprints = frequent_values(
        df.select(fingerprint.alias("value")), "value", min_share
    ).collect()
    if not hot_fingerprints:
        return df
    is_hot = fingerprint.isin([row.value for row in hot_fingerprints])
    return df.where(~is_hot).union(df.where(is_hot).distinct())
