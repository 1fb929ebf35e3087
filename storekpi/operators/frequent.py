"""Find a column's most frequent values (heavy hitters) in one pass with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, spark_partition_id

# Per-partition sketches are merged in two stages: into this many groups, then into one.
_MERGE_GROUPS = 256

# A sketch with n counters has an error of at most 3.5 / n of the row count. Using this many
# counters for each value that could reach `share` keeps the error below a quarter of `share`.
_COUNTERS_PER_VALUE = 16


def frequent_values(rows: DataFrame, column: str, share: float) -> DataFrame:
    """Find the non-null values that account for at least `share` of the non-null rows.

    Returns `column`, `estimated_rows` and the exact `total_rows`. The estimation error is less
    than `share / 4` of the total. There are no false negatives, and no value with a frequency
    below `share / 2` is returned.
    """
    num_counters = math.ceil(_COUNTERS_PER_VALUE / share)
    top_k = math.ceil(2 / share)
    merged_sketch = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        rows.where(col(column).isNotNull())
        .select(column, (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(`{column}`, {num_counters}) AS sketch"),
            expr("count(*) AS total_rows"),
        )
        # Merging fails on an empty partition unless the aggregate has a grouping key.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_estimate({merged_sketch}, {top_k}) AS top"),
            expr("sum(total_rows) AS total_rows"),
        )
        .select(inline("top").alias(column, "estimated_rows"), "total_rows")
        .where(col("estimated_rows") >= 0.75 * share * col("total_rows"))
    )
