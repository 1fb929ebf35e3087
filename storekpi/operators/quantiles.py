"""Exact quantiles of integer values, such as seconds or days.

Rows are first aggregated into a histogram, so a group's size is bounded by the range of its
values, regardless of its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add `weight_so_far` and `total_weight` to a histogram with a `weight` per key and value."""
    cumulative_window = Window.partitionBy(*keys).orderBy(value_column)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum("weight")
    return histogram.withColumns(
        {
            "weight_so_far": weight_sum.over(cumulative_window),
            "total_weight": weight_sum.over(full_window),
        }
    )


def is_within_percentile(percent: int) -> Column:
    """Check whether a row's value is at most its group's `percentile`, using cumulative weights."""
    return (col("weight_so_far") - col("weight")) * 100 < col("total_weight") * percent


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to its nearest-rank percentile."""
    return F.max(when(is_within_percentile(percent), col(value_column)))


def median(value_column: str) -> Column:
    """Aggregate a cumulative histogram to its middle value, or the mean of the two middle values."""
    in_upper_half = col("weight_so_far") * 2 > col("total_weight")
    return (
        percentile(value_column, 50) + F.min(when(in_upper_half, col(value_column)))
    ) / 2
