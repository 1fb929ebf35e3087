"""Mergeable quantile sketches with bounded relative error (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a histogram of non-negative values with one row per logarithmic bucket. Sketches are
merged by summing their counts, so quantiles are independent of partitioning and merge order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, percentile, when

RELATIVE_ERROR = 0.01

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values up to this threshold fall into bucket 0 and are treated as 0.
_MIN_MAGNITUDE = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-null values per key, as rows of `keys`, `bucket` and `weight`."""
    log_value = log(
        greatest(col(value_col), lit(_MIN_MAGNITUDE)) / _MIN_MAGNITUDE
    ) / math.log(_GROWTH)
    non_null_df = df.where(col(value_col).isNotNull())
    return non_null_df.groupBy(*keys, ceil(log_value).alias("bucket")).agg(
        count("*").alias("weight")
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches with the same `keys`."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total `weight` and an interpolated quantile per named probability."""
    bucket_estimate = 2 * _MIN_MAGNITUDE * F.pow(lit(_GROWTH), "bucket") / (1 + _GROWTH)
    value = when(col("bucket") > 0, bucket_estimate).otherwise(0.0)
    return sketches.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        *[
            percentile(value, probability, col("weight")).alias(name)
            for name, probability in probabilities.items()
        ],
    )
