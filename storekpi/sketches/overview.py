"""Approximate chain-wide summaries that run in a single pass and shuffle only sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, percentile_approx

from storekpi.functions.clock import local_month
from storekpi.operators.frequent import frequent_values
from storekpi.plans.populations import timed_sales
from storekpi.sources.warehouse import Source, Warehouse

_PERCENTILES = (50, 90, 99)


def approx_serving_percentiles(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 serving times per delivery channel, by month and overall.

    Each estimate is an observed value with a relative rank error of at most `rank_error`.
    """
    warehouse = Warehouse.of(spark, source)
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    return (
        timed_sales(warehouse)
        .withColumn("month_start", local_month("ordered_at", warehouse.rules.zone))
        .groupingSets(
            [["channel_id", "month_start"], ["channel_id"]], "channel_id", "month_start"
        )
        .agg(
            count("*").alias("order_count"),
            percentile_approx(
                "serving_seconds", quantiles, round(1 / rank_error)
            ).alias("times"),
        )
        .selectExpr(
            "* EXCEPT (times)",
            *[
                f"times[{i}] AS p{percentile}_seconds"
                for i, percentile in enumerate(_PERCENTILES)
            ],
        )
    )


def approx_frequent_outage_items(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Find the items that account for at least `share` of all full-day outages.

    Supports any number of distinct item names. There are no false negatives, and items below half
    of `share` are never returned.
    """
    outages = (
        Warehouse.of(spark, source)
        .table("mar_items")
        .where("availability_percentage = 0")
    )
    frequent_items = frequent_values(outages, "item_name", share)
    return frequent_items.withColumnRenamed("estimated_rows", "outage_rows")
