"""Preparation time trends for completed delivery orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    months_between,
    row_number,
)

from storekpi.functions.clock import local_day, local_month
from storekpi.functions.conditions import has_plausible_prep
from storekpi.plans.populations import aggregate_store_prep_times
from storekpi.sources.folders import materialize
from storekpi.sources.warehouse import Source, Warehouse


def store_cohort_ramp_up(spark: SparkSession, source: Source) -> DataFrame:
    """Compute order volume and preparation time by cohort (first active month) and months open."""
    warehouse = Warehouse.of(spark, source)
    month = local_month("ordered_at", warehouse.rules.zone)
    # Every store is active in its cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_stores").over(Window.partitionBy("cohort_month"))
    return (
        aggregate_store_prep_times(warehouse, lit(True), month_start=month)
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("store_id"))
        )
        .withColumn(
            "months_open", months_between("month_start", "cohort_month").cast("bigint")
        )
        .groupBy("cohort_month", "months_open")
        .agg(
            expr("count(*) AS active_stores"),
            expr("avg(completed_rows) AS orders_per_store"),
            expr("try_divide(sum(prep_seconds), sum(prep_count)) AS avg_prep_seconds"),
        )
        .select(
            "cohort_month",
            "months_open",
            cohort_size.alias("cohort_stores"),
            "active_stores",
            "orders_per_store",
            "avg_prep_seconds",
        )
    )


def prep_time_change_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute the month-over-month change in chain-wide mean preparation time to each store.

    `speed_effect` is due to the change in the store's own mean, and `mix_effect` to the change in
    its share of orders. Summed over all stores, the two equal the chain-wide change.
    """
    warehouse = Warehouse.of(spark, source)
    month = local_month("ordered_at", warehouse.rules.zone)
    has_prep_time = isnotnull("kitchen_preparation_duration")
    month_pairs = materialize(
        aggregate_store_prep_times(warehouse, has_prep_time, month=month)
        .selectExpr(
            "*",
            "stack(2, month, true, add_months(month, 1), false) AS (month_start, now)",
        )
        .groupBy("month_start", "store_id")
        .agg(
            expr("sum(if(now, prep_count, 0)) AS rows_now"),
            expr("sum(if(now, 0, prep_count)) AS rows_before"),
            expr("max(if(now, prep_seconds / prep_count, NULL)) AS own_mean_now"),
            expr("max(if(now, NULL, prep_seconds / prep_count)) AS own_mean_before"),
        )
    )
    monthly_totals = (
        month_pairs.groupBy("month_start")
        .agg(
            F.sum("rows_now").alias("all_now"), F.sum("rows_before").alias("all_before")
        )
        .where("all_now > 0 AND all_before > 0")
    )
    return (
        month_pairs.join(broadcast(monthly_totals), "month_start")
        .selectExpr(
            "month_start",
            "store_id",
            "rows_now / all_now AS weight_now",
            "rows_before / all_before AS weight_before",
            "coalesce(own_mean_now, own_mean_before) AS mean_now",
            "coalesce(own_mean_before, own_mean_now) AS mean_before",
        )
        .selectExpr(
            "month_start",
            "store_id",
            "(mean_now - mean_before) * (weight_now + weight_before) / 2 AS speed_effect",
            "(weight_now - weight_before) * (mean_now + mean_before) / 2 AS mix_effect",
        )
    )


def prep_time_change_points(
    spark: SparkSession, source: Source, min_rows: int = 20
) -> DataFrame:
    """Find the strongest change point in each store's preparation time.

    Every day with at least `min_rows` orders on both sides of the split is a candidate.
    `strength` is the sum of squares explained by splitting on that day.
    """
    warehouse = Warehouse.of(spark, source)
    rules = warehouse.rules
    day = local_day("ordered_at", rules.zone)
    day_window = Window.partitionBy("store_id").orderBy("change_day")
    prior_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prep_count = F.sum("prep_count")
    prep_seconds = F.sum("prep_seconds")
    # Cross-multiply with exact decimals so equally strong splits tie and the earliest is selected.
    contrast_sql = (
        "seconds_before::decimal(19) * rows_after::decimal(18)"
        " - seconds_after::decimal(19) * rows_before::decimal(18)"
    )
    scale_sql = "double(rows_before) * rows_after * (rows_before + rows_after)"
    rank_window = Window.partitionBy("store_id").orderBy(desc("strength"), "change_day")
    return (
        aggregate_store_prep_times(warehouse, has_plausible_prep(rules), change_day=day)
        .select(
            "store_id",
            "change_day",
            prep_count.over(prior_window).alias("rows_before"),
            (prep_count.over(full_window) - prep_count.over(prior_window)).alias(
                "rows_after"
            ),
            prep_seconds.over(prior_window).alias("seconds_before"),
            (prep_seconds.over(full_window) - prep_seconds.over(prior_window)).alias(
                "seconds_after"
            ),
        )
        .where((col("rows_before") >= min_rows) & (col("rows_after") >= min_rows))
        .selectExpr(
            "* EXCEPT (seconds_before, seconds_after)",
            "seconds_before / rows_before AS mean_before",
            "seconds_after / rows_after AS mean_after",
            f"power({contrast_sql}, 2) / ({scale_sql}) AS strength",
        )
        .withColumn("position", row_number().over(rank_window))
        .where("position = 1")
        .drop("position")
    )
