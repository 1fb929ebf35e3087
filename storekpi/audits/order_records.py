"""Reconciliation checks across the platform, POS and brand records of an order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from storekpi.functions.conditions import is_completed, is_delivery, is_not_deleted
from storekpi.functions.measures import speed_band, pos_serving_seconds
from storekpi.operators.joins import join_facts, join_dimension
from storekpi.operators.quantiles import with_cumulative_weights, median
from storekpi.operators.totals import sum_by_key
from storekpi.plans.populations import completed_sales
from storekpi.plans.servings import (
    count_matches_by_order_code,
    get_rows_with_order_code,
)
from storekpi.sources.warehouse import Source, Warehouse


def order_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return order codes whose platform, POS and brand records disagree, with the first issue.

    The slow-serving share drops such orders or counts them multiple times.
    """
    warehouse = Warehouse.of(spark, source)
    records = {
        "platform": get_rows_with_order_code(warehouse, "platform_orders"),
        "sales": get_rows_with_order_code(warehouse, "salesorders").where(
            is_not_deleted()
        ),
        "brand": get_rows_with_order_code(warehouse, "salesorder_brands"),
    }
    completed_flag = is_completed().cast("int")
    source_counts = [
        df.select(
            "external_id",
            lit(1).alias(f"{name}_rows"),
            completed_flag.alias(f"{name}_done"),
        )
        for name, df in records.items()
    ]
    completed_cols = [f"{name}_done" for name in records]
    issue = (
        when(col("platform_rows") == 0, "no_platform_order")
        .when(col("sales_rows") == 0, "no_sales_order")
        .when(col("brand_rows") == 0, "no_brand_rows")
        .when(
            (greatest(*completed_cols) > 0) & (least(*completed_cols) == 0),
            "status_differs",
        )
        .when(greatest("platform_rows", "sales_rows") > 1, "repeated")
    )
    return (
        sum_by_key(["external_id"], *source_counts)
        .select(
            "external_id",
            issue.alias("issue"),
            "platform_rows",
            "sales_rows",
            "brand_rows",
        )
        .where("issue IS NOT NULL")
    )


def serving_exclusion_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count sales rows and their weight in the slow-serving share by store and exclusion reason."""
    warehouse = Warehouse.of(spark, source)
    rules = warehouse.rules
    delivery_channels = warehouse.ids("channels").where(is_delivery(rules))
    pre_join_outcome = (
        when(~is_completed().eqNullSafe(True), "not_completed")
        .when(~is_not_deleted(), "deleted")
        .when(isnull("is_platform"), "other_channel")
        .when(isnull("reference_external_id"), "no_brand_row")
    )
    # Rows that are already excluded need no match. Use the store ID as their join key so they
    # aggregate to a few rows per store and still spread across the join's partitions.
    join_key = expr("if(own_outcome IS NULL, reference_external_id, string(store_id))")
    sales = (
        warehouse.table("salesorders")
        .join(
            delivery_channels.withColumn("is_platform", lit(True)), "channel_id", "left"
        )
        .withColumn("own_outcome", pre_join_outcome)
        .withColumns(
            {
                "external_id": join_key,
                "till_kept": pos_serving_seconds() > rules.serving_floor,
            }
        )
    )
    sales_counts = sales.groupBy(
        "store_id", "own_outcome", "external_id", "till_kept"
    ).agg(count("*").alias("sales_rows"))
    valid_duration_count = expr(
        "if(till_kept IS NULL, platform_kept, int(till_kept) * platform_rows)"
    )
    outcome = (
        when(isnotnull("own_outcome"), col("own_outcome"))
        .when(zeroifnull("brand_rows") == 0, "no_brand_row")
        .when(col("platform_rows") == 0, "no_platform_order")
        .when(isnull("till_kept") & (col("platform_timed") == 0), "no_duration")
        .when(col("kept_times") == 0, "too_short")
        .otherwise("kept")
    )
    return (
        join_dimension(
            sales_counts,
            count_matches_by_order_code(warehouse),
            "external_id",
            "left",
            raw=sales,
        )
        .withColumn("kept_times", valid_duration_count)
        .withColumn("outcome", outcome)
        .withColumn("weight", expr("if(outcome = 'kept', brand_rows * kept_times, 0)"))
        .groupBy("store_id", "outcome")
        .agg(
            expr("sum(sales_rows) AS sales_rows"),
            expr("sum(sales_rows * weight) AS servings"),
        )
    )


def prep_versus_serving_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare POS serving time with platform preparation time by channel and speed band.

    The reports fall back to one when the other is missing; this checks that they are comparable.
    """
    warehouse = Warehouse.of(spark, source)
    rules = warehouse.rules
    pos_seconds = col("serving_seconds")
    prep_seconds = col("kitchen_preparation_duration")
    sales = completed_sales(warehouse).where(
        is_delivery(rules) & (pos_seconds > rules.serving_floor)
    )
    orders = warehouse.table("platform_orders").where(
        prep_seconds > rules.serving_floor
    )
    # Pre-aggregate duplicate rows into weights so the join only pairs distinct durations.
    duration_counts = [
        sales.groupBy("external_id", "channel_id", pos_seconds).agg(
            count("*").alias("sales_rows")
        ),
        orders.groupBy("external_id", prep_seconds).agg(
            count("*").alias("platform_rows")
        ),
    ]
    gap_histogram = (
        join_facts(duration_counts, "external_id", raw=[sales, orders])
        .groupBy(
            "channel_id",
            speed_band(pos_seconds, rules).alias("till_range"),
            speed_band(prep_seconds, rules).alias("platform_range"),
            (pos_seconds - prep_seconds).alias("gap"),
        )
        .agg(expr("sum(sales_rows * platform_rows) AS weight"))
    )
    keys = ["channel_id", "till_range", "platform_range"]
    return (
        with_cumulative_weights(gap_histogram, keys, "gap")
        .groupBy(*keys)
        .agg(
            expr("sum(weight) AS pair_count"),
            expr("sum(double(gap) * weight) / sum(weight) AS mean_gap_seconds"),
            median("gap").alias("median_gap_seconds"),
        )
    )
