"""Serving metrics from sales orders joined to brand and platform rows on order code.

A serving is one combination of a sales row, a brand row and a platform row with the same order
code. Its serving time is the POS time, falling back to the platform's preparation time if null.
Only the detail view expands the full join. The other queries multiply pre-aggregated counts per
order code, which avoids join fan-out on heavily duplicated codes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnotnull

from storekpi.functions.clock import local_day, local_hour, local_time
from storekpi.functions.conditions import is_delivery
from storekpi.functions.measures import display_name, speed_band
from storekpi.operators.joins import join_facts, join_dimension
from storekpi.operators.totals import sum_by_key
from storekpi.plans.populations import completed_sales, filter_valid_references
from storekpi.sources.warehouse import Source, Warehouse

# Multiply sales counts (timed, untimed and slow by POS time) by matching brand and platform counts.
_SERVING_COUNT_EXPRS = (
    "brand_rows * (1D * timed * platform_rows + 1D * untimed * platform_kept) AS servings",
    "brand_rows * (1D * slow * platform_rows + 1D * untimed * platform_slow) AS slow_servings",
)


def serving_time_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return every serving with its store, brand, channel, local time and speed band.

    This is the drill-down for the slow-serving share. An order appears once per brand it contains.
    """
    warehouse = Warehouse.of(spark, source)
    rules = warehouse.rules
    stores = warehouse.dimension("stores").select(
        "store_id", display_name().alias("store")
    )
    channels = warehouse.dimension("channels").selectExpr(
        "channel_id", "name AS channels"
    )
    brands = warehouse.dimension("brands").selectExpr("brand_id", "name AS brands")
    sales = join_dimension(
        get_serving_candidates(warehouse), stores, "store_id", "left"
    )
    df = (
        _servings(warehouse, sales)
        .join(channels, "channel_id")
        .join(brands, "brand_id", "left")
    )
    return df.select(
        local_day("ordered_at", rules.zone).alias("date"),
        "store",
        "external_id",
        "channels",
        "brands",
        local_hour("ordered_at", rules.zone).alias("group_hours"),
        local_time("ordered_at", rules.zone).alias("jam_order"),
        "serving_time",
        speed_band(col("serving_time"), rules).alias("serving_time_range"),
    )


def get_serving_candidates(warehouse: Warehouse) -> DataFrame:
    """Return the sales rows that produce servings if they match brand and platform rows."""
    rules = warehouse.rules
    serving_seconds = col("serving_seconds")
    is_null_or_above_floor = serving_seconds.isNull() | (
        serving_seconds > rules.serving_floor
    )
    sales = (
        completed_sales(warehouse)
        .where(is_delivery(rules) & isnotnull("external_id") & is_null_or_above_floor)
        .drop("accepted_at", "ready_at")
    )
    return filter_valid_references(warehouse, sales, "channels")


def count_matches_by_order_code(warehouse: Warehouse) -> DataFrame:
    """Count brand rows and platform rows (total, timed, above the floor, slow) per order code."""
    brand_rows = get_rows_with_order_code(warehouse, "salesorder_brands")
    brand_flags = brand_rows.selectExpr("external_id", "1 AS brand_rows")
    return sum_by_key(["external_id"], brand_flags, _get_platform_flags(warehouse))


def count_servings_by_order(warehouse: Warehouse) -> DataFrame:
    """Count `servings` and `slow_servings` per order code and `store_id`.

    The counts are doubles because the product of three row counts can overflow a bigint.
    """
    is_slow = col("serving_seconds") > warehouse.rules.slow_above
    sales = get_serving_candidates(warehouse)
    sales_counts = sales.groupBy("external_id", "store_id").agg(
        expr("count(serving_seconds) AS timed"),
        expr("count_if(serving_seconds IS NULL) AS untimed"),
        count_if(is_slow).alias("slow"),
    )
    matched_df = join_dimension(
        sales_counts, count_matches_by_order_code(warehouse), "external_id", raw=sales
    )
    return matched_df.selectExpr("external_id", "store_id", *_SERVING_COUNT_EXPRS)


def count_servings_by_store(warehouse: Warehouse) -> DataFrame:
    """Count `servings` and `slow_servings` per `store_id` over all history."""
    return sum_by_key(
        ["store_id"], count_servings_by_order(warehouse).drop("external_id")
    )


def expand_servings_by_brand(warehouse: Warehouse) -> DataFrame:
    """Return `servings` and `slow_servings` for each sales row and matching `brand_id`."""
    sales = get_serving_candidates(warehouse).selectExpr(
        "*",
        "int(serving_seconds IS NOT NULL) AS timed",
        "int(serving_seconds IS NULL) AS untimed",
        f"if(serving_seconds > {warehouse.rules.slow_above:d}, 1, 0) AS slow",
    )
    match_counts = (
        get_rows_with_order_code(warehouse, "salesorder_brands")
        .groupBy("external_id", "brand_id")
        .agg(count("*").alias("brand_rows"))
        .join(
            sum_by_key(["external_id"], _get_platform_flags(warehouse)), "external_id"
        )
    )
    return join_dimension(sales, match_counts, "external_id").selectExpr(
        "store_id", "brand_id", "channel_id", "ordered_at", *_SERVING_COUNT_EXPRS
    )


def get_rows_with_order_code(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return an order table's rows with a non-null order code, exposed as `external_id`."""
    df = warehouse.table(table_name).withColumnRenamed(
        "reference_external_id", "external_id"
    )
    return df.where("external_id IS NOT NULL")


def _servings(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Return one row per serving above the floor, with the sales columns and `serving_time`."""
    brand_rows = get_rows_with_order_code(warehouse, "salesorder_brands").select(
        "external_id", "brand_id"
    )
    platform_rows = get_rows_with_order_code(warehouse, "platform_orders").select(
        "external_id", "kitchen_preparation_duration"
    )
    source_dfs = [get_serving_candidates(warehouse), platform_rows, brand_rows]
    return (
        join_facts([sales, platform_rows, brand_rows], "external_id", source_dfs)
        .withColumn(
            "serving_time", coalesce("serving_seconds", "kitchen_preparation_duration")
        )
        .where(col("serving_time") > warehouse.rules.serving_floor)
    )


def _get_platform_flags(warehouse: Warehouse) -> DataFrame:
    rules = warehouse.rules
    return get_rows_with_order_code(warehouse, "platform_orders").selectExpr(
        "external_id",
        "1 AS platform_rows",
        "int(kitchen_preparation_duration IS NOT NULL) AS platform_timed",
        f"int(kitchen_preparation_duration > {rules.serving_floor:d}) AS platform_kept",
        f"int(kitchen_preparation_duration > {rules.slow_above:d}) AS platform_slow",
    )
