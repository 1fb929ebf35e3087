"""Drilldowns into the platform orders used for preparation time and the cancellation rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from storekpi.functions.clock import local_day, local_hour, today
from storekpi.functions.conditions import (
    has_plausible_prep,
    is_cancelled,
    is_completed,
    is_store_fault,
    is_unexcused_cancellation,
)
from storekpi.functions.measures import SECONDS_PLACES, rounded_ratio
from storekpi.operators.joins import join_dimension
from storekpi.plans.calendar import week_label
from storekpi.plans.populations import get_valid_merchants, aggregate_store_prep_times
from storekpi.sources.warehouse import Source, Warehouse

_ORDER_COLUMNS = ["external_id", "merchant_id", "ordered_at"]
_PREP_DURATION_COLUMN = "kitchen_preparation_duration"


def order_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's local date, preparation time and store-fault flag, as used in reports."""
    warehouse = Warehouse.of(spark, source)
    return warehouse.table("platform_orders").select(
        "external_id",
        "merchant_id",
        local_day("ordered_at", warehouse.rules.zone).alias("local_day"),
        col(_PREP_DURATION_COLUMN).alias("prep_seconds"),
        is_store_fault(warehouse.rules).eqNullSafe(True).alias("at_fault"),
    )


def completed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose status is exactly `completed`, with their preparation times."""
    orders = Warehouse.of(spark, source).table("platform_orders")
    return orders.where(is_completed()).select(*_ORDER_COLUMNS, _PREP_DURATION_COLUMN)


def plausibly_timed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return completed orders, excluding preparation time outliers (mis-taps, unclosed tickets)."""
    warehouse = Warehouse.of(spark, source)
    return completed_orders(spark, warehouse).where(has_plausible_prep(warehouse.rules))


def store_fault_cancellations(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders cancelled by the store for a store-fault reason."""
    warehouse = Warehouse.of(spark, source)
    orders = warehouse.table("platform_orders")
    return orders.where(is_store_fault(warehouse.rules)).select(
        *_ORDER_COLUMNS, "cancel_reason"
    )


def orders_with_store(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that join to a known store, with their merchant's store, brand and channel."""
    warehouse = Warehouse.of(spark, source)
    orders = warehouse.table("platform_orders").select(*_ORDER_COLUMNS)
    matched_orders = join_dimension(
        orders, get_valid_merchants(warehouse, "stores"), "merchant_id"
    )
    return matched_orders.select(*_ORDER_COLUMNS, "store_id", "brand_id", "channel_id")


def unexcused_cancellations(spark: SparkSession, source: Source) -> DataFrame:
    """Return cancellations by any party on known channels that are definitely not excused."""
    warehouse = Warehouse.of(spark, source)
    rules = warehouse.rules
    cancelled_orders = warehouse.table("platform_orders").where(is_cancelled())
    return (
        join_dimension(
            cancelled_orders, get_valid_merchants(warehouse, "channels"), "merchant_id"
        )
        .where(
            (col("channel_id") != rules.excused_channel)
            | is_unexcused_cancellation(rules)
        )
        .select(*_ORDER_COLUMNS, "channel_id", "cancel_proposer", "cancel_reason")
    )


def orders_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per merchant and raw status, exposing misspelt statuses that the KPIs ignore."""
    orders = Warehouse.of(spark, source).table("platform_orders")
    return orders.groupBy("merchant_id", "status").agg(count("*").alias("order_rows"))


def merchant_prep_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each merchant's unrounded mean preparation time over all completed orders."""
    orders = completed_orders(spark, source)
    return orders.groupBy("merchant_id").agg(
        avg(_PREP_DURATION_COLUMN).alias("avg_prep_seconds")
    )


def store_prep_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each store's all-time mean preparation time, rounded as in the reports."""
    totals = aggregate_store_prep_times(Warehouse.of(spark, source), lit(True))
    avg_prep_seconds = rounded_ratio("prep_seconds", "prep_count", SECONDS_PLACES)
    return totals.select("store_id", avg_prep_seconds.alias("avg_prep_seconds"))


def merchant_cancellations(spark: SparkSession, source: Source) -> DataFrame:
    """Count store-fault cancellations per merchant, including duplicate rows as the KPI does."""
    cancelled_orders = store_fault_cancellations(spark, source)
    return cancelled_orders.groupBy("merchant_id").agg(
        count("*").alias("cancellations")
    )


def orders_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per local date across all stores. Null timestamps group under a null date."""
    return (
        order_overview(spark, source)
        .groupBy("local_day")
        .agg(count("*").alias("order_rows"))
    )


def orders_per_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per local hour of the day across all stores."""
    warehouse = Warehouse.of(spark, source)
    hour = local_hour("ordered_at", warehouse.rules.zone).alias("local_hour")
    return (
        warehouse.table("platform_orders")
        .groupBy(hour)
        .agg(count("*").alias("order_rows"))
    )


def orders_per_past_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per day across all stores, for dates before today.

    Only these dates can start a period in today's report.
    """
    return orders_per_day(spark, source).where(col("local_day") < today())


def orders_per_week_label(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per week label across all stores, without month-to-date accumulation."""
    warehouse = Warehouse.of(spark, source)
    return (
        orders_per_day(spark, warehouse)
        .join(warehouse.table("reference_dates"), expr("local_day = date"))
        .groupBy(week_label().alias("week_year"))
        .agg(F.sum("order_rows").alias("order_rows"))
    )
