"""Drilldowns into the sales orders and brand rows used for transactions and slow-serving share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from storekpi.functions.clock import local_datetime, local_time, to_instant
from storekpi.functions.conditions import is_delivery, is_not_deleted
from storekpi.functions.measures import speed_band, pos_serving_seconds
from storekpi.plans.populations import timed_sales, transaction_rows
from storekpi.plans.servings import get_rows_with_order_code, count_servings_by_order
from storekpi.sources.warehouse import Source, Warehouse

_SALE_COLUMNS = ["reference_external_id", "store_id"]


def sales_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return all sales orders after schema validation."""
    return Warehouse.of(spark, source).table("salesorders")


def live_sales_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales orders that have not been voided."""
    return (
        sales_orders(spark, source)
        .where(is_not_deleted())
        .select(*_SALE_COLUMNS, "ordered_at", "status")
    )


def delivery_sales_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales orders placed on a known delivery platform, with the platform name."""
    warehouse = Warehouse.of(spark, source)
    platforms = warehouse.dimension("channels").where(is_delivery(warehouse.rules))
    sales = warehouse.table("salesorders")
    return sales.join(platforms, "channel_id").selectExpr(
        *_SALE_COLUMNS, "name AS channel"
    )


def sales_wall_clocks(spark: SparkSession, source: Source) -> DataFrame:
    """Return when each sales order was placed, in the store's local time."""
    warehouse = Warehouse.of(spark, source)
    local_ts = local_datetime("ordered_at", warehouse.rules.zone)
    return warehouse.table("salesorders").select(
        *_SALE_COLUMNS, local_ts.alias("local_at")
    )


def sales_times_of_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sales order's local time of day, formatted as in the serving detail."""
    warehouse = Warehouse.of(spark, source)
    time_of_day = local_time("ordered_at", warehouse.rules.zone)
    return warehouse.table("salesorders").select(
        *_SALE_COLUMNS, time_of_day.alias("local_time")
    )


def ticket_instants(spark: SparkSession, source: Source) -> DataFrame:
    """Convert the POS `TIMESTAMP_NTZ` columns to timestamps comparable with `ordered_at`."""
    pos_timestamps = [
        to_instant(col(name)).alias(name) for name in ("accepted_at", "ready_at")
    ]
    return sales_orders(spark, source).select(
        *_SALE_COLUMNS, "ordered_at", *pos_timestamps
    )


def ticket_seconds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sales order's POS serving time, including null and negative values."""
    return sales_orders(spark, source).select(
        *_SALE_COLUMNS, pos_serving_seconds().alias("serving_seconds")
    )


def timed_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return completed delivery sales whose POS serving time exceeds the minimum threshold."""
    return timed_sales(Warehouse.of(spark, source))


def tickets_per_speed_band(spark: SparkSession, source: Source) -> DataFrame:
    """Count sales orders per store and POS serving time band (`unknown` if the time is null)."""
    warehouse = Warehouse.of(spark, source)
    band = speed_band(pos_serving_seconds(), warehouse.rules).alias(
        "serving_time_range"
    )
    sales = warehouse.table("salesorders")
    return sales.groupBy("store_id", band).agg(count("*").alias("tickets"))


def store_slow_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Count timed and slow tickets per store, before fan-out from the brand and platform joins."""
    warehouse = Warehouse.of(spark, source)
    slow_count = count_if(col("serving_seconds") > warehouse.rules.slow_above).alias(
        "slow_tickets"
    )
    return (
        timed_sales(warehouse)
        .groupBy("store_id")
        .agg(count("*").alias("tickets"), slow_count)
    )


def order_servings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total and slow servings that each order adds to its store's slow-serving share."""
    return count_servings_by_order(Warehouse.of(spark, source)).where("servings > 0")


def coded_brand_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return order-brand rows with an order code. Rows without one are excluded from all KPIs."""
    order_brands = get_rows_with_order_code(
        Warehouse.of(spark, source), "salesorder_brands"
    )
    return order_brands.select("external_id", "store_id", "brand_id", "status")


def transaction_lines(spark: SparkSession, source: Source) -> DataFrame:
    """The order-brand rows that make up transactions: completed, online, of an undeleted brand."""
    order_brands = transaction_rows(Warehouse.of(spark, source))
    return order_brands.select(
        "external_id", "store_id", "brand_id", "channel_id", "ordered_at"
    )


def store_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Count all-time distinct online transactions per store."""
    order_brands = transaction_lines(spark, source)
    return order_brands.groupBy("store_id").agg(
        count_distinct("external_id").alias("transactions")
    )
