"""Base datasets for the KPIs, shared by reports, audits and analyses.

Stores and merchants grow with the business, so they are never broadcast without a size check. To
avoid skew, facts are either pre-aggregated by join key or joined with `join_dimension`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, when
from pyspark.sql.types import DateType

from storekpi.functions.clock import local_day, on_local_days
from storekpi.functions.conditions import (
    is_complaint,
    is_completed,
    is_delivery,
    is_not_deleted,
    is_online,
    is_scored_brand,
    is_store_fault,
)
from storekpi.functions.measures import pos_serving_seconds
from storekpi.operators.joins import join_dimension
from storekpi.sources.schemas import EVENT_TIME_COLUMNS, FOREIGN_KEYS, SCHEMAS
from storekpi.sources.warehouse import Warehouse


def business_day(warehouse: Warehouse, table: str) -> Column:
    """Return a fact table's local event date. Availability rows already have local dates."""
    time_column = EVENT_TIME_COLUMNS[table]
    if SCHEMAS[table][time_column].dataType == DateType():
        return col(time_column)
    return local_day(time_column, warehouse.rules.zone)


def in_business_day_range(
    warehouse: Warehouse, table: str, start_date: date, end_date: date
) -> Column:
    """Return a pushdown-friendly predicate for `business_day` being in the inclusive date range."""
    time_column = EVENT_TIME_COLUMNS[table]
    if SCHEMAS[table][time_column].dataType == DateType():
        return col(time_column).between(start_date, end_date)
    return on_local_days(col(time_column), start_date, end_date, warehouse.rules.zone)


def filter_known_stores(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Keep fact rows whose store exists, using a skew-aware semi join."""
    return join_dimension(facts, warehouse.ids("stores"), "store_id", "left_semi")


def filter_valid_references(
    warehouse: Warehouse, df: DataFrame, *dimensions: str
) -> DataFrame:
    """Keep rows whose foreign keys have a match in all the given dimensions.

    For stores and merchants, pass pre-aggregated rows rather than raw facts to avoid skew.
    """
    for name in dimensions:
        df = df.join(warehouse.ids(name), FOREIGN_KEYS[name], "left_semi")
    return df


def get_valid_merchants(warehouse: Warehouse, *dimensions: str) -> DataFrame:
    """Return merchants with valid foreign keys to the given dimensions (stores, brands, channels)."""
    return filter_valid_references(
        warehouse, warehouse.dimension("merchants"), *dimensions
    )


def get_delivery_merchants(warehouse: Warehouse) -> DataFrame:
    """Return delivery platform merchants whose store exists."""
    return get_valid_merchants(warehouse, "stores").where(is_delivery(warehouse.rules))


def get_menu_score_merchants(warehouse: Warehouse) -> DataFrame:
    """Return merchants whose brand exists, even if soft-deleted, and is in the weekly menu score."""
    return get_valid_merchants(warehouse, "brands").where(
        is_scored_brand(warehouse.rules)
    )


def get_completed_brand_rows(warehouse: Warehouse) -> DataFrame:
    """Completed order-brand rows with an order code, `external_id`, and an undeleted brand."""
    completed_df = (
        warehouse.table("salesorder_brands")
        .where(is_completed() & isnotnull("reference_external_id"))
        .withColumnRenamed("reference_external_id", "external_id")
        .drop("status", "synced_at")
    )
    active_brands = (
        warehouse.dimension("brands").where(is_not_deleted()).select("brand_id")
    )
    return completed_df.join(active_brands, "brand_id", "left_semi")


def transaction_rows(warehouse: Warehouse) -> DataFrame:
    """Return completed online order-brand rows. Each distinct order code is one transaction."""
    return get_completed_brand_rows(warehouse).where(is_online(warehouse.rules))


def get_valid_complaints(warehouse: Warehouse) -> DataFrame:
    """Return valid complaints. A `review_id` is duplicated if the review was resent or edited."""
    complaints = warehouse.table("reviews").where(is_complaint(warehouse.rules))
    return complaints.selectExpr("id AS review_id", "store_id", "reviewed_at")


def get_complaint_rate_events(warehouse: Warehouse) -> DataFrame:
    """Union sales and complaints as `store_id`, `is_complaint`, `item` (the id to count) and `at`."""
    sales = transaction_rows(warehouse).selectExpr(
        "store_id", "false AS is_complaint", "external_id AS item", "ordered_at AS at"
    )
    complaints = get_valid_complaints(warehouse).selectExpr(
        "store_id",
        "true AS is_complaint",
        "string(review_id) AS item",
        "reviewed_at AS at",
    )
    return sales.unionByName(complaints).where(
        "store_id IS NOT NULL AND at IS NOT NULL"
    )


def completed_sales(warehouse: Warehouse) -> DataFrame:
    """Return completed, non-voided sales orders with `serving_seconds` from the POS."""
    return (
        warehouse.table("salesorders")
        .where(is_completed() & is_not_deleted())
        .select(
            col("reference_external_id").alias("external_id"),
            "store_id",
            "channel_id",
            "ordered_at",
            "accepted_at",
            "ready_at",
            pos_serving_seconds().alias("serving_seconds"),
        )
    )


def timed_sales(warehouse: Warehouse) -> DataFrame:
    """Return completed delivery sales with an order time and a serving time above `serving_floor`."""
    rules = warehouse.rules
    has_valid_serving_time = col("serving_seconds") > rules.serving_floor
    return (
        completed_sales(warehouse)
        .where(is_delivery(rules) & has_valid_serving_time & isnotnull("ordered_at"))
        .select("store_id", "channel_id", "ordered_at", "serving_seconds")
    )


def get_availability_readings(warehouse: Warehouse) -> DataFrame:
    """Return availability rows with a non-null merchant, date, item and percentage."""
    required_columns = ["merchant_id", "date", "item_name", "availability_percentage"]
    return warehouse.table("mar_items").where(
        " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    )


def with_reason(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Add `reason_text`, `reason_counts` and `is_counted` to availability rows.

    `reason_counts` is null if no reason matches. `is_counted` is true if the reason is the store's
    fault or `mar_reason_id` is null; all other rows are excluded from the KPI entirely.
    """
    is_counted_reason = (
        col("text").isin(*warehouse.rules.counted_reasons).eqNullSafe(True)
    )
    reasons = warehouse.dimension("mar_reasons").select(
        "mar_reason_id",
        col("text").alias("reason_text"),
        is_counted_reason.alias("reason_counts"),
    )
    return items.join(reasons, "mar_reason_id", "left").withColumn(
        "is_counted", expr("mar_reason_id IS NULL OR reason_counts IS TRUE")
    )


def get_counted_availability(warehouse: Warehouse) -> DataFrame:
    """Return the availability rows included in the menu KPI."""
    items = warehouse.table("mar_items").drop("synced_at")
    return with_reason(warehouse, items).where("is_counted")


def aggregate_merchant_orders(
    warehouse: Warehouse, orders: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Aggregate order counts, prep times and store-fault cancellations by merchant and `group_by`."""
    completed = is_completed()
    prep_duration = when(completed, col("kitchen_preparation_duration"))
    return orders.groupBy("merchant_id", *group_by).agg(
        count("*").alias("order_rows"),
        count_if(completed).alias("completed_rows"),
        count(prep_duration).alias("prep_count"),
        # Summing as double is exact for integers up to 2^53 and avoids overflow beyond that.
        F.sum(prep_duration.cast("double")).alias("prep_seconds"),
        count_if(is_store_fault(warehouse.rules)).alias("cancellations"),
    )


def aggregate_reported_orders(
    warehouse: Warehouse, orders: DataFrame, *group_by: str
) -> DataFrame:
    """Return `aggregate_merchant_orders` with `store_id`, applying the reports' channel rules.

    Preparation times count only on delivery platforms; cancellations count on any known channel.
    """
    channels = warehouse.ids("channels").withColumn("on_known_channel", lit(True))
    return (
        aggregate_merchant_orders(warehouse, orders, *group_by)
        .join(warehouse.dimension("merchants"), "merchant_id")
        .join(channels, "channel_id", "left")
        .withColumn("delivers", is_delivery(warehouse.rules))
        .selectExpr(
            "store_id",
            *group_by,
            "if(delivers, completed_rows, 0) AS completed_rows",
            "if(delivers, prep_count, 0) AS prep_count",
            "if(delivers, prep_seconds, 0) AS prep_seconds",
            "if(on_known_channel, cancellations, 0) AS cancellations",
        )
    )


def aggregate_store_prep_times(
    warehouse: Warehouse, condition: Column, **group_by: Column
) -> DataFrame:
    """Aggregate completed delivery orders matching `condition` by known store and `group_by`."""
    orders = (
        warehouse.table("platform_orders")
        .where(is_completed() & isnotnull("ordered_at") & condition)
        .withColumns(group_by)
    )
    measures = ("completed_rows", "prep_count", "prep_seconds")
    return (
        aggregate_merchant_orders(warehouse, orders, *group_by)
        .join(get_delivery_merchants(warehouse), "merchant_id")
        .groupBy("store_id", *group_by)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
