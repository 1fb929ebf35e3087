"""All five KPIs in one schema, summed by month, store, brand, channel, hour, item and reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, when

from storekpi.functions.clock import local_hour, local_month, month_start
from storekpi.functions.conditions import is_completed, is_delivery, is_store_fault
from storekpi.functions.measures import unavailability
from storekpi.operators.joins import join_dimension
from storekpi.operators.totals import sum_by_key
from storekpi.plans.populations import (
    get_complaint_rate_events,
    get_counted_availability,
    get_valid_merchants,
    transaction_rows,
)
from storekpi.plans.servings import get_rows_with_order_code, expand_servings_by_brand
from storekpi.sources.warehouse import Warehouse

DIMENSIONS = ("store_id", "brand_id", "channel_id", "local_hour", "item_name", "reason")


def build_kpi_cells(warehouse: Warehouse) -> DataFrame:
    """Return one row per `kpi`, `month_start` and `DIMENSIONS`; inapplicable dimensions are null.

    For any set of cells, the KPI is `sum(numerator) / sum(denominator)`. `squares` and `products`
    hold the sums of squares and cross products needed to compute its variance.
    """
    events = [
        _unavailability_events(warehouse),
        _preparation_events(warehouse),
        *_cancellation_events(warehouse),
        _complaint_events(warehouse),
        _serving_events(warehouse),
    ]
    return sum_by_key(["kpi", "month_start", *DIMENSIONS], *events).where(
        "month_start IS NOT NULL"
    )


def _to_kpi_events(
    kpi: str, df: DataFrame, numerator: Column, denominator: Column, weight: str = "1D"
) -> DataFrame:
    """Convert rows to KPI events weighted by `weight`. Each event's denominator must be 0 or 1."""
    return df.withColumns({"_top": numerator, "_bottom": denominator}).selectExpr(
        f"'{kpi}' AS kpi",
        "month_start",
        *[name for name in DIMENSIONS if name in df.columns],
        f"{weight} * _top AS numerator",
        f"{weight} * _bottom AS denominator",
        f"{weight} * _top * _top AS squares",
        f"{weight} * _top * _bottom AS products",
    )


def _local_time_dimensions(warehouse: Warehouse, time_col: str) -> dict[str, Column]:
    zone = warehouse.rules.zone
    return {
        "month_start": local_month(time_col, zone),
        "local_hour": local_hour(time_col, zone),
    }


def _unavailability_events(warehouse: Warehouse) -> DataFrame:
    unavailable_share = unavailability(col("availability_percentage"))
    items = (
        get_counted_availability(warehouse)
        .where("availability_percentage IS NOT NULL")
        .select(
            "merchant_id",
            "item_name",
            month_start("date").alias("month_start"),
            coalesce("reason_text", when(unavailable_share > 0, "none given")).alias(
                "reason"
            ),
            unavailable_share.alias("lost"),
        )
    )
    enriched_items = join_dimension(
        items, warehouse.dimension("merchants"), "merchant_id"
    )
    return _to_kpi_events("menu_unavailability", enriched_items, col("lost"), lit(1))


def _preparation_events(warehouse: Warehouse) -> DataFrame:
    prep_seconds = col("kitchen_preparation_duration")
    orders = (
        warehouse.table("platform_orders")
        .where(is_completed() & prep_seconds.isNotNull())
        .select("merchant_id", "ordered_at", prep_seconds)
        .withColumns(_local_time_dimensions(warehouse, "ordered_at"))
    )
    merchants = warehouse.dimension("merchants").where(is_delivery(warehouse.rules))
    return _to_kpi_events(
        "prep_time",
        join_dimension(orders, merchants, "merchant_id"),
        prep_seconds,
        lit(1),
    )


def _cancellation_events(warehouse: Warehouse) -> list[DataFrame]:
    """Build cancellation and transaction events, attributed to the brand of the order's merchant.

    A transaction with no matching platform order falls back to its own brand if it has exactly one.
    """
    rules = warehouse.rules
    time_dimensions = _local_time_dimensions(warehouse, "ordered_at")
    cancellations = (
        warehouse.table("platform_orders")
        .where(is_store_fault(rules))
        .selectExpr("merchant_id", "ordered_at", "cancel_reason AS reason")
        .withColumns(time_dimensions)
    )
    cancellations = join_dimension(
        cancellations, get_valid_merchants(warehouse, "channels"), "merchant_id"
    )
    sales_lines = (
        transaction_rows(warehouse)
        .where(is_delivery(rules))
        .withColumns(time_dimensions)
    )
    sales = sales_lines.groupBy("month_start", "store_id", "external_id").agg(
        expr("if(min(brand_id) = max(brand_id), min(brand_id), NULL) AS only_brand"),
        *[F.min(name).alias(name) for name in ("channel_id", "local_hour")],
    )
    platform_orders = get_rows_with_order_code(warehouse, "platform_orders").select(
        "external_id", "merchant_id"
    )
    order_brands = (
        join_dimension(platform_orders, warehouse.dimension("merchants"), "merchant_id")
        .groupBy("external_id", "store_id")
        .agg(min_by("brand_id", "merchant_id").alias("brand_id"))
    )
    transactions = sales.join(
        order_brands, ["external_id", "store_id"], "left"
    ).withColumn("brand_id", coalesce("brand_id", "only_brand"))
    return [
        _to_kpi_events("cancellation_rate", cancellations, lit(1), lit(0)),
        _to_kpi_events("cancellation_rate", transactions, lit(0), lit(1)),
    ]


def _complaint_events(warehouse: Warehouse) -> DataFrame:
    """Build complaint and transaction events by store only, as review and order hours differ."""
    events = (
        get_complaint_rate_events(warehouse)
        .withColumns(_local_time_dimensions(warehouse, "at"))
        .select("month_start", "store_id", "is_complaint", "item")
        .distinct()
    )
    complaint_flag = col("is_complaint").cast("int")
    return _to_kpi_events("complaint_rate", events, complaint_flag, 1 - complaint_flag)


def _serving_events(warehouse: Warehouse) -> DataFrame:
    unpivot_expr = (
        "stack(2, 1, slow_servings, 0, servings - slow_servings) AS (is_slow, weight)"
    )
    time_dimensions = _local_time_dimensions(warehouse, "ordered_at")
    servings = (
        expand_servings_by_brand(warehouse)
        .withColumns(time_dimensions)
        .selectExpr("*", unpivot_expr)
    )
    return _to_kpi_events(
        "slow_share", servings, col("is_slow"), lit(1), weight="weight"
    )
