"""Rolling complaint rates and service performance leading up to each complaint."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    expr,
    lead,
    least,
)

from storekpi.functions.clock import DAY, local_day, add_seconds
from storekpi.operators.running import with_running_totals_by_time
from storekpi.operators.totals import union_by_name
from storekpi.plans.calendar import explode_calendar_days
from storekpi.plans.populations import (
    filter_known_stores,
    get_complaint_rate_events,
    get_valid_complaints,
    filter_valid_references,
    timed_sales,
)
from storekpi.sources.warehouse import Source, Warehouse


def rolling_complaint_rate(
    spark: SparkSession, source: Source, window_days: int = 28
) -> DataFrame:
    """Compute each store's trailing complaint rate for every day whose window has transactions.

    Distinct counts are exact without exploding each row into all its windows. Each occurrence of
    an order or review emits a +1 delta on its day, and a -1 delta when it expires from the window
    or is superseded by a later occurrence.
    """
    warehouse = Warehouse.of(spark, source)
    item_keys = ["store_id", "is_complaint", "item"]
    next_occurrence = lead("day").over(Window.partitionBy(*item_keys).orderBy("day"))
    deltas = (
        get_complaint_rate_events(warehouse)
        .select(*item_keys, local_day("at", warehouse.rules.zone).alias("day"))
        .distinct()
        .withColumn("gone", least(date_add("day", window_days), next_occurrence))
        .selectExpr(
            "store_id", "is_complaint", "stack(2, day, 1, gone, -1) AS (since, step)"
        )
        .groupBy("store_id", "since")
        .agg(
            expr("sum(if(is_complaint, 0, step)) AS transactions"),
            expr("sum(if(is_complaint, step, 0)) AS complaints"),
        )
    )
    day_window = Window.partitionBy("store_id").orderBy("since")
    running_totals = filter_valid_references(warehouse, deltas, "stores").select(
        "store_id",
        "since",
        date_sub(lead("since").over(day_window), 1).alias("until"),
        F.sum("transactions").over(day_window).alias("transactions"),
        F.sum("complaints").over(day_window).alias("complaints"),
    )
    active_periods = running_totals.where("transactions > 0")
    return explode_calendar_days(
        warehouse, active_periods, "since", "until", "window_end"
    ).selectExpr(
        "store_id",
        "window_end",
        "transactions",
        "complaints",
        "complaints / transactions AS complain_rate",
    )


def complaint_service_context(spark: SparkSession, source: Source) -> DataFrame:
    """Count the store's orders and slow orders in the 24 hours before each valid complaint.

    Reviews do not reference an order, so this is the best available proxy for a cause. Counts are
    the difference between the store's running totals at the window bounds, avoiding a range join.
    """
    warehouse = Warehouse.of(spark, source)
    is_slow = col("serving_seconds") > warehouse.rules.slow_above
    orders = (
        timed_sales(warehouse)
        .where("store_id IS NOT NULL")
        .groupBy("store_id", col("ordered_at").alias("at"))
        .agg(count("*").alias("orders"), count_if(is_slow).alias("slow"))
        .withColumn("slow_at", expr("if(slow > 0, at, NULL)"))
    )
    window_bounds = (
        filter_known_stores(
            warehouse, get_valid_complaints(warehouse).where("reviewed_at IS NOT NULL")
        )
        .groupBy("review_id", "store_id")
        .agg(F.min("reviewed_at").alias("end"))
        .withColumn("before", add_seconds("end", -DAY) - expr("INTERVAL 1 MICROSECOND"))
        .selectExpr(
            "review_id", "store_id", "stack(2, end, 1, before, -1) AS (at, sign)"
        )
    )
    timeline = with_running_totals_by_time(
        union_by_name([orders, window_bounds]),
        ["store_id"],
        "at",
        sums=["orders", "slow"],
        maxima=["slow_at"],
    )
    return (
        timeline.where("sign IS NOT NULL")
        .groupBy("review_id", "store_id")
        .agg(
            expr("max(at) AS complained_at"),
            expr("sum(sign * orders_so_far) AS orders_24h"),
            expr("sum(sign * slow_so_far) AS slow_orders_24h"),
            expr("max(slow_at_so_far) AS last_slow_order_at"),
        )
    )
