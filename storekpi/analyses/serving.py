"""Kitchen serving time analyses based on POS timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    when,
)

from storekpi.functions.clock import iso_weekday, local_day, local_hour, local_month
from storekpi.operators.quantiles import (
    with_cumulative_weights,
    percentile,
    is_within_percentile,
)
from storekpi.operators.running import with_running_totals_by_time, intervals_to_events
from storekpi.operators.totals import union_by_name
from storekpi.plans.populations import (
    get_completed_brand_rows,
    completed_sales,
    filter_valid_references,
    timed_sales,
)
from storekpi.sources.folders import materialize
from storekpi.sources.warehouse import Source, Warehouse


def serving_time_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count fast, medium and slow delivery orders per store, weekday and hour to plan staffing."""
    warehouse = Warehouse.of(spark, source)
    rules = warehouse.rules
    seconds = col("serving_seconds")
    slow_orders = count_if(seconds > rules.slow_above)
    hourly_stats = (
        timed_sales(warehouse)
        .groupBy(
            "store_id",
            iso_weekday(local_day("ordered_at", rules.zone)).alias("iso_weekday"),
            local_hour("ordered_at", rules.zone).alias("local_hour"),
        )
        .agg(
            count_if(seconds < rules.fast_below).alias("fast_orders"),
            count_if(seconds.between(rules.fast_below, rules.slow_above)).alias(
                "medium_orders"
            ),
            slow_orders.alias("slow_orders"),
            (slow_orders / count("*")).alias("slow_share"),
            avg(seconds).alias("avg_serving_seconds"),
        )
    )
    return filter_valid_references(warehouse, hourly_stats, "stores")


def serving_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact p50, p90 and p99 serving times per store and month.

    The trimmed mean excludes values above p90, so tickets left open by mistake do not skew it.
    """
    warehouse = Warehouse.of(spark, source)
    keys = ["store_id", "month_start"]
    histogram = (
        timed_sales(warehouse)
        .withColumn("month_start", local_month("ordered_at", warehouse.rules.zone))
        .groupBy(*keys, "serving_seconds")
        .agg(count("*").alias("weight"))
    )
    trimmed_weight = when(is_within_percentile(90), col("weight").cast("double"))
    monthly_stats = (
        with_cumulative_weights(histogram, keys, "serving_seconds")
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("order_count"),
            *[
                percentile("serving_seconds", p).alias(f"p{p}_seconds")
                for p in (50, 90, 99)
            ],
            (
                F.sum(trimmed_weight * col("serving_seconds")) / F.sum(trimmed_weight)
            ).alias("trimmed_mean_seconds"),
        )
    )
    return filter_valid_references(warehouse, monthly_stats, "stores")


def kitchen_load_at_accept(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate serving time by the number of other tickets open at acceptance.

    Used to estimate kitchen capacity. Load is the running sum of ticket open and close events,
    which avoids a self-join on tickets.
    """
    warehouse = Warehouse.of(spark, source)
    rules = warehouse.rules
    seconds = col("serving_seconds")
    tickets = (
        completed_sales(warehouse)
        .where(isnotnull("store_id") & (seconds > rules.serving_floor))
        .select("store_id", "external_id", "accepted_at", "ready_at", seconds)
    )
    events = intervals_to_events(tickets, ["store_id"], "accepted_at", "ready_at")
    load_stats = (
        with_running_totals_by_time(
            events, ["store_id"], "at", sums=["opened"], bucket="bucket"
        )
        .where("opened = 1")
        .groupBy("store_id", expr("opened_so_far - 1 AS open_tickets"))
        .agg(
            count("*").alias("ticket_count"),
            avg(seconds).alias("avg_serving_seconds"),
            avg((seconds > rules.slow_above).cast("int")).alias("slow_share"),
        )
    )
    return filter_valid_references(warehouse, load_stats, "stores")


def brand_pair_serving(spark: SparkSession, source: Source) -> DataFrame:
    """Compute order count, lift and slow order count for each pair of brands ordered together.

    Orders are pre-aggregated by brand set, so pairs are generated from only a few distinct sets,
    each bounded by the size of the brand table.
    """
    warehouse = Warehouse.of(spark, source)
    is_slow = col("serving_seconds") > warehouse.rules.slow_above
    slow_order_codes = (
        completed_sales(warehouse)
        .where(is_slow)
        .selectExpr("external_id", "true AS slow")
    )
    baskets = materialize(
        union_by_name(
            [
                get_completed_brand_rows(warehouse).select("external_id", "brand_id"),
                slow_order_codes,
            ]
        )
        .groupBy("external_id")
        .agg(
            expr("sort_array(collect_set(brand_id)) AS brands"),
            expr("any(slow) AS slow"),
        )
        .where("size(brands) > 0")
        .groupBy("brands")
        .agg(expr("count(*) AS orders"), expr("count_if(slow) AS slow_orders"))
    )
    basket_brands = baskets.withColumn("brand_a", explode("brands"))
    orders_a = basket_brands.groupBy("brand_a").agg(
        expr("double(sum(orders)) AS orders_a")
    )
    orders_b = orders_a.toDF("brand_b", "orders_b")
    expected_count = (
        col("orders_a") * col("orders_b") / baskets.agg(F.sum("orders")).scalar()
    )
    return (
        basket_brands.withColumn("brand_b", explode("brands"))
        .where("brand_a < brand_b")
        .groupBy("brand_a", "brand_b")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("slow_orders").alias("slow_orders"),
        )
        .join(broadcast(orders_a), "brand_a")
        .join(broadcast(orders_b), "brand_b")
        .withColumn("lift", col("order_count") / expected_count)
        .select("brand_a", "brand_b", "order_count", "lift", "slow_orders")
    )
