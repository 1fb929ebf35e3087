"""Menu item outage analyses: frequency, reasons, duration and impact on orders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    last_day,
    lead,
    lit,
    row_number,
    signum,
    unix_date,
    when,
)

from storekpi.functions.clock import local_day, month_start
from storekpi.functions.conditions import is_completed
from storekpi.functions.day_sets import (
    day_set_to_dates,
    collect_day_set,
    days_with_majority,
    has_day,
)
from storekpi.functions.measures import unavailability
from storekpi.operators.joins import join_dimension
from storekpi.plans.populations import (
    get_availability_readings,
    filter_valid_references,
    get_valid_merchants,
    with_reason,
)
from storekpi.sources.warehouse import Source, Warehouse


def top_unavailable_items(
    spark: SparkSession, source: Source, top: int = 5
) -> DataFrame:
    """Return the items with the most full-day outages for each store and month."""
    warehouse = Warehouse.of(spark, source)
    readings = get_availability_readings(warehouse).where("availability_percentage = 0")
    grouped_readings = readings.groupBy(
        "merchant_id", month_start("date").alias("month_start"), "item_name"
    )
    outages = grouped_readings.agg(collect_day_set(lit(True), "date").alias("days"))
    merchants = get_valid_merchants(warehouse, "stores").select(
        "merchant_id", "store_id"
    )
    rank_window = Window.partitionBy("store_id", "month_start").orderBy(
        desc("out_days"), desc("merchant_days"), "item_name"
    )
    return (
        join_dimension(outages, merchants, "merchant_id", raw=readings)
        .groupBy("store_id", "month_start", "item_name")
        .agg(
            expr("bigint(bit_count(bit_or(days))) AS out_days"),
            expr("sum(bit_count(days)) AS merchant_days"),
        )
        .withColumn("item_rank", row_number().over(rank_window))
        .where(col("item_rank") <= top)
        .selectExpr(
            "store_id",
            "month_start",
            "bigint(item_rank) AS item_rank",
            "item_name",
            "out_days",
            "merchant_days",
        )
    )


def unavailability_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each brand's monthly menu downtime by reason, including reasons excluded from the KPI."""
    warehouse = Warehouse.of(spark, source)
    downtime = (
        warehouse.table("mar_items")
        .where("date IS NOT NULL")
        .where("availability_percentage >= 0 AND availability_percentage < 100")
        .groupBy(
            "merchant_id", month_start("date").alias("month_start"), "mar_reason_id"
        )
        .agg(
            count("*").alias("row_count"),
            F.sum(unavailability(col("availability_percentage"))).alias(
                "lost_item_days"
            ),
        )
    )
    reason_kind = (
        when(isnull("mar_reason_id"), "none")
        .when(isnull("reason_counts"), "unknown")
        .when(col("reason_counts"), "counted")
        .otherwise("other")
    )
    brand_total = F.sum("lost_item_days").over(
        Window.partitionBy("brand_id", "month_start")
    )
    return (
        with_reason(warehouse, downtime)
        .join(get_valid_merchants(warehouse, "brands"), "merchant_id")
        .groupBy(
            "brand_id", "month_start", reason_kind.alias("reason_kind"), "reason_text"
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("lost_item_days").alias("lost_item_days"),
        )
        .withColumn("lost_share", col("lost_item_days") / brand_total)
    )


def item_outage_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find each item's runs of consecutive outage days and flag whether it recovered afterwards.

    Each day uses its most recently synced row, with ties resolved to the lowest availability.
    """
    item_keys = ["merchant_id", "item_name"]
    # Only the sign of the latest value matters. Comparing maxima of `synced_at` computes it in
    # a hash aggregate, whereas selecting the latest row would sort the largest table.
    latest_sign_sql = """
        CASE max(synced_at)
            WHEN max(if(sign < 0, synced_at, NULL)) THEN -1
            WHEN max(if(sign = 0, synced_at, NULL)) THEN 0
            ELSE 1
        END
    """
    readings = get_availability_readings(Warehouse.of(spark, source))
    readings_with_sign = readings.withColumn("sign", signum("availability_percentage"))
    daily_status = (
        _filter_outage_and_next_days(readings_with_sign)
        .groupBy(*item_keys, "date")
        .agg(expr(latest_sign_sql).alias("sign"))
    )
    day_window = Window.partitionBy(*item_keys).orderBy("date")
    # Gaps and islands: the date minus the running count of outage days is constant within a run.
    spell_id = unix_date("date") - count_if(col("sign") == 0).over(day_window)
    next_available_date = lead(expr("if(sign > 0, date, NULL)")).over(day_window)
    return (
        daily_status.withColumns(
            {
                "spell": spell_id,
                "back": next_available_date.eqNullSafe(date_add("date", 1)),
            }
        )
        .where("sign = 0")
        .groupBy(*item_keys, "spell")
        .agg(
            expr("min(date) AS start_day"),
            expr("max(date) AS end_day"),
            expr("count(*) AS spell_days"),
            expr("any(back) IS TRUE AS recovered"),
        )
        .drop("spell")
    )


def cross_channel_menu_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Find items that were unavailable all day on one channel but available all day on another.

    Channels are compared within a store and brand. An item is unavailable on a channel if all
    its readings for the day are 0, and available if all are at least 100.
    """
    warehouse = Warehouse.of(spark, source)
    availability = col("availability_percentage")
    item_month_keys = ["store_id", "brand_id", "item_name", "month_start"]
    listings = (
        get_availability_readings(warehouse)
        .groupBy("merchant_id", "item_name", month_start("date").alias("month_start"))
        .agg(
            collect_day_set(availability < 100, "date").alias("not_on"),
            collect_day_set(availability != 0, "date").alias("not_off"),
        )
    )
    merchants = warehouse.dimension("merchants").dropna()
    mismatched_items = (
        join_dimension(
            listings, merchants, "merchant_id", raw=get_availability_readings(warehouse)
        )
        .groupBy(*item_month_keys, "channel_id")
        .agg(
            expr("bit_or(not_on) & ~bit_or(not_off) AS off_days"),
            expr("bit_or(not_off) & ~bit_or(not_on) AS on_days"),
        )
        .groupBy(*item_month_keys)
        .agg(
            expr(
                "sort_array(collect_list(struct(channel_id, off_days, on_days))) AS channels"
            ),
            expr("bit_or(off_days) & bit_or(on_days) AS mismatches"),
        )
        .where("mismatches <> 0")
    )

    def format_matching_channels(day_set_field: str) -> Column:
        matching = F.filter(
            "channels", lambda channel: has_day(channel[day_set_field], "local_day")
        )
        return array_join(matching["channel_id"].cast("array<string>"), ",")

    mismatch_days = explode(day_set_to_dates(col("mismatches"), "month_start"))
    return mismatched_items.withColumn("local_day", mismatch_days).select(
        "store_id",
        "brand_id",
        "item_name",
        "local_day",
        format_matching_channels("off_days").alias("off_channels"),
        format_matching_channels("on_days").alias("on_channels"),
    )


def outage_order_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the orders each merchant lost on days when at least half its menu was unavailable.

    The baseline is the merchant's average order count on days with no full-day item outages.
    """
    warehouse = Warehouse.of(spark, source)
    month = month_start("date").alias("month_start")
    menu_status = (
        get_availability_readings(warehouse)
        .groupBy("merchant_id", month, "item_name")
        .agg(
            collect_day_set(lit(True), "date").alias("tracked"),
            collect_day_set(col("availability_percentage") == 0, "date").alias("out"),
        )
        .groupBy("merchant_id", "month_start")
        .agg(
            days_with_majority("out", "tracked").alias("outage"),
            expr("bit_or(tracked) & ~bit_or(out) AS normal"),
        )
    )
    daily_orders = (
        warehouse.table("platform_orders")
        .where(is_completed() & isnotnull("ordered_at"))
        .groupBy(
            "merchant_id", local_day("ordered_at", warehouse.rules.zone).alias("date")
        )
        .agg(count_distinct("external_id").alias("orders"))
        .select("*", month)
    )

    def sum_orders(day_set_col: str) -> Column:
        return F.sum(when(has_day(day_set_col, "date"), col("orders")).otherwise(0))

    merchant_impact = (
        menu_status.join(daily_orders, ["merchant_id", "month_start"], "left")
        .groupBy(*menu_status.columns)
        .agg(
            sum_orders("outage").alias("outage_orders"),
            sum_orders("normal").alias("normal_orders"),
        )
        .groupBy("merchant_id")
        .agg(
            expr("sum(bit_count(outage)) AS outage_days"),
            expr("sum(bit_count(normal)) AS normal_days"),
            expr(
                "try_divide(sum(outage_orders), sum(bit_count(outage))) AS outage_day_orders"
            ),
            expr(
                "try_divide(sum(normal_orders), sum(bit_count(normal))) AS normal_day_orders"
            ),
        )
        .where("outage_days > 0 AND normal_days > 0")
        .withColumn(
            "lost_orders", expr("(normal_day_orders - outage_day_orders) * outage_days")
        )
    )
    return filter_valid_references(warehouse, merchant_impact, "merchants")


def _filter_outage_and_next_days(readings: DataFrame) -> DataFrame:
    """Keep all of an item's readings for each day with a `sign` of 0 and for the following day."""
    item_keys = ["merchant_id", "item_name"]
    outages = (
        readings.where("sign = 0")
        .selectExpr(*item_keys, "explode(array(date, date_add(date, 1))) AS day")
        .groupBy(*item_keys, month_start("day").alias("month_start"))
        .agg(collect_day_set(lit(True), "day").alias("days"))
        .withColumnsRenamed({"merchant_id": "out_merchant", "item_name": "out_item"})
    )
    # Using `last_day` as the month join key forces a dedicated shuffle on both sides, so adaptive
    # query execution can split partitions skewed by heavily duplicated readings.
    join_condition = (
        expr("merchant_id = out_merchant AND item_name = out_item")
        & (last_day("date") == last_day("month_start"))
        & has_day("days", "date")
    )
    # A shuffle hash join avoids sorting the readings. The build side has only one row per item
    # and outage month.
    return readings.join(outages.hint("shuffle_hash"), join_condition, "left_semi")
