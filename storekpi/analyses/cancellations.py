"""Order cancellation analyses: breakdowns by initiator and reason, and burst detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    when,
)

from storekpi.functions.clock import MINUTE, local_month, add_seconds, time_slot
from storekpi.functions.conditions import (
    is_cancelled,
    is_cancelled_by_store,
    is_completed,
    is_store_fault,
    is_unexcused_cancellation,
)
from storekpi.operators.joins import join_dimension
from storekpi.plans.populations import get_valid_merchants
from storekpi.sources.folders import materialize
from storekpi.sources.warehouse import Source, Warehouse


def all_party_cancellations(spark: SparkSession, source: Source) -> DataFrame:
    """Count excused, unexcused (any party) and store-fault cancellations per store and month."""
    warehouse = Warehouse.of(spark, source)
    rules = warehouse.rules
    is_excused_channel = col("channel_id") == rules.excused_channel
    excused_count = when(is_excused_channel, col("excusable")).otherwise(0)
    return (
        _get_cancellations_with_month(warehouse)
        .groupBy("merchant_id", "month_start")
        .agg(
            count("*").alias("cancelled"),
            count_if(~is_unexcused_cancellation(rules)).alias("excusable"),
            count_if(is_store_fault(rules)).alias("at_fault"),
        )
        .join(get_valid_merchants(warehouse, "stores", "channels"), "merchant_id")
        .groupBy("store_id", "month_start")
        .agg(
            F.sum(excused_count).alias("excused_rows"),
            F.sum(col("cancelled") - excused_count).alias("cancellations"),
            F.sum("at_fault").alias("store_fault_rows"),
        )
    )


def cancellation_reason_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each channel's monthly cancellations by proposer and reason.

    `is_counted` flags the combinations included in the cancellation rate.
    """
    warehouse = Warehouse.of(spark, source)
    group_cols = ["month_start", "channel_id"]
    cause_cols = ["cancel_proposer", "cancel_reason"]
    is_counted = is_store_fault(warehouse.rules).eqNullSafe(True).alias("is_counted")
    cancellations = _get_cancellations_with_month(warehouse).select(
        "merchant_id", "month_start", *cause_cols, is_counted
    )
    merchants = get_valid_merchants(warehouse, "channels").select(
        "merchant_id", "channel_id"
    )
    counts = (
        join_dimension(cancellations, merchants, "merchant_id")
        .groupBy(*group_cols, *cause_cols, "is_counted")
        .agg(count("*").alias("cancel_count"))
    )
    # Reasons are free text, so a group can be too large for a window partition. Broadcast the
    # totals instead, which have only one row per month and channel.
    totals = counts.groupBy(*group_cols).agg(F.sum("cancel_count").alias("total"))
    return counts.join(broadcast(totals), group_cols).selectExpr(
        *group_cols,
        *cause_cols,
        "cancel_count",
        "cancel_count / total AS cancel_share",
        "is_counted"
    )


def cancellation_bursts(
    spark: SparkSession, source: Source, gap_minutes: int = 30, min_orders: int = 3
) -> DataFrame:
    """Find episodes of store-initiated cancellations, each within `gap_minutes` of the previous.

    A burst suggests that the kitchen was closed or overloaded but still online. Use
    `completed_orders` to distinguish the two cases.
    """
    warehouse = Warehouse.of(spark, source)
    gap_seconds = gap_minutes * MINUTE
    cancelled_by_store = is_cancelled_by_store(warehouse.rules)
    orders = (
        warehouse.table("platform_orders")
        .where(
            isnotnull("external_id")
            & isnotnull("ordered_at")
            & (cancelled_by_store | is_completed())
        )
        .select("external_id", "merchant_id", "ordered_at", "status")
        .withColumn("slot", time_slot("ordered_at", gap_seconds))
    )
    merchants = get_valid_merchants(warehouse, "stores").select(
        "merchant_id", "store_id"
    )
    cancelled = is_cancelled()
    order_code = col("external_id")
    slots = _get_episode_time_slots(
        join_dimension(orders.where(cancelled), merchants, "merchant_id"),
        gap_seconds,
        min_orders,
    )
    # Expand the small set of episodes by merchant so the large orders table is joined only once.
    episodes = materialize(join_dimension(materialize(slots), merchants, "store_id"))
    return (
        join_dimension(orders, episodes, ["merchant_id", "slot"])
        .where("ordered_at BETWEEN started_at AND ended_at")
        .groupBy("store_id", "started_at", "ended_at")
        .agg(
            count_distinct(when(cancelled, order_code)).alias("cancelled_orders"),
            count_distinct(when(cancelled, col("merchant_id"))).alias("merchant_count"),
            count_distinct(when(~cancelled, order_code)).alias("completed_orders"),
        )
        .where(col("cancelled_orders") >= min_orders)
    )


def _get_episode_time_slots(
    cancellations: DataFrame, gap_seconds: int, min_rows: int
) -> DataFrame:
    """Return the time slots, `started_at` and `ended_at` of episodes with at least `min_rows` rows.

    The slot width equals the gap, so all rows in a slot belong to one episode and an episode's
    slots are contiguous. Sessionization therefore needs one row per slot, regardless of volume.
    """
    slot_window = Window.partitionBy("store_id").orderBy("slot")
    episode_window = Window.partitionBy("store_id", "episode")
    is_new_episode = col("first_at") > add_seconds(
        lag("last_at").over(slot_window), gap_seconds
    )
    return (
        cancellations.groupBy("store_id", "slot")
        .agg(
            F.min("ordered_at").alias("first_at"),
            F.max("ordered_at").alias("last_at"),
            count("*").alias("slot_rows"),
        )
        .withColumn("after_gap", is_new_episode)
        .withColumn("episode", count_if("after_gap").over(slot_window))
        .select(
            "store_id",
            "slot",
            F.min("first_at").over(episode_window).alias("started_at"),
            F.max("last_at").over(episode_window).alias("ended_at"),
            F.sum("slot_rows").over(episode_window).alias("episode_rows"),
        )
        .where(col("episode_rows") >= min_rows)
    )


def _get_cancellations_with_month(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.table("platform_orders")
        .where(is_cancelled() & isnotnull("ordered_at"))
        .withColumn("month_start", local_month("ordered_at", warehouse.rules.zone))
    )
