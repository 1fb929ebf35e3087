"""Daily share of slow orders per store, from matching the point-of-sale and platform streams."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from storekpi.functions.clock import DAY, HOUR, local_day, add_seconds, time_slot
from storekpi.functions.conditions import is_delivery
from storekpi.operators.joins import join_facts
from storekpi.operators.totals import union_by_name
from storekpi.plans.populations import completed_sales
from storekpi.rules import Rules
from storekpi.sources.folders import materialize
from storekpi.sources.keyed_table import CounterTable
from storekpi.sources.warehouse import Source, Warehouse
from storekpi.streaming.ledger import Ledger
from storekpi.streaming.live_table import DEFAULT_RESTARTS, LiveTable, replay

# Maximum `ordered_at` difference for sales and platform rows with the same order ID to match.
_MATCH_WINDOW = HOUR

# Speed categories for an order's serving or preparation duration.
_UNUSABLE, _IN_TIME, _SLOW = 0, 1, 2


class LiveSlowServing(LiveTable):
    """Daily slow-order share per store. Matching rows may arrive in any order, arbitrarily late.

    A stream-stream join would emit every pair of rows for a heavily duplicated order ID. Instead,
    the ledger stores only each side's min and max timestamp per order ID, hour and speed category,
    which is enough to detect a match. Platform rows are identified by a null `store_id`.
    """

    name = "slow_serving_share"
    inputs = ("salesorders", "platform_orders")
    schema = "store_id bigint, local_day date, order_count bigint, slow_orders bigint"
    keys = ("store_id", "local_day")
    storage = CounterTable

    def __init__(self, warehouse: Warehouse, inbox: str, output: str):
        super().__init__(warehouse, inbox, output)
        ledger_schema = """
            external_id string, store_id bigint, local_day date, speed int,
            first_at timestamp, last_at timestamp
        """
        self._ledger = Ledger(warehouse.spark, f"{self.folder}/ledger", ledger_schema)

    def stream(self, warehouse: Warehouse) -> DataFrame:
        rules = warehouse.rules
        sales = (
            completed_sales(warehouse)
            .where(is_delivery(rules) & isnotnull("store_id"))
            .select(
                "external_id",
                "ordered_at",
                "store_id",
                local_day("ordered_at", rules.zone).alias("local_day"),
                _classify_speed(col("serving_seconds"), rules).alias("speed"),
            )
        )
        platform = warehouse.table("platform_orders").select(
            "external_id",
            "ordered_at",
            _classify_speed(col("kitchen_preparation_duration"), rules).alias("speed"),
        )
        return union_by_name([sales, platform]).where(
            "external_id IS NOT NULL AND ordered_at IS NOT NULL"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events = (
            batch_df.withColumn("slot", time_slot("ordered_at", _MATCH_WINDOW))
            .groupBy("external_id", *self.keys, "speed", "slot")
            .agg(
                F.min("ordered_at").alias("first_at"),
                F.max("ordered_at").alias("last_at"),
            )
            .drop("slot")
        )
        new_events = _materialize_by_side(events)
        ledger_events = self._ledger.record(
            new_events.drop("side"), col("first_at"), batch_id
        )
        candidate_events = new_events.withColumn("batch_id", lit(batch_id))
        if batch_id > 0:
            # This batch is already materialized, so read only earlier batches from the ledger.
            external_ids = new_events.select("external_id").distinct()
            prior_events = ledger_events.where(col("batch_id") < batch_id)
            related_events = _materialize_by_side(
                prior_events.join(external_ids, "external_id", "left_semi").drop("day")
            )
            candidate_events = candidate_events.unionByName(related_events)
        # Count an order in the batch of its first match, and as slow on its first slow match.
        increments = (
            _match_sales_events(candidate_events)
            .groupBy(*self.keys, "external_id")
            .agg(
                expr(
                    f"min(matched_in) FILTER (WHERE speed > {_UNUSABLE}) AS counted_in"
                ),
                expr(f"min(matched_in) FILTER (WHERE speed = {_SLOW}) AS slow_in"),
            )
            .groupBy(*self.keys)
            .agg(
                count_if(col("counted_in") == batch_id).alias("order_count"),
                count_if(col("slow_in") == batch_id).alias("slow_orders"),
            )
            .where("order_count + slow_orders > 0")
        )
        self.table.upsert(increments, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "slow_share", expr("slow_orders / order_count")
        )


def stream_slow_serving_share(
    spark: SparkSession, source: Source, restarts: Sequence[datetime] = DEFAULT_RESTARTS
) -> DataFrame:
    """Replay all sales and platform orders and return each store's daily share of slow orders."""
    return replay(LiveSlowServing, Warehouse.of(spark, source), restarts)


def _classify_speed(seconds: Column, rules: Rules) -> Column:
    return (
        when(seconds > rules.slow_above, _SLOW)
        .when(seconds > rules.serving_floor, _IN_TIME)
        .when(seconds.isNotNull(), _UNUSABLE)
    )


def _materialize_by_side(events: DataFrame) -> DataFrame:
    """Materialize events partitioned by `side` so that each side can be scanned independently."""
    side = when(isnull("store_id"), "platform").otherwise("sales")
    return materialize(events.withColumn("side", side), split_by="side")


def _match_sales_events(events: DataFrame) -> DataFrame:
    """Join sales to platform events, returning each match's `speed` and the batch it occurred in.

    The join key is order ID and day, so an ID that recurs all year is spread over many tasks.
    IDs shared by many stores are salted.
    """
    earliest = add_seconds("first_at", -_MATCH_WINDOW)
    latest = add_seconds("last_at", _MATCH_WINDOW)
    days = sequence(time_slot(earliest, DAY), time_slot(latest, DAY))
    sales = events.where("side = 'sales'").withColumn("day", explode(days))
    platform = events.where("side = 'platform'").select(
        "external_id",
        time_slot("first_at", DAY).alias("day"),
        struct("speed", "first_at", "last_at", "batch_id").alias("platform"),
    )
    return (
        join_facts([sales, platform], ["external_id", "day"])
        .where(
            (col("platform.last_at") >= earliest) & (col("platform.first_at") <= latest)
        )
        .selectExpr(
            "store_id",
            "local_day",
            "external_id",
            "coalesce(speed, platform.speed) AS speed",
            "greatest(batch_id, platform.batch_id) AS matched_in",
        )
    )
