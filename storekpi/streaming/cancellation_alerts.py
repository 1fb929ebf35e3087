"""Alerts for stores with multiple store-fault cancellations within an hour."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    explode,
    sequence,
    timestamp_seconds,
)

from storekpi.functions.clock import HOUR, MINUTE, time_slot
from storekpi.functions.conditions import is_store_fault
from storekpi.operators.joins import join_dimension
from storekpi.plans.populations import get_valid_merchants
from storekpi.sources.folders import materialize
from storekpi.sources.warehouse import Source, Warehouse
from storekpi.streaming.ledger import Ledger
from storekpi.streaming.live_table import DEFAULT_RESTARTS, LiveTable, cached, replay

# One-hour sliding windows that advance by one 15-minute slot.
_SLOT_DURATION = 15 * MINUTE
_LATER_SLOTS = HOUR // _SLOT_DURATION - 1


class LiveCancellationAlerts(LiveTable):
    """One row per store and window with at least `min_cancellations` distinct cancelled orders.

    The ledger stores each order per slot rather than per window. Each batch recomputes only the
    affected windows, applying the cancellation threshold before counting their total orders.
    """

    name = "cancellation_alerts"
    inputs = ("platform_orders",)
    schema = "store_id bigint, window_start timestamp, order_count bigint, cancelled_orders bigint"
    keys = ("store_id", "window_start")

    def __init__(
        self, warehouse: Warehouse, inbox: str, output: str, min_cancellations: int = 3
    ):
        super().__init__(warehouse, inbox, output)
        self._min_cancellations = min_cancellations
        ledger_schema = (
            "store_id bigint, slot bigint, external_id string, cancelled boolean"
        )
        self._ledger = Ledger(warehouse.spark, f"{self.folder}/ledger", ledger_schema)

    def stream(self, warehouse: Warehouse) -> DataFrame:
        return (
            warehouse.table("platform_orders")
            .where("external_id IS NOT NULL AND ordered_at IS NOT NULL")
            .select(
                "merchant_id",
                time_slot("ordered_at", _SLOT_DURATION).alias("slot"),
                "external_id",
                is_store_fault(warehouse.rules).alias("cancelled"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merchants = get_valid_merchants(self.warehouse, "stores").select(
            "merchant_id", "store_id"
        )
        events = (
            join_dimension(batch_df, merchants, "merchant_id")
            .groupBy("store_id", "slot", "external_id")
            .agg(bool_or("cancelled").alias("cancelled"))
        )
        new_events = materialize(events)
        ledger_events = self._ledger.record(
            new_events, timestamp_seconds(col("slot") * _SLOT_DURATION), batch_id
        )

        slot_range_expr = (
            f"explode(sequence(slot - {_LATER_SLOTS}, slot + {_LATER_SLOTS})) AS slot"
        )
        affected_slots = new_events.selectExpr("store_id", slot_range_expr).distinct()
        orders = ledger_events.join(affected_slots, ["store_id", "slot"], "left_semi")
        window_start = timestamp_seconds(col("window") * _SLOT_DURATION).alias(
            "window_start"
        )
        with cached(self._alerting_slots(orders)) as alert_slots:
            alerts = (
                orders.join(alert_slots, ["store_id", "slot"])
                .groupBy("store_id", window_start, "cancelled_orders")
                .agg(
                    count_distinct("external_id").alias("order_count"),
                    F.max("batch_id").alias("last_batch"),
                )
                .where(col("last_batch") == batch_id)
            )
            self.table.upsert(alerts, batch_id)

    def _alerting_slots(self, orders: DataFrame) -> DataFrame:
        """Return one row per slot of each window that meets the cancellation threshold.

        A window is identified by its first slot.
        """
        slot, window = col("slot"), col("window")
        return (
            orders.where("cancelled")
            .withColumn("window", explode(sequence(slot - _LATER_SLOTS, slot)))
            .groupBy("store_id", "window")
            .agg(count_distinct("external_id").alias("cancelled_orders"))
            .where(col("cancelled_orders") >= self._min_cancellations)
            .withColumn("slot", explode(sequence(window, window + _LATER_SLOTS)))
        )


def stream_cancellation_alerts(
    spark: SparkSession, source: Source, restarts: Sequence[datetime] = DEFAULT_RESTARTS
) -> DataFrame:
    """Replay all orders and return the one-hour windows where a store cancelled three or more."""
    return replay(LiveCancellationAlerts, Warehouse.of(spark, source), restarts)
