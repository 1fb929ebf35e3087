"""Completed platform orders for which no sales order reached the warehouse within a day."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from storekpi.functions.clock import DAY, add_seconds
from storekpi.functions.conditions import is_completed
from storekpi.operators.totals import union_by_name
from storekpi.sources.keyed_table import DELETED_COLUMN
from storekpi.sources.warehouse import Source, Warehouse
from storekpi.streaming.live_table import DEFAULT_RESTARTS, LiveTable, cached, replay

_GRACE_PERIOD = DAY
_CASE_COLUMNS = ["external_id", "first_seen_at", "booked_at"]


class LiveUnbookedOrders(LiveTable):
    """Tracks the arrival time of each order's first completed row and first booking in state.

    The table holds only open cases: `waiting` until the deadline, then `overdue`. A case is
    deleted if its booking met the deadline. Deadlines are evaluated against the latest `synced_at`
    in either table, so an ingestion pause does not trigger false alerts.
    """

    name = "unbooked_orders"
    inputs = ("platform_orders", "salesorders")
    schema = "external_id string, first_seen_at timestamp, booked_at timestamp, status string"
    keys = ("external_id",)

    def stream(self, warehouse: Warehouse) -> DataFrame:
        platform = warehouse.table("platform_orders").select(
            "external_id",
            "synced_at",
            when(is_completed(), col("synced_at")).alias("seen_at"),
        )
        sales = warehouse.table("salesorders").selectExpr(
            "reference_external_id AS external_id",
            "synced_at",
            "synced_at AS booked_at",
        )
        # The rollup's grand total row is emitted in every batch and has the global max `synced_at`.
        return (
            union_by_name([platform, sales])
            .rollup("external_id")
            .agg(
                F.min("seen_at").alias("first_seen_at"),
                F.min("booked_at").alias("booked_at"),
                F.max("synced_at").alias("last_synced_at"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            max_sync_micros = batch_df.agg(
                unix_micros(F.max("last_synced_at"))
            ).first()[0]
            deadline = add_seconds("first_seen_at", _GRACE_PERIOD)
            status = (
                when(col("booked_at") <= deadline, "booked")
                .when(unix_micros(deadline) < max_sync_micros, "overdue")
                .otherwise("waiting")
            )
            updated_cases = batch_df.dropna(
                subset=["external_id", "first_seen_at"]
            ).select(*_CASE_COLUMNS)
            open_cases = updated_cases.where(status != "booked")
            booked_ids = updated_cases.where(status == "booked").select("external_id")
            tombstones = self.table.read(only=booked_ids).withColumn(
                DELETED_COLUMN, lit(True)
            )
            # The stored status filter is pushed down, so cases already overdue are never joined.
            newly_overdue = self.table.read().where(
                (col("status") == "waiting") & (status == "overdue")
            )
            changes = union_by_name(
                [
                    open_cases,
                    tombstones,
                    newly_overdue.join(updated_cases, "external_id", "left_anti"),
                ]
            )
            self.table.upsert(changes.withColumn("status", status), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().where("status = 'overdue'").select(*_CASE_COLUMNS)


def stream_unbooked_orders(
    spark: SparkSession, source: Source, restarts: Sequence[datetime] = DEFAULT_RESTARTS
) -> DataFrame:
    """Replay all orders and return completed platform orders booked over a day late or never."""
    return replay(LiveUnbookedOrders, Warehouse.of(spark, source), restarts)
