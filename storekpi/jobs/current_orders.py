"""Maintain a table with the latest version of each platform order."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from storekpi.concurrency import map_concurrently
from storekpi.sources.folders import materialize, replacing, create_scratch_folder
from storekpi.sources.keyed_table import KeyedTable
from storekpi.sources.schemas import SCHEMAS
from storekpi.sources.warehouse import Source, Warehouse

DEFAULT_BATCH_CUTOFFS = (
    datetime(2025, 7, 1, tzinfo=UTC),
    datetime(2026, 1, 1, tzinfo=UTC),
)

_SCHEMA = SCHEMAS["platform_orders"]

# Versions are ordered by these columns, nulls first. Every non-key column is included,
# so deduplication is deterministic regardless of arrival order.
PRECEDENCE = (
    "synced_at",
    "ordered_at",
    "merchant_id",
    "status",
    "kitchen_preparation_duration",
    "cancel_proposer",
    "cancel_reason",
)


class CurrentOrders:
    """A table with one row per order code, plus a quarantine for rows with a null code."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._table = KeyedTable(
            spark, f"{output}/current_orders", _SCHEMA, ["external_id"]
        )
        self._quarantine = f"{output}/current_orders_quarantine"

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch of platform orders. An older version never replaces a newer one.

        Batches may arrive out of order. Retrying or replaying a batch with the same
        `batch_id` is idempotent.
        """

        def write_quarantine() -> None:
            with replacing(
                self._spark, f"{self._quarantine}/batch_id={batch_id:d}"
            ) as staging_dir:
                batch.where("external_id IS NULL").write.parquet(staging_dir)

        def upsert() -> None:
            self._table.upsert(self._changes(materialize(_get_latest_orders(batch))))

        map_concurrently(self._spark, lambda step: step(), [write_quarantine, upsert])

    def read(self) -> DataFrame:
        """Return the latest version of each order."""
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return the rows with a null order code, along with their `batch_id`."""
        return self._spark.read.schema(_SCHEMA).parquet(self._quarantine)

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Filter deduplicated incoming orders to those that are new or newer than the stored row."""
        version = struct(*PRECEDENCE)
        stored = self._table.read(only=incoming).select(
            "external_id", version.alias("stored")
        )
        is_newer = isnull("stored") | (version > col("stored"))
        return incoming.join(stored, "external_id", "left").where(is_newer)


def _get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest row per order code, partially aggregating duplicates before the shuffle."""
    return (
        orders.where("external_id IS NOT NULL")
        .groupBy("external_id")
        .agg(F.max(struct(*PRECEDENCE)).alias("newest"))
        .select("external_id", "newest.*")
    )


def current_orders_upsert(
    spark: SparkSession,
    source: Source,
    cutoffs: Sequence[datetime] = DEFAULT_BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert platform order batches in arrival order and return each order's latest version."""
    orders = CurrentOrders(spark, create_scratch_folder(spark, "orders"))
    for batch_id, batch in enumerate(Warehouse.of(spark, source).deliveries(cutoffs)):
        orders.merge(batch.table("platform_orders"), batch_id)
    return orders.read()
