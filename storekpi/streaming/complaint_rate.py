"""Monthly complaint rate per store, updated incrementally from the review and sales streams."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, try_divide

from storekpi.functions.clock import local_month
from storekpi.plans.populations import (
    get_complaint_rate_events,
    filter_valid_references,
)
from storekpi.sources.keyed_table import CounterTable
from storekpi.sources.warehouse import Source, Warehouse
from storekpi.streaming.live_table import DEFAULT_RESTARTS, LiveTable, replay


class LiveComplaintRate(LiveTable):
    """Monthly complaint rate per store, with stateful deduplication of orders and reviews."""

    name = "complaint_rate"
    inputs = ("reviews", "salesorder_brands")
    schema = "store_id bigint, month_start date, transactions bigint, complaints bigint"
    keys = ("store_id", "month_start")
    storage = CounterTable

    def stream(self, warehouse: Warehouse) -> DataFrame:
        # An item is new if it has appeared only in the current batch. Unlike `dropDuplicates`,
        # partial aggregation merges duplicates before the shuffle, so hot keys do not cause skew.
        return (
            get_complaint_rate_events(warehouse)
            .withColumn("month_start", local_month("at", warehouse.rules.zone))
            .withColumn("batch_time", current_timestamp())
            .groupBy(*self.keys, "is_complaint", "item")
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
            .where("is_new")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.groupBy(*self.keys).agg(
            expr("count_if(NOT is_complaint) AS transactions"),
            expr("count_if(is_complaint) AS complaints"),
        )
        self.table.upsert(increments, batch_id)

    def read(self) -> DataFrame:
        counts = filter_valid_references(self.warehouse, self.table.read(), "stores")
        return counts.withColumn(
            "complain_rate", try_divide("complaints", "transactions")
        )


def stream_complaint_rate(
    spark: SparkSession, source: Source, restarts: Sequence[datetime] = DEFAULT_RESTARTS
) -> DataFrame:
    """Replay all reviews and sales and return each store's monthly complaint rate."""
    return replay(LiveComplaintRate, Warehouse.of(spark, source), restarts)
