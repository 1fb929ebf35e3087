"""Build a master table with one row per order, so reports neither drop nor double-count orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    sort_array,
    struct,
    when,
)

from storekpi.functions.clock import local_day, month_start, seconds_between
from storekpi.functions.conditions import is_not_deleted
from storekpi.jobs.current_orders import PRECEDENCE
from storekpi.operators.joins import join_dimension
from storekpi.operators.totals import union_by_name
from storekpi.plans.servings import get_rows_with_order_code
from storekpi.sources.folders import replacing, create_scratch_folder
from storekpi.sources.warehouse import Source, Warehouse

_TABLES = ["platform_orders", "salesorders", "salesorder_brands", "merchants"]

# An order's point-of-sale (POS) rows are ordered by these columns, nulls first.
_POS_PRECEDENCE = (
    "synced_at",
    "ordered_at",
    "store_id",
    "channel_id",
    "accepted_at",
    "ready_at",
    "status",
)
_SCHEMA = """
    external_id string, store_id bigint, channel_id bigint, ordered_at timestamp, local_day date,
    status string, brand_ids string, serving_seconds bigint, month_start date
"""


class OrderMaster:
    """The table under `<output>/order_master`, partitioned by `month_start`."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._folder = f"{output}/order_master"

    def build(self, source: Source) -> None:
        """Write all orders, replacing the existing table only after the write succeeds."""
        orders = build_merged_orders(Warehouse.of(self._spark, source).require(_TABLES))
        orders_with_month = orders.withColumn("month_start", month_start("local_day"))
        with replacing(self._spark, self._folder) as staging_dir:
            orders_with_month.hint("rebalance", "month_start").write.parquet(
                staging_dir, partitionBy="month_start"
            )

    def read(self) -> DataFrame:
        """Return the stored orders. Orders without a timestamp have a null `month_start`."""
        return self._spark.read.schema(_SCHEMA).parquet(self._folder)


def order_master_table(spark: SparkSession, source: Source) -> DataFrame:
    """Store and return one row per order code, merged from its platform, POS and brand records."""
    table = OrderMaster(spark, create_scratch_folder(spark, "order-master"))
    table.build(source)
    return table.read().drop("month_start")


def build_merged_orders(warehouse: Warehouse) -> DataFrame:
    """Coalesce each order code's latest platform row with its latest non-voided POS row.

    Serving time uses the POS value, falling back to the platform's, and is null unless it exceeds
    `serving_floor`. One aggregation covers all three tables, reducing hot keys before the shuffle.
    """
    platform_orders = get_rows_with_order_code(warehouse, "platform_orders")
    pos_orders = get_rows_with_order_code(warehouse, "salesorders").where(
        is_not_deleted()
    )
    source_dfs = [
        platform_orders.select("external_id", struct(*PRECEDENCE).alias("platform")),
        pos_orders.select("external_id", struct(*_POS_PRECEDENCE).alias("till")),
        get_rows_with_order_code(warehouse, "salesorder_brands").select(
            "external_id", "brand_id"
        ),
    ]
    orders = (
        union_by_name(source_dfs)
        .groupBy("external_id")
        .agg(
            F.max("platform").alias("platform"),
            F.max("till").alias("till"),
            sort_array(collect_set("brand_id")).cast("array<string>").alias("brands"),
        )
        .withColumn("merchant_id", col("platform.merchant_id"))
    )
    ordered_at = coalesce("platform.ordered_at", "till.ordered_at")
    seconds = coalesce(
        seconds_between("till.accepted_at", "till.ready_at"),
        "platform.kitchen_preparation_duration",
    )
    return join_dimension(
        orders, warehouse.dimension("merchants"), "merchant_id", "left", platform_orders
    ).select(
        "external_id",
        coalesce("store_id", "till.store_id").alias("store_id"),
        coalesce("channel_id", "till.channel_id").alias("channel_id"),
        ordered_at.alias("ordered_at"),
        local_day(ordered_at, warehouse.rules.zone).alias("local_day"),
        coalesce("platform.status", "till.status").alias("status"),
        expr("nullif(array_join(brands, ','), '') AS brand_ids"),
        when(seconds > warehouse.rules.serving_floor, seconds).alias("serving_seconds"),
    )
