"""Detection of brand-wide outages, which indicate supply issues rather than store issues."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    row_number,
    when,
)

from storekpi.functions.measures import unavailability
from storekpi.operators.joins import join_dimension
from storekpi.plans.populations import (
    get_availability_readings,
    get_valid_merchants,
    with_reason,
)
from storekpi.sources.folders import materialize
from storekpi.sources.warehouse import Source, Warehouse

_ITEM_KEYS = ["item_name", "brand_id"]


def brand_wide_outages(
    spark: SparkSession, source: Source, min_stores: int = 3
) -> DataFrame:
    """Find brand-wide item outages and the unavailability attributed to stores during each.

    A store has a shortage on a day if all its readings for the item are below 100. An outage is
    a run of consecutive days on which at least `min_stores` stores, and at least half of the
    reporting stores, have a shortage.
    """
    warehouse = Warehouse.of(spark, source)
    availability = col("availability_percentage")
    readings = with_reason(
        warehouse,
        get_availability_readings(warehouse).where(availability.between(0, 100)),
    )
    unavailable_share = unavailability(availability)
    store_days = materialize(
        join_dimension(
            readings, get_valid_merchants(warehouse, "stores", "brands"), "merchant_id"
        )
        .groupBy(*_ITEM_KEYS, "date", "store_id")
        .agg(
            (F.max(availability) < 100).alias("is_short"),
            F.sum(unavailable_share).alias("lost"),
            F.sum(when(col("is_counted"), unavailable_share).otherwise(0.0)).alias(
                "blamed"
            ),
        )
    )

    day_number = row_number().over(Window.partitionBy(*_ITEM_KEYS).orderBy("date"))
    outage_days = (
        store_days.groupBy(*_ITEM_KEYS, "date")
        .agg(count_if("is_short").alias("short"), count("*").alias("reporting"))
        .where((col("short") >= min_stores) & expr("2 * short >= reporting"))
        .select(*_ITEM_KEYS, "date", date_sub("date", day_number).alias("run"))
    )
    return (
        store_days.where("is_short")
        .join(outage_days, [*_ITEM_KEYS, "date"])
        .groupBy("brand_id", "item_name", "run")
        .agg(
            F.min("date").alias("start_day"),
            F.max("date").alias("end_day"),
            count_distinct("store_id").alias("store_count"),
            F.sum("lost").alias("lost_item_days"),
            F.sum("blamed").alias("blamed_item_days"),
        )
        .drop("run")
    )
