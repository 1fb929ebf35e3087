"""Drilldowns into the availability readings used for the menu unavailability KPI."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from storekpi.functions.measures import adjusted_availability, unavailability
from storekpi.operators.joins import join_dimension
from storekpi.plans.populations import (
    business_day,
    get_counted_availability,
    get_menu_score_merchants,
)
from storekpi.sources.warehouse import Source, Warehouse

_READING_COLUMNS = ["merchant_id", "date", "item_name", "availability_percentage"]


def counted_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the readings included in the KPI: those with no reason or a store-fault reason."""
    return get_counted_availability(Warehouse.of(spark, source)).select(
        *_READING_COLUMNS, "reason_text"
    )


def scored_brand_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the readings for brands included in the weekly report."""
    warehouse = Warehouse.of(spark, source)
    merchants = get_menu_score_merchants(warehouse).select("merchant_id", "brand_id")
    return join_dimension(
        warehouse.table("mar_items").select(*_READING_COLUMNS), merchants, "merchant_id"
    )


def adjusted_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reading's availability before and after the weekly report's bundle override."""
    warehouse = Warehouse.of(spark, source)
    adjusted = adjusted_availability(warehouse.rules).alias("adjusted")
    return warehouse.table("mar_items").select(*_READING_COLUMNS, adjusted)


def lost_menu_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each reading to the KPI's scale: the fraction of the day the item was unavailable."""
    lost_share = unavailability(col("availability_percentage")).alias("lost_share")
    return (
        Warehouse.of(spark, source)
        .table("mar_items")
        .select(*_READING_COLUMNS, lost_share)
    )


def merchant_mean_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean availability per merchant, with and without the bundle override."""
    warehouse = Warehouse.of(spark, source)
    avg_raw = avg("availability_percentage").alias("avg_availability")
    avg_adjusted = avg(adjusted_availability(warehouse.rules)).alias("avg_adjusted")
    return (
        warehouse.table("mar_items").groupBy("merchant_id").agg(avg_raw, avg_adjusted)
    )


def readings_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count availability readings per day across all stores.

    The dates are already local, so no time zone conversion is applied.
    """
    warehouse = Warehouse.of(spark, source)
    day = business_day(warehouse, "mar_items").alias("local_day")
    return warehouse.table("mar_items").groupBy(day).agg(count("*").alias("readings"))


def first_tracked_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first date on which each merchant's menu was tracked.

    Before that date, the menu appears fully available.
    """
    readings = Warehouse.of(spark, source).table("mar_items")
    return readings.groupBy("merchant_id").agg(F.min("date").alias("first_day"))
