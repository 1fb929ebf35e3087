"""Drilldowns into the reviews used for the complaint rate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from storekpi.drilldowns.sales import store_transactions
from storekpi.functions.measures import RATE_PLACES, display_name, rounded_ratio
from storekpi.operators.joins import join_dimension
from storekpi.operators.periods import explode_periods
from storekpi.plans.calendar import build_report_weeks
from storekpi.plans.populations import get_valid_complaints
from storekpi.rules import DEFAULT_AS_OF, DEFAULT_YEAR
from storekpi.sources.warehouse import Source, Warehouse


def valid_complaints(spark: SparkSession, source: Source) -> DataFrame:
    """Return the warning reviews that staff marked as valid, excluding unassessed reviews."""
    return get_valid_complaints(Warehouse.of(spark, source))


def complaints_with_store(spark: SparkSession, source: Source) -> DataFrame:
    """Return each valid complaint with its store's display name, or null for an unknown store."""
    warehouse = Warehouse.of(spark, source)
    stores = warehouse.dimension("stores").select(
        "store_id", display_name().alias("store_name")
    )
    complaints = join_dimension(
        get_valid_complaints(warehouse), stores, "store_id", "left"
    )
    return complaints.select("review_id", "store_id", "store_name")


def complaints_by_week(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Explode each valid complaint into one row per month-to-date week that includes it."""
    warehouse = Warehouse.of(spark, source)
    weeks = build_report_weeks(warehouse, year, as_of)
    complaints = weeks.place(
        get_valid_complaints(warehouse), "reviewed_at", warehouse.rules.zone
    )
    return weeks.describe(explode_periods(complaints)).select(
        "week_year", "review_id", "store_id"
    )


def store_complaint_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the all-time complaint rate for each store with complaints.

    The rate is null for stores with no transactions.
    """
    warehouse = Warehouse.of(spark, source)
    return (
        get_valid_complaints(warehouse)
        .groupBy("store_id")
        .agg(count_distinct("review_id").alias("complaints"))
        .join(store_transactions(spark, warehouse), "store_id", "left")
        .withColumn(
            "complain_rate", rounded_ratio("complaints", "transactions", RATE_PLACES)
        )
    )
