"""Standalone queries for each KPI in the monthly report.

`store_name` is the store's alias. All stores without an alias are grouped under a null name.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storekpi.plans import kpis
from storekpi.plans.calendar import build_report_months
from storekpi.plans.tallies import KpiAggregator
from storekpi.rules import DEFAULT_AS_OF, DEFAULT_YEAR
from storekpi.sources.warehouse import Source, Warehouse


def menu_unavailability(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the monthly share of the menu unavailable for store-fault reasons, across all brands."""
    return kpis.build_unavailability_table(
        _build_monthly_aggregator(spark, source, year, as_of), adjusted=False
    )


def monthly_prep_time(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the monthly mean preparation time of completed delivery orders, including outliers."""
    return kpis.build_prep_time_table(
        _build_monthly_aggregator(spark, source, year, as_of)
    )


def monthly_transaction_counts(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count distinct completed orders per month on delivery platforms, with and without the in-house app."""
    return kpis.build_transaction_table(
        _build_monthly_aggregator(spark, source, year, as_of)
    )


def monthly_complaint_rate(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return valid complaints per online transaction by month, along with both counts."""
    return kpis.build_complaint_rate_table(
        _build_monthly_aggregator(spark, source, year, as_of)
    )


def monthly_cancellation_rate(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return store-fault cancellations per delivery transaction by month, along with both counts."""
    return kpis.build_cancellation_rate_table(
        _build_monthly_aggregator(spark, source, year, as_of)
    )


def _build_monthly_aggregator(
    spark: SparkSession, source: Source, year: int, as_of: date
) -> KpiAggregator:
    warehouse = Warehouse.of(spark, source)
    return KpiAggregator.by_alias(
        warehouse, build_report_months(warehouse, year, as_of)
    )
