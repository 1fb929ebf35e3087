"""Weekly report KPIs, with one query per KPI.

Weekly values are month to date. `year` and `as_of` select the weeks and are never a fact cutoff.
`store_name` is the store's alias, falling back to its name; stores sharing it are grouped together.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storekpi.plans import kpis
from storekpi.plans.calendar import build_report_weeks, build_single_weeks
from storekpi.plans.reports import WEEKLY_TABLES, compute_store_kpis
from storekpi.plans.tallies import KpiAggregator
from storekpi.rules import DEFAULT_AS_OF, DEFAULT_YEAR
from storekpi.sources.warehouse import Source, Warehouse


def menu_unavailability_adjusted(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the share of the menu unavailable for store-fault reasons, under the weekly rules.

    Bundles with any availability count as fully available, and some brands are excluded.
    """
    return kpis.build_unavailability_table(
        _build_weekly_aggregator(spark, source, year, as_of), adjusted=True
    )


def avg_prep_time(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the weekly mean preparation time of completed delivery orders, including outliers."""
    return kpis.build_prep_time_table(
        _build_weekly_aggregator(spark, source, year, as_of)
    )


def transaction_counts(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count distinct completed orders per week, for delivery platforms and all online channels."""
    return kpis.build_transaction_table(
        _build_weekly_aggregator(spark, source, year, as_of)
    )


def transaction_count(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count delivery platform transactions, the denominator of the weekly cancellation rate."""
    counts = transaction_counts(spark, source, year, as_of)
    return counts.where("trx_count IS NOT NULL").drop("trx_count_wide")


def transaction_count_wide(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count transactions on all online channels, the denominator of the weekly complaint rate."""
    counts = transaction_counts(spark, source, year, as_of)
    return counts.selectExpr("week_year", "store_name", "trx_count_wide AS trx_count")


def complaint_rate(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return weekly valid complaints per online transaction; null for stores without an alias."""
    return kpis.build_complaint_rate_table(
        _build_weekly_aggregator(spark, source, year, as_of)
    )


def cancellation_rate(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return weekly store-fault cancellations per delivery transaction. The rate can exceed 1."""
    return kpis.build_cancellation_rate_table(
        _build_weekly_aggregator(spark, source, year, as_of)
    )


def slow_serving_share(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each store's all-time share of slow servings, repeated for every week."""
    shares = kpis.build_slow_share_table(
        _build_weekly_aggregator(spark, source, year, as_of)
    )
    return shares.withColumnRenamed("store_name", "store")


def weekly_report_by_store_id(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the five weekly KPIs for analysis, without the report's special cases.

    Results are grouped by store ID and unrounded, and a KPI without data is null. The slow-serving
    share covers only the reporting week and counts each order once, regardless of its brand count.
    """
    warehouse = Warehouse.of(spark, source).require(WEEKLY_TABLES)
    return compute_store_kpis(warehouse, build_report_weeks(warehouse, year, as_of))


def single_week_kpis(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the `weekly_report_by_store_id` KPIs for individual weeks instead of month to date.

    This exposes a bad week late in the month, which barely affects the month-to-date values.
    """
    warehouse = Warehouse.of(spark, source).require(WEEKLY_TABLES)
    return compute_store_kpis(warehouse, build_single_weeks(warehouse, year, as_of))


def _build_weekly_aggregator(
    spark: SparkSession, source: Source, year: int, as_of: date
) -> KpiAggregator:
    warehouse = Warehouse.of(spark, source)
    return KpiAggregator.by_display_name(
        warehouse, build_report_weeks(warehouse, year, as_of)
    )
