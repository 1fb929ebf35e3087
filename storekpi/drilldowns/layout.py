"""Drilldowns into the weekly report's layout: the store-week grid and how metrics join to it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storekpi.functions.measures import display_name
from storekpi.operators.periods import SPAN_COLUMNS, sum_by_period
from storekpi.plans.calendar import (
    build_report_weeks,
    build_single_weeks,
    weekly_periods,
)
from storekpi.plans.populations import business_day
from storekpi.plans.reports import (
    sort_report_rows,
    get_online_stores,
    build_store_period_grid,
)
from storekpi.plans.tallies import KpiAggregator, combine
from storekpi.plans.weekly import avg_prep_time
from storekpi.rules import DEFAULT_AS_OF, DEFAULT_YEAR
from storekpi.sources.folders import create_scratch_folder
from storekpi.sources.schemas import FACT_TABLES
from storekpi.sources.sheets import write_csv_export
from storekpi.sources.sizes import broadcast_if_small
from storekpi.sources.warehouse import Source, Warehouse


def store_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's display name and the alias that the weekly report uses as a join key."""
    stores = Warehouse.of(spark, source).dimension("stores")
    return stores.select("store_id", display_name().alias("store"), "alternative_name")


def weekly_store_grid(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return one row per online store and report week, before any metrics are joined."""
    warehouse = Warehouse.of(spark, source)
    weeks = build_report_weeks(warehouse, year, as_of)
    return weeks.describe(weeks.repeat(get_online_stores(warehouse))).select(
        "store_id",
        display_name().alias("store"),
        "week_year",
        "from_date",
        "until_date",
    )


def weekly_sheet_outline(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the store and week of each report row, in export order."""
    return sort_report_rows(
        weekly_store_grid(spark, source, year, as_of).drop("store_id")
    )


def weekly_store_transactions(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each report row's transaction count, joined on store alias and null if unmatched."""
    warehouse = Warehouse.of(spark, source)
    weeks = build_report_weeks(warehouse, year, as_of)
    totals = combine(KpiAggregator.by_display_name(warehouse, weeks).transactions())
    grid = build_store_period_grid(warehouse, weeks, totals, col("alternative_name"))
    return grid.selectExpr("store_id", "week_year", "transactions_wide AS transactions")


def weekly_row_volumes(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count rows per fact table and week, to help detect a stalled feed.

    Counts cover a single week rather than month to date. Weeks with no rows show zeros.
    """
    warehouse = Warehouse.of(spark, source).require(FACT_TABLES)
    weeks = build_single_weeks(warehouse, year, as_of)
    volumes = [
        weeks.place(warehouse.table("reference_dates"), "date").select(*SPAN_COLUMNS)
    ]
    for table in FACT_TABLES:
        fact_dates = warehouse.table(table).select(
            business_day(warehouse, table).alias("day")
        )
        volumes.append(
            weeks.place(fact_dates, "day").selectExpr(*SPAN_COLUMNS, f"1 AS {table}")
        )
    return weeks.describe(sum_by_period([], *volumes)).select("week_year", *FACT_TABLES)


def sorted_prep_times(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return weekly preparation times sorted by store name (nulls first), then by date."""
    warehouse = Warehouse.of(spark, source)
    prep_times = avg_prep_time(spark, warehouse, year, as_of)
    with_dates = prep_times.join(
        broadcast_if_small(weekly_periods(spark, warehouse, year, as_of)), "week_year"
    )
    return with_dates.orderBy("store_name", "until_date", "from_date").select(
        prep_times.columns
    )


def prep_time_sheet(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Export weekly preparation times to CSV and read them back as a spreadsheet receives them."""
    output_path = f"{create_scratch_folder(spark, 'export')}/prep_times"
    return write_csv_export(sorted_prep_times(spark, source, year, as_of), output_path)
