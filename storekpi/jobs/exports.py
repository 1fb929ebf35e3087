"""Export the weekly and monthly reports as CSV for spreadsheets.

Each run recomputes the full year and overwrites the previous export to pick up late-arriving rows.
A failed run leaves the previous export in place.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, expr

from storekpi.functions.clock import today
from storekpi.operators.totals import union_by_name
from storekpi.plans.calendar import build_report_months, build_report_weeks
from storekpi.plans.reports import (
    MONTHLY_KPIS,
    MONTHLY_TABLES,
    WEEKLY_TABLES,
    sort_report_rows,
    build_monthly_report_rows,
    get_online_stores,
    build_weekly_report_rows,
)
from storekpi.rules import DEFAULT_AS_OF, DEFAULT_YEAR
from storekpi.sources.folders import create_scratch_folder
from storekpi.sources.sheets import write_csv_export
from storekpi.sources.warehouse import Source, Warehouse


def export_weekly_report(
    spark: SparkSession,
    source: Source,
    output: str,
    year: int,
    as_of: date | None = None,
) -> DataFrame:
    """Write the weekly report to `<output>/weekly_report`. `as_of` defaults to today in UTC."""
    warehouse = Warehouse.of(spark, source).require(WEEKLY_TABLES)
    report = build_weekly_report_rows(
        warehouse, build_report_weeks(warehouse, year, as_of or today())
    )
    return write_csv_export(
        sort_report_rows(report), f"{output}/weekly_report", replace=True
    )


def export_monthly_report(
    spark: SparkSession,
    source: Source,
    output: str,
    year: int,
    as_of: date | None = None,
) -> DataFrame:
    """Write the monthly report to `<output>/monthly_report`. `as_of` defaults to today in UTC."""
    report = _build_monthly_rows(spark, source, year, as_of).drop("store_id")
    return write_csv_export(
        sort_report_rows(report), f"{output}/monthly_report", replace=True
    )


def export_monthly_sheet(
    spark: SparkSession,
    source: Source,
    output: str,
    year: int,
    as_of: date | None = None,
) -> DataFrame:
    """Write the monthly report to `<output>/monthly_sheet`, with one row per store and KPI."""
    warehouse = Warehouse.of(spark, source)
    report = _build_monthly_rows(spark, warehouse, year, as_of).where(
        F.year("from_date") == year
    )
    # Placeholder rows keep each store in the sheet even before the first month has started.
    placeholders = get_online_stores(warehouse).selectExpr(
        "store_id", "alternative_name AS store"
    )
    month_columns = [
        expr(f"max(value) FILTER (WHERE month(from_date) = {month}) AS m{month:02d}")
        for month in range(1, 13)
    ]
    sheet = (
        union_by_name([report, placeholders])
        .unpivot(["store_id", "store", "from_date"], list(MONTHLY_KPIS), "kpi", "value")
        .groupBy("store_id", "store", "kpi")
        .agg(*month_columns)
        .orderBy(asc_nulls_first("store"), "store_id", "kpi")
    )
    return write_csv_export(sheet, f"{output}/monthly_sheet", replace=True)


def weekly_report(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Export and return five month-to-date KPIs per online store and week."""
    return export_weekly_report(
        spark, source, create_scratch_folder(spark, "export"), year, as_of
    )


def monthly_report(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Export and return four KPIs per online store and calendar month."""
    return export_monthly_report(
        spark, source, create_scratch_folder(spark, "export"), year, as_of
    )


def monthly_sheet_export(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Export and return the monthly report pivoted by month, with one row per store and KPI."""
    return export_monthly_sheet(
        spark, source, create_scratch_folder(spark, "export"), year, as_of
    )


def _build_monthly_rows(
    spark: SparkSession, source: Source, year: int, as_of: date | None
) -> DataFrame:
    warehouse = Warehouse.of(spark, source).require(MONTHLY_TABLES)
    return build_monthly_report_rows(
        warehouse, build_report_months(warehouse, year, as_of or today())
    )
