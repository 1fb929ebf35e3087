"""Reporting periods derived from the calendar table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    trunc,
)

from storekpi.operators.periods import Periods
from storekpi.rules import DEFAULT_AS_OF, DEFAULT_YEAR
from storekpi.sources.sizes import broadcast_if_small
from storekpi.sources.warehouse import Source, Warehouse


def weekly_periods(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the month-to-date range of each week of `year` that began before `as_of`.

    A range runs from the first of the month to the week's Sunday, even if that falls in the next
    month or after `as_of`. The weeks of a month therefore overlap.
    """
    label = week_label().alias("week_year")
    return _periods(
        Warehouse.of(spark, source), year, as_of, label, "last_day_of_iso_week"
    )


def monthly_periods(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the months of `year` that began before `as_of`, without truncating the current one."""
    label = col("month_name_year").alias("month_year")
    return _periods(
        Warehouse.of(spark, source), year, as_of, label, "last_day_of_month"
    )


def build_report_weeks(warehouse: Warehouse, year: int, as_of: date) -> Periods:
    """Collect `weekly_periods` into a `Periods` instance."""
    return Periods.from_frame(weekly_periods(warehouse.spark, warehouse, year, as_of))


def build_report_months(warehouse: Warehouse, year: int, as_of: date) -> Periods:
    """Collect `monthly_periods` into a `Periods` instance."""
    return Periods.from_frame(monthly_periods(warehouse.spark, warehouse, year, as_of))


def build_single_weeks(warehouse: Warehouse, year: int, as_of: date) -> Periods:
    """Build the same weeks as `build_report_weeks`, each covering only the days with its label."""
    return Periods.from_frame(
        warehouse.table("reference_dates")
        .where(col("year") == year)
        .groupBy(week_label().alias("week_year"))
        .agg(F.min("date").alias("from_date"), F.max("date").alias("until_date"))
        .where(col("from_date") < as_of)
    )


def week_label() -> Column:
    """Return the label of a calendar day's reporting week, such as `W5 Jan 2025`."""
    return concat("month_week", lit(" "), col("year").cast("string"))


def explode_calendar_days(
    warehouse: Warehouse,
    df: DataFrame,
    start_column: str,
    end_column: str,
    day_column: str,
) -> DataFrame:
    """Explode each row's inclusive date range into one row per calendar date, in `day_column`."""
    calendar = warehouse.table("reference_dates").select(col("date").alias(day_column))
    min_date, max_date = calendar.agg(F.min(day_column), F.max(day_column)).first()
    # Clamp to the calendar first so that an outlier date cannot explode into millions of rows.
    start = greatest(start_column, lit(min_date))
    end = least(end_column, lit(max_date))
    return (
        df.where(start <= end)
        .withColumn(day_column, explode(sequence(start, end)))
        .join(broadcast_if_small(calendar), day_column, "left_semi")
    )


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a `reference_dates` table whose weeks run from Monday to Sunday within each month."""
    days = spark.range((end_date - start_date).days + 1)
    day = date_add(lit(start_date), col("id").cast("int"))
    return days.select(
        day.alias("date"), trunc(day, "month").alias("first")
    ).selectExpr(
        "date",
        "bigint(year(date)) AS year",
        "concat('W', (day(date) - 1 + weekday(first)) DIV 7 + 1, date_format(date, ' MMM'))"
        " AS month_week",
        "date_format(date, 'MMMM yyyy') AS month_name_year",
        "first AS first_day_of_month",
        "last_day(date) AS last_day_of_month",
        "date_add(date, 6 - weekday(date)) AS last_day_of_iso_week",
    )


def _periods(
    warehouse: Warehouse, year: int, as_of: date, label: Column, end_column: str
) -> DataFrame:
    days = warehouse.table("reference_dates").where(
        (col("year") == year) & (col("date") < as_of)
    )
    # One year of dates fits in a single partition, which avoids a shuffle.
    return (
        days.coalesce(1)
        .groupBy(label)
        .agg(
            F.min("first_day_of_month").alias("from_date"),
            F.min(end_column).alias("until_date"),
        )
    )
