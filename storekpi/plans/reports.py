"""Weekly and monthly reports, with a row per online store and period and a column per KPI.

Stores are joined to their metrics on alias only. A store without an alias shows zeros, and stores
that share an alias each show their combined metrics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode_outer,
    try_divide,
    zeroifnull,
)

from storekpi.functions.measures import (
    RATE_PLACES,
    display_name,
    rounded_ratio,
    unavailability,
)
from storekpi.operators.periods import Periods
from storekpi.plans.servings import count_servings_by_store
from storekpi.plans.tallies import (
    KpiAggregator,
    combine,
    build_rate_rows,
    reported_prep_time,
    reported_unavailability,
)
from storekpi.sources.schemas import SCHEMAS
from storekpi.sources.warehouse import Warehouse

WEEKLY_TABLES = tuple(SCHEMAS)
MONTHLY_TABLES = tuple(name for name in SCHEMAS if name != "salesorders")

MONTHLY_KPIS = ("cmr_percentage", "avg_serving_time", "complain_rate", "cancel_rate")
WEEKLY_KPIS = (*MONTHLY_KPIS, "servingtime_v2")


def build_weekly_report_rows(
    warehouse: Warehouse, weeks: Periods, store_servings: DataFrame | None = None
) -> DataFrame:
    """Build the unsorted weekly report.

    If the name of a store without an alias matches another store's alias, that other store gets
    two complaint rates or two cancellation rates, and one row for each combination of them.
    Pass `store_servings` to reuse one result of `count_servings_by_store` across reports.
    """
    if store_servings is None:
        store_servings = count_servings_by_store(warehouse)
    aggregator = KpiAggregator.by_display_name(warehouse, weeks)
    totals = combine(
        aggregator.adjusted_availability(),
        aggregator.orders(),
        aggregator.transactions(),
        aggregator.complaints(),
        aggregator.all_time(store_servings),
    )
    report_df = (
        build_store_period_grid(warehouse, weeks, totals, col("alternative_name"))
        .withColumn(
            "complaint",
            explode_outer(build_rate_rows("complaints", "transactions_wide")),
        )
        .withColumn(
            "cancellation",
            explode_outer(build_rate_rows("cancellations", "transactions")),
        )
    )
    return report_df.select(
        "week_year",
        display_name().alias("store"),
        *_fill_nulls_with_zero(
            cmr_percentage=reported_unavailability(),
            avg_serving_time=reported_prep_time(),
            complain_rate=col("complaint.rate"),
            cancel_rate=col("cancellation.rate"),
            servingtime_v2=try_divide("slow_servings", "servings"),
        ),
        "from_date",
        "until_date",
    )


def build_monthly_report_rows(warehouse: Warehouse, months: Periods) -> DataFrame:
    """Build the unsorted monthly report, including each row's `store_id`.

    Only stores with an alias contribute, with one exception: the complaint rate's denominator
    includes the transactions of a store without an alias whose name matches the alias.
    """
    aggregator = KpiAggregator.by_display_name(warehouse, months)
    alias_aggregator = aggregator.of_aliased_stores()
    totals = combine(
        alias_aggregator.availability(),
        alias_aggregator.orders(),
        alias_aggregator.complaints(),
        aggregator.transactions(),
    )
    return build_store_period_grid(
        warehouse, months, totals, col("alternative_name")
    ).select(
        "store_id",
        "month_year",
        col("alternative_name").alias("store"),
        *_fill_nulls_with_zero(
            cmr_percentage=reported_unavailability(),
            avg_serving_time=reported_prep_time(),
            complain_rate=rounded_ratio("complaints", "transactions_wide", RATE_PLACES),
            cancel_rate=rounded_ratio(
                "cancellations", "aliased_transactions", RATE_PLACES
            ),
        ),
        "from_date",
        "until_date",
    )


def compute_store_kpis(warehouse: Warehouse, periods: Periods) -> DataFrame:
    """Compute the five unrounded KPIs per online store id and period, null where there is no data."""
    aggregator = KpiAggregator.by_store_id(warehouse, periods)
    totals = combine(
        aggregator.adjusted_availability(),
        aggregator.orders(),
        aggregator.transactions(),
        aggregator.complaints(),
        aggregator.served_orders(),
    )
    availability = try_divide("availability_sum", "availability_count")
    return build_store_period_grid(warehouse, periods, totals, col("store_id")).select(
        "store_id",
        periods.label_column,
        unavailability(availability).alias("unavailability"),
        try_divide("prep_seconds", "prep_count").alias("avg_prep_seconds"),
        try_divide("complaints", "transactions_wide").alias("complain_rate"),
        try_divide("cancellations", "transactions").alias("cancel_rate"),
        try_divide("slow_orders", "served_orders").alias("slow_share"),
    )


def get_online_stores(warehouse: Warehouse) -> DataFrame:
    """Return the stores with online sales, which are the ones listed in the reports."""
    return warehouse.dimension("stores").where("is_online_sales")


def build_store_period_grid(
    warehouse: Warehouse, periods: Periods, totals: DataFrame, group_key: Column
) -> DataFrame:
    """Build a row per online store and period, and left-join `totals` on `group_key` and period."""
    grid = periods.repeat(get_online_stores(warehouse).withColumn("pool", group_key))
    return periods.describe(grid.join(totals, ["pool", "period"], "left"))


def sort_report_rows(report_df: DataFrame) -> DataFrame:
    """Sort by store (nulls first), then period. `from_date` breaks ties on a shared end date."""
    return report_df.orderBy(asc_nulls_first("store"), "until_date", "from_date")


def _fill_nulls_with_zero(**kpis: Column) -> list[Column]:
    return [zeroifnull(value).alias(name) for name, value in kpis.items()]
