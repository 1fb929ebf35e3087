"""Chain-wide KPI rollups and correlations."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from storekpi.functions.clock import local_month
from storekpi.operators.running import with_rank
from storekpi.plans.calendar import build_report_months
from storekpi.plans.populations import aggregate_merchant_orders
from storekpi.plans.reports import (
    MONTHLY_KPIS,
    MONTHLY_TABLES,
    build_monthly_report_rows,
)
from storekpi.rules import DEFAULT_AS_OF, DEFAULT_YEAR
from storekpi.sources.folders import materialize
from storekpi.sources.warehouse import Source, Warehouse


def brand_channel_kpi_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, preparation time and store-fault cancellations by month, brand and channel.

    All subtotals are included. `rolled_up` is a bitmask of the rolled-up dimensions (4 for month,
    2 for brand, 1 for channel), which distinguishes a subtotal from a null dimension value.
    """
    warehouse = Warehouse.of(spark, source)
    orders = warehouse.table("platform_orders").where("ordered_at IS NOT NULL")
    month = local_month("ordered_at", warehouse.rules.zone).alias("month_start")
    return (
        aggregate_merchant_orders(warehouse, orders, month)
        .join(warehouse.dimension("merchants"), "merchant_id")
        .cube("month_start", "brand_id", "channel_id")
        .agg(
            expr("grouping_id() AS rolled_up"),
            expr("sum(order_rows) AS order_rows"),
            expr("sum(completed_rows) AS completed_rows"),
            expr("try_divide(sum(prep_seconds), sum(prep_count)) AS avg_prep_seconds"),
            expr("sum(cancellations) AS cancellations"),
            expr("count(DISTINCT store_id) AS store_count"),
        )
        .selectExpr("rolled_up", "* EXCEPT (rolled_up)")
    )


def kpi_correlations(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the Pearson and Spearman correlations for each pair of monthly KPIs.

    Each observation is a store alias and month in the monthly report with a positive
    preparation time.
    """
    warehouse = Warehouse.of(spark, source).require(MONTHLY_TABLES)
    kpis = sorted(MONTHLY_KPIS)
    observation_keys = ["store", "month_year"]
    long_df = materialize(
        build_monthly_report_rows(
            warehouse, build_report_months(warehouse, year, as_of)
        )
        .where("avg_serving_time > 0")
        .select(*observation_keys, *kpis)
        .distinct()
        .unpivot(observation_keys, kpis, "kpi", "value")
    )
    wide_df = (
        with_rank(long_df, ["kpi"], "value")
        .groupBy(*observation_keys)
        .agg(
            *[
                expr(f"max({column}) FILTER (WHERE kpi = '{kpi}') AS {kpi}_{column}")
                for kpi in kpis
                for column in ("value", "mean_rank")
            ]
        )
    )
    pair_exprs = [
        f"""struct('{a}' AS kpi_a, '{b}' AS kpi_b, count(*) AS observations,
                   {_correlation_sql(f"{a}_value", f"{b}_value")} AS pearson,
                   {_correlation_sql(f"{a}_mean_rank", f"{b}_mean_rank")} AS spearman)"""
        for a, b in combinations(kpis, 2)
    ]
    return wide_df.selectExpr(f"inline(array({', '.join(pair_exprs)}))")


def _correlation_sql(col_a: str, col_b: str) -> str:
    """Build Pearson correlation SQL that returns null for a constant column, where `corr` fails."""
    both_vary = f"min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b})"
    return f"if({both_vary}, covar_pop({col_a}, {col_b}) / stddev_pop({col_a}) / stddev_pop({col_b}), NULL)"
