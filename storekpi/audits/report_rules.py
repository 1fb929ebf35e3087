"""Audits of how the reports' business rules hide, reattribute or change KPI values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from storekpi.functions.clock import local_day, month_start
from storekpi.functions.conditions import is_completed, is_online
from storekpi.functions.day_sets import collect_day_set, has_day
from storekpi.functions.measures import (
    adjusted_availability,
    display_name,
    mean_unavailability,
)
from storekpi.operators.joins import join_dimension
from storekpi.operators.totals import sum_by_key
from storekpi.plans.calendar import build_report_months
from storekpi.plans.populations import (
    get_valid_merchants,
    get_menu_score_merchants,
    transaction_rows,
    with_reason,
)
from storekpi.plans.reports import (
    MONTHLY_KPIS,
    MONTHLY_TABLES,
    build_monthly_report_rows,
)
from storekpi.rules import DEFAULT_AS_OF, DEFAULT_YEAR
from storekpi.sources.warehouse import Source, Warehouse


def store_alias_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Flag online stores whose metrics are zeroed or pooled because reports join on the alias."""
    warehouse = Warehouse.of(spark, source)
    stores = warehouse.dimension("stores").withColumn("pool", display_name())
    members = stores.selectExpr(
        "pool", "1 AS members", "nvl2(alternative_name, 0, 1) AS unaliased"
    )
    sales = transaction_rows(warehouse).select("store_id", "external_id")
    store_transactions = sales.groupBy("store_id").agg(
        count_distinct("external_id").alias("own")
    )

    # Most pools contain a single store, so only recount distinct order codes for shared pools.
    shared_pools = sum_by_key(["pool"], members).where("members > 1")
    pooled_stores = stores.select("store_id", "pool").join(
        shared_pools, "pool", "left_semi"
    )
    pooled_codes = (
        join_dimension(sales, pooled_stores, "store_id").drop("store_id").distinct()
    )
    pool_totals = sum_by_key(
        ["pool"], members, pooled_codes.selectExpr("pool", "1 AS pooled")
    )
    issue = (
        when(isnull("members"), "no_alias")
        .when(col("unaliased") > 0, "name_clash")
        .when(col("members") > 1, "shared_alias")
        .otherwise("ok")
    )
    online_stores = stores.where("is_online_sales").selectExpr(
        "store_id", "alternative_name AS pool"
    )
    return (
        join_dimension(online_stores, pool_totals, "pool", "left")
        .join(store_transactions, "store_id", "left")
        .select(
            "store_id",
            issue.alias("issue"),
            zeroifnull("members").alias("pool_size"),
            zeroifnull("own").alias("own_transactions"),
            zeroifnull(expr("if(members = 1, own, pooled)")).alias(
                "pooled_transactions"
            ),
        )
    )


def availability_reporting_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find merchants that had orders on days without availability data, per month.

    The reports treat missing data as full menu availability.
    """
    warehouse = Warehouse.of(spark, source)
    month = month_start("date").alias("month_start")
    daily_orders = (
        warehouse.table("platform_orders")
        .where(is_completed() & isnotnull("ordered_at"))
        .groupBy(
            "merchant_id", local_day("ordered_at", warehouse.rules.zone).alias("date")
        )
        .agg(count("*").alias("orders"))
        .select("*", month)
    )
    reported_days = (
        warehouse.table("mar_items")
        .groupBy("merchant_id", month)
        .agg(
            collect_day_set(isnotnull("availability_percentage"), "date").alias(
                "reported"
            )
        )
    )
    is_unreported = ~has_day(zeroifnull("reported"), "date")
    online_merchants = warehouse.dimension("merchants").where(
        is_online(warehouse.rules)
    )
    return (
        daily_orders.join(reported_days, ["merchant_id", "month_start"], "left")
        .groupBy("merchant_id", "month_start")
        .agg(
            count("*").alias("trading_days"),
            count_if(is_unreported).alias("unreported_days"),
            F.sum(when(is_unreported, col("orders"))).alias("unreported_orders"),
        )
        .where("unreported_days > 0")
        .join(online_merchants, "merchant_id", "left_semi")
    )


def unavailability_rule_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile weekly and monthly menu unavailability rule by rule, per store and month.

    Starting from all rows, dropping uncounted reasons gives the monthly metric. Then dropping
    excluded brands and applying bundle overrides gives the weekly metric.
    """
    warehouse = Warehouse.of(spark, source)
    items = warehouse.table("mar_items").where("date IS NOT NULL").drop("synced_at")
    totals = (
        with_reason(warehouse, items)
        .groupBy("merchant_id", month_start("date").alias("month_start"), "is_counted")
        .agg(
            count("availability_percentage").alias("readings"),
            F.sum("availability_percentage").alias("plain"),
            F.sum(adjusted_availability(warehouse.rules)).alias("adjusted"),
        )
    )
    scored_merchants = get_menu_score_merchants(warehouse).selectExpr(
        "merchant_id", "true AS is_scored"
    )
    steps = (
        ("all_reasons", "true", "plain"),
        ("monthly_rule", "is_counted", "plain"),
        ("without_brands", "is_counted AND is_scored", "plain"),
        ("weekly_rule", "is_counted AND is_scored", "adjusted"),
    )
    agg_exprs = []
    for name, predicate, availability_col in steps:
        reading_count = expr(f"sum(readings) FILTER (WHERE {predicate})")
        total = expr(f"sum({availability_col}) FILTER (WHERE {predicate})")
        metric = when(
            reading_count.isNotNull(), mean_unavailability(total, reading_count)
        )
        agg_exprs.append(metric.alias(name))
    return (
        totals.join(get_valid_merchants(warehouse, "stores"), "merchant_id")
        .join(scored_merchants, "merchant_id", "left")
        .groupBy("store_id", "month_start")
        .agg(*agg_exprs)
    )


def copied_row_impact(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the monthly report KPIs that would change if the source rows were deduplicated.

    Averages and the cancellation count include every row, so duplicates in a feed affect them.
    Transactions and complaints are distinct counts and cannot be affected.
    """
    warehouse = Warehouse.of(spark, source).require(MONTHLY_TABLES)
    months = build_report_months(warehouse, year, as_of)
    deduplicated = warehouse.with_tables(
        mar_items=_deduplicate_rows(warehouse.table("mar_items")),
        platform_orders=_deduplicate_rows(warehouse.table("platform_orders")),
    )
    keys = ["store_id", "month_year"]
    reported_kpis, deduplicated_kpis = (
        build_monthly_report_rows(tables, months).unpivot(
            keys, list(MONTHLY_KPIS), "kpi", value_col
        )
        for tables, value_col in (
            (warehouse, "reported"),
            (deduplicated, "without_copies"),
        )
    )
    return sum_by_key([*keys, "kpi"], reported_kpis, deduplicated_kpis).where(
        "reported <> without_copies"
    )


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    data_cols = [name for name in df.columns if name != "synced_at"]
    return df.groupBy(*data_cols).agg(F.min("synced_at").alias("synced_at"))
