"""Store rankings, outlier and anomaly detection, and entity resolution."""

import string
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    get,
    lag,
    lead,
    posexplode,
    sort_array,
    translate,
    trim,
    weekday,
    when,
)

from storekpi.functions.clock import local_day, local_month
from storekpi.functions.conditions import is_delivery, is_store_fault
from storekpi.operators.components import connected_components
from storekpi.operators.joins import join_dimension
from storekpi.operators.running import with_rank
from storekpi.operators.totals import sum_by_key, with_group_aggregate
from storekpi.plans.calendar import explode_calendar_days, build_report_months
from storekpi.plans.populations import (
    get_valid_complaints,
    completed_sales,
    filter_valid_references,
    aggregate_merchant_orders,
    get_valid_merchants,
    transaction_rows,
)
from storekpi.plans.tallies import KpiAggregator, combine
from storekpi.rules import DEFAULT_AS_OF, DEFAULT_YEAR
from storekpi.sources.folders import materialize
from storekpi.sources.warehouse import Source, Warehouse

_STORE_MONTH_KEYS = ["store_id", "month_start"]
_RANKING_METRICS = [
    "avg_prep_seconds",
    "cancellations_per_order",
    "complaints_per_order",
]


def store_league_table(
    spark: SparkSession, source: Source, min_orders: int = 10
) -> DataFrame:
    """Rank stores monthly on prep time, cancellations and complaints, with month-over-month change.

    A store needs at least `min_orders` timed delivery orders in a month to be ranked. Its overall
    rank is based on the sum of its ranks on the three metrics; lower is better.
    """
    metrics = materialize(
        _compute_ranking_metrics(Warehouse.of(spark, source), min_orders)
    )
    metric_values = metrics.select(
        "*", posexplode(array(*_RANKING_METRICS)).alias("measure", "value")
    )
    rank_sums = materialize(
        with_rank(metric_values, ["month_start", "measure"], "value")
        .groupBy(*metrics.columns)
        .agg(F.sum("rank").alias("rank_sum"))
    )
    store_window = Window.partitionBy("store_id").orderBy("month_start")
    has_previous_month = lag("month_start").over(store_window) == add_months(
        "month_start", -1
    )
    rank = col("rank")
    return with_rank(rank_sums, ["month_start"], "rank_sum").select(
        *rank_sums.columns,
        rank.alias("place"),
        when(has_previous_month, lag(rank).over(store_window) - rank).alias(
            "places_gained"
        ),
    )


def store_rate_outliers(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
    min_z_score: float = 2.5,
) -> DataFrame:
    """Find months in which a store's cancellation or complaint rate is a statistical outlier.

    Small stores have high-variance rates and dominate both ends of a simple ranking, so event
    counts are instead compared with those expected at the chain-wide rate. `z_score` is the signed
    square root of the Poisson deviance, which is approximately normal even for low counts.
    """
    warehouse = Warehouse.of(spark, source)
    months = build_report_months(warehouse, year, as_of)
    aggregator = KpiAggregator.by_store_id(warehouse, months)
    cancellations = aggregator.orders(is_store_fault(warehouse.rules))
    store_counts = materialize(
        combine(cancellations, aggregator.complaints(), aggregator.transactions())
        .selectExpr(
            "pool AS store_id",
            "period",
            """stack(2, 'cancel_rate', cancellations, transactions,
                        'complain_rate', complaints, transactions_wide)
               AS (kpi, events, transactions)""",
        )
        .where("transactions > 0")
    )
    chain_rates = store_counts.groupBy("period", "kpi").agg(
        expr("sum(events) / sum(transactions) AS rate")
    )
    deviance = (
        "2 * (if(events > 0, events * ln(events / expected), 0) - events + expected)"
    )
    return (
        months.describe(store_counts.join(broadcast(chain_rates), ["period", "kpi"]))
        .withColumn("expected", expr("transactions * rate"))
        .withColumn(
            "z_score",
            expr(f"signum(events - expected) * sqrt(greatest({deviance}, 0))"),
        )
        .where(F.abs("z_score") >= min_z_score)
        .select(
            "store_id",
            "month_year",
            "kpi",
            "transactions",
            "events",
            "expected",
            "z_score",
        )
    )


def daily_order_anomalies(
    spark: SparkSession,
    source: Source,
    weeks: int = 8,
    min_difference: int = 4,
    min_spreads: float = 4,
) -> DataFrame:
    """Detect spikes and drops in each store's daily order count, including days with no orders.

    The baseline is the median for the same weekday over the previous `weeks` weeks. A day is
    flagged if it deviates by at least `min_difference` orders and by more than `min_spreads`
    times the median absolute deviation (MAD).
    """
    warehouse = Warehouse.of(spark, source)
    daily_orders = (
        completed_sales(warehouse)
        .where("ordered_at IS NOT NULL")
        .groupBy("store_id", local_day("ordered_at", warehouse.rules.zone).alias("day"))
        .agg(count("*").alias("orders"))
    )
    next_order_day = lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    date_ranges = filter_valid_references(warehouse, daily_orders, "stores").withColumn(
        "quiet_until", coalesce(date_sub(next_order_day, 1), "day")
    )
    weekday_window = Window.partitionBy("store_id", "weekday").orderBy("local_day")
    lagged_counts = array(
        *[lag("order_count", n + 1).over(weekday_window) for n in range(weeks)]
    )
    has_full_history = lag("local_day", weeks).over(weekday_window) == date_sub(
        "local_day", 7 * weeks
    )
    median_count = (get("earlier", (weeks - 1) // 2) + get("earlier", weeks // 2)) / 2
    abs_deviation = expr("abs(order_count - usual_count)")
    return (
        explode_calendar_days(warehouse, date_ranges, "day", "quiet_until", "local_day")
        .selectExpr(
            "store_id", "local_day", "if(local_day = day, orders, 0) AS order_count"
        )
        .withColumn("weekday", weekday("local_day"))
        .withColumns(
            {"earlier": sort_array(lagged_counts), "is_unbroken": has_full_history}
        )
        .withColumn("usual_count", median_count)
        .where(col("is_unbroken") & (abs_deviation >= min_difference))
        .withColumn("earlier_count", explode("earlier"))
        .groupBy("store_id", "local_day", "order_count", "usual_count")
        .agg(expr("median(abs(earlier_count - usual_count)) AS spread"))
        .where(abs_deviation > min_spreads * col("spread"))
        .withColumn("direction", expr("if(order_count > usual_count, 'high', 'low')"))
    )


def store_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group store records that refer to the same outlet and count each group's transactions.

    Two records are linked if they share a name or alias, ignoring ASCII case and leading or
    trailing spaces. Groups are connected components, so stores that moved several times are
    linked transitively to any depth.
    """
    warehouse = Warehouse.of(spark, source)
    stores = warehouse.dimension("stores")
    normalized_label = translate(
        trim("label"), string.ascii_uppercase, string.ascii_lowercase
    )
    labels = (
        stores.selectExpr("store_id", "explode(array(name, alternative_name)) AS label")
        .withColumn("label", normalized_label)
        .where("label <> ''")
    )
    # Link each store to the lowest store ID with the same label to avoid generating all pairs.
    edges = with_group_aggregate(
        labels, ["label"], F.min, "store_id", "first_store", ["store_id"]
    )
    components = connected_components(edges.select("store_id", "first_store")).toDF(
        "store_id", "root"
    )

    def with_group_id(df: DataFrame) -> DataFrame:
        joined = join_dimension(df, components, "store_id", "left")
        return joined.withColumn("group_id", coalesce("root", "store_id")).drop("root")

    members = with_group_id(stores.select("store_id"))
    sales = with_group_id(transaction_rows(warehouse).select("store_id", "external_id"))
    totals = sum_by_key(
        ["group_id"],
        members.selectExpr("group_id", "1 AS group_size"),
        sales.drop("store_id")
        .distinct()
        .selectExpr("group_id", "1 AS group_transactions"),
    )
    return join_dimension(members, totals, "group_id").select(
        "store_id", *totals.columns
    )


def _compute_ranking_metrics(warehouse: Warehouse, min_orders: int) -> DataFrame:
    zone = warehouse.rules.zone
    dated_orders = warehouse.table("platform_orders").where("ordered_at IS NOT NULL")
    order_month = local_month("ordered_at", zone).alias("month_start")
    is_delivery_channel = is_delivery(warehouse.rules)
    orders = (
        aggregate_merchant_orders(warehouse, dated_orders, order_month)
        .join(get_valid_merchants(warehouse, "stores"), "merchant_id")
        .select(
            *_STORE_MONTH_KEYS,
            when(is_delivery_channel, col("prep_count")).alias("timed_orders"),
            when(is_delivery_channel, col("prep_seconds")).alias("prep_seconds"),
            "cancellations",
        )
    )
    complaints = (
        get_valid_complaints(warehouse)
        .select(
            "store_id",
            local_month("reviewed_at", zone).alias("month_start"),
            "review_id",
        )
        .distinct()
        .selectExpr(*_STORE_MONTH_KEYS, "1 AS complaints")
    )
    return (
        sum_by_key(_STORE_MONTH_KEYS, orders, complaints)
        .where(col("timed_orders") >= max(min_orders, 1))
        .selectExpr(
            *_STORE_MONTH_KEYS,
            "prep_seconds / timed_orders AS avg_prep_seconds",
            "cancellations / timed_orders AS cancellations_per_order",
            "complaints / timed_orders AS complaints_per_order",
        )
    )
