"""Forecast daily orders per store for staffing and inventory planning.

The forecast is the product of three components, all derived from one aggregation per store: the
recent demand level, weekday seasonality, and the probability that the store is still active.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    expm1,
    expr,
    get,
    lit,
    sequence,
    zeroifnull,
)

from storekpi.functions.clock import local_day
from storekpi.plans.populations import completed_sales, filter_valid_references
from storekpi.sources.folders import materialize
from storekpi.sources.warehouse import Source, Warehouse

DEFAULT_LAST_KNOWN_DAY = date(2025, 12, 28)

# Only stores with an order in this lookback window, ending on the last known day, are forecast.
_ACTIVE_DAYS = 28

# Exponential decay for the demand level, with a half-life of four weeks.
_DAILY_DECAY = math.pow(0.5, 1 / 28)

# Weight of the chain-wide weekday prior, as a pseudo-count of orders per store.
_CHAIN_PRIOR_ORDERS = 500

# Prior probability that a store closes on any given day.
_CLOSURE_RATE = 0.001


def store_demand_forecast(
    spark: SparkSession,
    source: Source,
    last_known_day: date = DEFAULT_LAST_KNOWN_DAY,
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual orders per active store for the days after `last_known_day`."""
    warehouse = Warehouse.of(spark, source)
    daily_orders = (
        completed_sales(warehouse)
        .groupBy(
            "store_id", local_day("ordered_at", warehouse.rules.zone).alias("local_day")
        )
        .agg(count("*").alias("orders"))
    )
    daily_orders = materialize(
        filter_valid_references(warehouse, daily_orders, "stores")
    )
    age_days = datediff(lit(last_known_day), "local_day")
    history = daily_orders.withColumn("age", age_days).where("age >= 0")

    weekday_sums_sql = ", ".join(
        f"sum(if(weekday(local_day) = {day}, orders, 0))" for day in range(7)
    )
    orders_by_weekday = expr(f"array({weekday_sums_sql})")
    store_stats = (
        history.groupBy("store_id")
        .agg(
            F.sum(col("orders") * F.pow(_DAILY_DECAY, "age")).alias("recent_orders"),
            expr("max(age) + 1 AS days_open"),
            expr("min(age) AS days_quiet"),
            orders_by_weekday.alias("own_week"),
        )
        .where(col("days_quiet") < _ACTIVE_DAYS)
        .withColumn("chain_week", history.agg(orders_by_weekday).scalar())
    )
    forecast_days = sequence(
        *[date_add(lit(last_known_day), n) for n in (1, horizon_days)]
    )
    level = _ewma_daily_orders()
    forecast = (
        level
        * 7
        * _smoothed_weekday_share(F.weekday("local_day"))
        * _active_probability(level)
    )
    return (
        store_stats.withColumn("local_day", explode(forecast_days))
        .join(
            daily_orders.where(col("local_day") > last_known_day),
            ["store_id", "local_day"],
            "left",
        )
        .select(
            "store_id",
            "local_day",
            zeroifnull("orders").alias("actual_orders"),
            forecast.alias("forecast_orders"),
        )
    )


def _ewma_daily_orders() -> Column:
    """Return the EWMA of daily orders since the first order, including days with no orders."""
    weighted_days = (1 - F.pow(_DAILY_DECAY, "days_open")) / (1 - _DAILY_DECAY)
    return col("recent_orders") / weighted_days


def _smoothed_weekday_share(weekday: Column) -> Column:
    """Return the store's share of orders on a weekday, shrunk towards the chain's at low volume."""

    def sum_array(column: str) -> Column:
        return expr(f"aggregate({column}, 0L, (sum, orders) -> sum + orders)")

    chain_share = (get("chain_week", weekday) + 1) / (sum_array("chain_week") + 7)
    smoothed_orders = get("own_week", weekday) + _CHAIN_PRIOR_ORDERS * chain_share
    return smoothed_orders / (sum_array("own_week") + _CHAIN_PRIOR_ORDERS)


def _active_probability(level: Column) -> Column:
    """Return the probability that a store is still active, given the days since its last order."""
    p_no_orders = exp(-level * col("days_quiet"))
    p_closed = _CLOSURE_RATE * (1 - p_no_orders) / -expm1(-level)
    return p_no_orders / (p_no_orders + p_closed)
