"""Builders for individual KPI tables, over any periods and any grouping of stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, nullifzero

from storekpi.functions.conditions import is_completed, is_store_fault
from storekpi.plans.servings import count_servings_by_store
from storekpi.plans.tallies import (
    KpiAggregator,
    combine,
    build_rate_rows,
    reported_prep_time,
    reported_unavailability,
)


def build_unavailability_table(aggregator: KpiAggregator, adjusted: bool) -> DataFrame:
    """Compute `cmr_percentage`, the unavailable share of the menu, for groups with counted rows."""
    totals = combine(
        aggregator.adjusted_availability() if adjusted else aggregator.availability()
    )
    return _select_with_labels(
        aggregator, totals, reported_unavailability().alias("cmr_percentage")
    )


def build_prep_time_table(aggregator: KpiAggregator) -> DataFrame:
    """The mean `kitchen_preparation_duration`, wherever there are completed delivery orders."""
    totals = combine(aggregator.orders(is_completed())).where("completed_rows > 0")
    return _select_with_labels(
        aggregator, totals, reported_prep_time().alias("kitchen_preparation_duration")
    )


def build_transaction_table(aggregator: KpiAggregator) -> DataFrame:
    """Compute `trx_count` (null instead of 0) and `trx_count_wide`."""
    return _select_with_labels(
        aggregator,
        combine(aggregator.transactions()),
        nullifzero("transactions").alias("trx_count"),
        col("transactions_wide").alias("trx_count_wide"),
    )


def build_complaint_rate_table(aggregator: KpiAggregator) -> DataFrame:
    """Compute complaints per online transaction, always grouping transactions by display name."""
    sales_aggregator = KpiAggregator.by_display_name(
        aggregator.warehouse, aggregator.periods
    )
    totals = combine(aggregator.complaints(), sales_aggregator.transactions())
    return _build_rate_table(
        aggregator,
        totals,
        build_rate_rows("complaints", "transactions_wide"),
        "complain",
    )


def build_cancellation_rate_table(aggregator: KpiAggregator) -> DataFrame:
    """Compute store-fault cancellations on any known channel per delivery transaction."""
    cancellations = aggregator.orders(is_store_fault(aggregator.warehouse.rules))
    totals = combine(cancellations, aggregator.transactions())
    return _build_rate_table(
        aggregator, totals, build_rate_rows("cancellations", "transactions"), "cancel"
    )


def build_slow_share_table(aggregator: KpiAggregator) -> DataFrame:
    """Compute `pct`, the unrounded all-time share of slow servings, repeated for every period."""
    servings = count_servings_by_store(aggregator.warehouse).where("servings > 0")
    totals = combine(aggregator.all_time(servings))
    return _select_with_labels(
        aggregator, totals, expr("slow_servings / servings AS pct")
    )


def _build_rate_table(
    aggregator: KpiAggregator, totals: DataFrame, rate_rows: Column, prefix: str
) -> DataFrame:
    return _select_with_labels(
        aggregator,
        totals.select("pool", "period", inline(rate_rows)),
        col("rate").alias(f"{prefix}_rate"),
        col("events").alias(f"{prefix}_count"),
        col("trx"),
    )


def _select_with_labels(
    aggregator: KpiAggregator, totals: DataFrame, *metrics: Column
) -> DataFrame:
    periods = aggregator.periods
    store_name = col("pool").alias("store_name")
    return periods.describe(totals).select(periods.label_column, store_name, *metrics)
