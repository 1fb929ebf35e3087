"""KPI numerators and denominators, aggregated by store pool and reporting period."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from storekpi.functions.conditions import is_completed, is_delivery, is_store_fault
from storekpi.functions.measures import (
    RATE_PLACES,
    SECONDS_PLACES,
    adjusted_availability,
    display_name,
    mean_unavailability,
    rounded_fraction,
    rounded_ratio,
)
from storekpi.operators.joins import join_dimension
from storekpi.operators.periods import (
    SPAN_COLUMNS,
    Periods,
    count_distinct_items,
    marks_to_span_counts,
    first_period_where,
    sum_by_period,
)
from storekpi.plans.populations import (
    get_valid_complaints,
    get_counted_availability,
    aggregate_reported_orders,
    get_menu_score_merchants,
    transaction_rows,
)
from storekpi.plans.servings import count_matches_by_order_code, get_serving_candidates
from storekpi.sources.warehouse import Warehouse


@dataclass(frozen=True)
class KpiAggregator:
    """Aggregates facts by `pool` and `period`, where a pool is a group of stores reported together.

    Each aggregation method returns partial aggregates for its own measures. `combine` sums any
    number of them, so a report needs no joins between KPIs.
    """

    warehouse: Warehouse
    periods: Periods
    stores: DataFrame

    @classmethod
    def by_display_name(cls, warehouse: Warehouse, periods: Periods) -> KpiAggregator:
        """Group stores by alias, falling back to the store name."""
        return cls._by(warehouse, periods, display_name())

    @classmethod
    def by_alias(cls, warehouse: Warehouse, periods: Periods) -> KpiAggregator:
        """Group stores by alias. All stores without an alias share the null pool."""
        return cls._by(warehouse, periods, col("alternative_name"))

    @classmethod
    def by_store_id(cls, warehouse: Warehouse, periods: Periods) -> KpiAggregator:
        """Group by `store_id`, so that each store is reported separately."""
        return cls._by(warehouse, periods, col("store_id"))

    @classmethod
    def _by(
        cls, warehouse: Warehouse, periods: Periods, pool_key: Column
    ) -> KpiAggregator:
        stores = warehouse.dimension("stores").select(
            "store_id",
            pool_key.alias("pool"),
            isnotnull("alternative_name").alias("has_alias"),
        )
        return cls(warehouse, periods, stores)

    def of_aliased_stores(self) -> KpiAggregator:
        """Return a copy of this aggregator restricted to stores with an alias."""
        return replace(self, stores=self.stores.where("has_alias"))

    def availability(self) -> DataFrame:
        """Compute `availability_rows`, `availability_count` and `availability_sum` over all brands."""
        merchants = self.warehouse.dimension("merchants")
        return self._availability(col("availability_percentage"), merchants)

    def adjusted_availability(self) -> DataFrame:
        """Compute `availability` with bundle overrides applied and excluded brands filtered out."""
        availability_expr = adjusted_availability(self.warehouse.rules)
        return self._availability(
            availability_expr, get_menu_score_merchants(self.warehouse)
        )

    def orders(self, predicate: Column | None = None) -> DataFrame:
        """Compute preparation and cancellation totals in one scan; `predicate` can select either."""
        if predicate is None:
            predicate = is_completed() | is_store_fault(self.warehouse.rules)
        orders = self._place(
            self.warehouse.table("platform_orders").where(predicate), "ordered_at"
        )
        return (
            aggregate_reported_orders(self.warehouse, orders, *SPAN_COLUMNS)
            .join(self.stores, "store_id")
            .selectExpr(
                "* EXCEPT (store_id, has_alias)",
                "if(has_alias, cancellations, 0) AS aliased_cancellations",
                "if(has_alias, 0, cancellations) AS unaliased_cancellations",
            )
        )

    def transactions(self) -> DataFrame:
        """Count distinct order codes.

        `transactions` covers the delivery platforms; `transactions_wide` adds the chain's own app.
        """
        df = self._place(transaction_rows(self.warehouse), "ordered_at")
        is_delivery_order = is_delivery(self.warehouse.rules)
        return count_distinct_items(
            join_dimension(df, self.stores, "store_id"),
            ["pool"],
            "external_id",
            transactions=is_delivery_order,
            aliased_transactions=is_delivery_order & col("has_alias"),
            transactions_wide=lit(True),
        )

    def complaints(self) -> DataFrame:
        """Count distinct valid `complaints`, assigning unknown stores to the null pool."""
        df = self._place(get_valid_complaints(self.warehouse), "reviewed_at")
        return count_distinct_items(
            join_dimension(df, self.stores, "store_id", "left"),
            ["pool"],
            "review_id",
            complaints=lit(True),
            aliased_complaints=col("has_alias"),
            unaliased_complaints=expr("has_alias IS NOT TRUE"),
        )

    def served_orders(self) -> DataFrame:
        """Count distinct order codes with any serving (`served_orders`) or a slow one (`slow_orders`)."""
        sales = self._place(get_serving_candidates(self.warehouse), "ordered_at")
        serving_seconds = col("serving_seconds")
        first_periods = (
            join_dimension(sales, self.stores, "store_id")
            .groupBy("pool", "external_id", "last_period")
            .agg(
                first_period_where(serving_seconds.isNotNull()).alias("timed"),
                first_period_where(serving_seconds.isNull()).alias("untimed"),
                first_period_where(
                    serving_seconds > self.warehouse.rules.slow_above
                ).alias("slow"),
            )
        )
        orders = (
            join_dimension(
                first_periods,
                count_matches_by_order_code(self.warehouse),
                "external_id",
                raw=sales,
            )
            .where("brand_rows > 0 AND platform_rows > 0")
            .selectExpr(
                "pool",
                "last_period",
                "least(timed, if(platform_kept > 0, untimed, NULL)) AS served_orders",
                "least(slow, if(platform_slow > 0, untimed, NULL)) AS slow_orders",
            )
        )
        return marks_to_span_counts(orders, ["pool"], ["served_orders", "slow_orders"])

    def all_time(self, store_totals: DataFrame) -> DataFrame:
        """Map undated totals per `store_id` to their pools and include them in every period."""
        pooled_df = store_totals.join(self.stores, "store_id", "left").drop(
            "store_id", "has_alias"
        )
        return self.periods.place_everywhere(pooled_df)

    def _availability(
        self, availability_expr: Column, merchants: DataFrame
    ) -> DataFrame:
        items = self.periods.place(get_counted_availability(self.warehouse), "date")
        return (
            items.groupBy("merchant_id", *SPAN_COLUMNS)
            .agg(
                count("*").alias("availability_rows"),
                count(availability_expr).alias("availability_count"),
                F.sum(availability_expr).alias("availability_sum"),
            )
            .join(merchants.select("merchant_id", "store_id"), "merchant_id")
            .join(self.stores, "store_id")
            .drop("merchant_id", "store_id", "has_alias")
        )

    def _place(self, facts: DataFrame, timestamp_col: str) -> DataFrame:
        return self.periods.place(facts, timestamp_col, self.warehouse.rules.zone)


def combine(*partial_aggregates: DataFrame) -> DataFrame:
    """Sum partial aggregates into one row per pool and period, filling missing measures with 0."""
    return sum_by_period(["pool"], *partial_aggregates)


def reported_unavailability() -> Column:
    """Return rounded menu unavailability from `combine` output, or null without availability rows."""
    unavailability = mean_unavailability("availability_sum", "availability_count")
    return when(col("availability_rows") > 0, rounded_fraction(unavailability))


def reported_prep_time() -> Column:
    """Return the rounded mean preparation time from `combine` output, or null if there is none."""
    return rounded_ratio("prep_seconds", "prep_count", SECONDS_PLACES)


def build_rate_rows(events_col: str, trx_col: str) -> Column:
    """Build a pool's array of (`events`, `trx`, rounded `rate`) structs from `combine` output.

    Stores are matched to transactions by alias. If a pool has transactions, events from its stores
    without an alias therefore go in a separate row with null `trx` and `rate`.
    """
    rate_sql = f"round(aliased_{events_col} / {trx_col}, {RATE_PLACES})"
    rows_sql = f"""
        if({trx_col} > 0,
           array(struct(aliased_{events_col} AS events, {trx_col} AS trx, {rate_sql} AS rate),
                 struct(unaliased_{events_col} AS events, NULL AS trx, NULL AS rate)),
           array(struct({events_col} AS events, NULL AS trx, NULL AS rate)))
    """
    return expr(f"filter({rows_sql}, line -> line.events > 0)")
