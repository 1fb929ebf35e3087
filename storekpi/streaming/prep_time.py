"""Month-to-date preparation time per store, updated incrementally as orders arrive."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from storekpi.functions.conditions import is_completed
from storekpi.operators.joins import join_dimension
from storekpi.operators.periods import explode_periods
from storekpi.plans.calendar import build_report_weeks
from storekpi.plans.populations import get_delivery_merchants
from storekpi.rules import DEFAULT_AS_OF, DEFAULT_YEAR
from storekpi.sources.warehouse import Source, Warehouse
from storekpi.streaming.live_table import DEFAULT_RESTARTS, LiveTable, replay


class LivePrepTime(LiveTable):
    """Month-to-date average preparation time. State holds one count and sum per store and week.

    `as_of` defaults to a date by which all weeks of the year have started. Keep it constant across
    restarts: weeks added later are not backfilled from orders that were already processed.
    """

    name = "month_to_date_prep_time"
    inputs = ("platform_orders",)
    schema = (
        "store_id bigint, week_year string, order_count bigint, avg_prep_seconds double"
    )
    keys = ("store_id", "week_year")

    def __init__(
        self,
        warehouse: Warehouse,
        inbox: str,
        output: str,
        year: int = DEFAULT_YEAR,
        as_of: date | None = None,
    ):
        super().__init__(warehouse, inbox, output)
        self._weeks = build_report_weeks(warehouse, year, as_of or date(year + 1, 1, 1))

    def stream(self, warehouse: Warehouse) -> DataFrame:
        prep_seconds = col("kitchen_preparation_duration")
        orders = (
            warehouse.table("platform_orders")
            .where(is_completed() & prep_seconds.isNotNull())
            .select("merchant_id", "ordered_at", prep_seconds)
        )
        merchants = get_delivery_merchants(warehouse).select("merchant_id", "store_id")
        orders_with_periods = self._weeks.place(
            orders, "ordered_at", warehouse.rules.zone
        )
        return (
            self._weeks.describe(
                explode_periods(
                    join_dimension(orders_with_periods, merchants, "merchant_id")
                )
            )
            .groupBy(*self.keys)
            .agg(
                count("*").alias("order_count"),
                avg(prep_seconds).alias("avg_prep_seconds"),
            )
        )


def stream_month_to_date_prep_time(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
    restarts: Sequence[datetime] = DEFAULT_RESTARTS,
) -> DataFrame:
    """Replay all orders and return each store's month-to-date preparation time per week."""
    return replay(
        LivePrepTime, Warehouse.of(spark, source), restarts, year=year, as_of=as_of
    )
