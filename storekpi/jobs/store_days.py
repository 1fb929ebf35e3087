"""Build a daily table of KPI numerators and denominators per store, for dashboards.

Sums and row counts are additive across days. Distinct counts are not: an order code or review
that appears on two days is counted in both. A sum of seconds that overflows bigint is null.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, greatest, isnotnull

from storekpi.functions.clock import month_start
from storekpi.functions.conditions import is_completed, is_delivery, is_store_fault
from storekpi.operators.joins import join_dimension
from storekpi.operators.totals import sum_by_key
from storekpi.plans.populations import (
    business_day,
    get_valid_complaints,
    get_counted_availability,
    filter_valid_references,
    in_business_day_range,
    aggregate_reported_orders,
    transaction_rows,
)
from storekpi.plans.reports import MONTHLY_TABLES
from storekpi.sources.folders import replacing, create_scratch_folder
from storekpi.sources.schemas import EVENT_TIME_COLUMNS
from storekpi.sources.warehouse import Source, Warehouse

_TABLES = [name for name in MONTHLY_TABLES if name != "reference_dates"]
_KEYS = ["store_id", "local_day"]
_COUNT_COLUMNS = [
    "prep_count",
    "cancellations",
    "transactions_wide",
    "complaints",
    "availability_count",
]
_SCHEMA = """
    store_id bigint, local_day date, prep_count bigint, prep_seconds bigint, cancellations bigint,
    transactions bigint, transactions_wide bigint, complaints bigint, availability_count bigint,
    availability_sum double, month_start date
"""


class StoreDays:
    """The table under `<output>/store_day_facts`, partitioned by `month_start`."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._folder = f"{output}/store_day_facts"

    def build(self, source: Source) -> None:
        """Build all monthly partitions, replacing the existing table."""
        daily_totals = aggregate_store_days(
            Warehouse.of(self._spark, source).require(_TABLES)
        )
        totals_with_month = daily_totals.withColumn(
            "month_start", month_start("local_day")
        )
        writer = totals_with_month.hint("rebalance", "month_start").write.partitionBy(
            "month_start"
        )
        with replacing(self._spark, self._folder) as staging_dir:
            writer.parquet(staging_dir)

    def rebuild_month(self, source: Source, day: date) -> None:
        """Overwrite the monthly partition containing `day`, reading only that month's facts."""
        warehouse = Warehouse.of(self._spark, source).require(_TABLES)
        first_day = day.replace(day=1)
        last_day = day.replace(day=monthrange(day.year, day.month)[1])
        with replacing(
            self._spark, f"{self._folder}/month_start={first_day}"
        ) as staging_dir:
            aggregate_store_days(warehouse, (first_day, last_day)).write.parquet(
                staging_dir
            )

    def read(self) -> DataFrame:
        """Return the stored rows. Filtering on `month_start` prunes partitions."""
        return self._spark.read.schema(_SCHEMA).parquet(self._folder)


def store_day_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Build and return the table of KPI numerators and denominators per store and local day."""
    table = StoreDays(spark, create_scratch_folder(spark, "store-days"))
    table.build(source)
    return table.read().drop("month_start")


def aggregate_store_days(
    warehouse: Warehouse, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Return one row per known store and day with activity, optionally within `date_range`."""
    rules = warehouse.rules

    def filter_and_add_day(df: DataFrame, table: str) -> DataFrame:
        df = df.where(isnotnull(EVENT_TIME_COLUMNS[table]))
        if date_range:
            df = df.where(in_business_day_range(warehouse, table, *date_range))
        return df.withColumn("local_day", business_day(warehouse, table))

    orders = warehouse.table("platform_orders").where(
        is_completed() | is_store_fault(rules)
    )
    order_totals = aggregate_reported_orders(
        warehouse, filter_and_add_day(orders, "platform_orders"), "local_day"
    )
    transactions = (
        filter_and_add_day(transaction_rows(warehouse), "salesorder_brands")
        .groupBy(*_KEYS, "external_id")
        .agg(bool_or(is_delivery(rules)).cast("int").alias("transactions"))
        .selectExpr(*_KEYS, "transactions", "1 AS transactions_wide")
    )
    complaints = (
        filter_and_add_day(get_valid_complaints(warehouse), "reviews")
        .select(*_KEYS, "review_id")
        .distinct()
        .selectExpr(*_KEYS, "1 AS complaints")
    )
    items = filter_and_add_day(
        get_counted_availability(warehouse), "mar_items"
    ).selectExpr(
        "merchant_id",
        "local_day",
        "int(availability_percentage IS NOT NULL) AS availability_count",
        "availability_percentage AS availability_sum",
    )
    merchant_stores = warehouse.dimension("merchants").select("merchant_id", "store_id")
    availability = join_dimension(items, merchant_stores, "merchant_id").drop(
        "merchant_id"
    )
    totals = sum_by_key(
        _KEYS,
        order_totals.drop("completed_rows"),
        transactions,
        complaints,
        availability,
    ).withColumn("prep_seconds", col("prep_seconds").try_cast("bigint"))
    return filter_valid_references(
        warehouse, totals.where(greatest(*_COUNT_COLUMNS) > 0), "stores"
    )
