"""Live table of each menu item's latest availability."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from storekpi.plans.populations import get_availability_readings
from storekpi.sources.keyed_table import AggregatingTable
from storekpi.sources.warehouse import Source, Warehouse
from storekpi.streaming.live_table import DEFAULT_RESTARTS, LiveTable, replay

# The max of this struct is the current reading: latest day, then latest sync, then lowest
# availability, then lowest reason ID (nulls last). Negation and bitwise NOT are both reversible.
_READING_STRUCT_EXPR = """
    struct(status_day, synced_at, -availability_percentage AS minus_availability,
           ~mar_reason_id AS inverted_reason)
"""

# Number of low bits of the day (11 years) and sync microseconds (35 years) packed into one bigint.
_DAY_BITS, _SYNC_BITS = 12, 50

# Fixed-point scale: every double from 1 to 100 maps exactly to an integer below `_STEP_LIMIT`.
_STEPS_PER_PERCENT = 2**52
_FULL_STEPS = 100 * _STEPS_PER_PERCENT
_STEP_LIMIT = 10**18


class _StatusTable(AggregatingTable):
    """Keeps each item's latest reading and maximum `last_available_day` on upsert."""

    def combine(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self._keys)
            .agg(
                expr(f"max({_READING_STRUCT_EXPR}) AS latest"),
                expr("max(last_available_day) AS last_available_day"),
            )
            .selectExpr(
                *self._keys,
                "latest.status_day",
                "-latest.minus_availability AS availability_percentage",
                "~latest.inverted_reason AS mar_reason_id",
                "last_available_day",
                "latest.synced_at",
            )
        )


class LiveMenuStatus(LiveTable):
    """One row per merchant and item. Late data for an earlier day never overwrites the status."""

    name = "menu_status"
    inputs = ("mar_items",)
    schema = """
        merchant_id bigint, item_name string, status_day date, availability_percentage double,
        mar_reason_id bigint, last_available_day date, synced_at timestamp
    """
    keys = ("merchant_id", "item_name")
    storage = _StatusTable

    def stream(self, warehouse: Warehouse) -> DataFrame:
        return get_availability_readings(warehouse)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        available_day = expr("if(availability_percentage > 0, status_day, NULL)")
        statuses = _select_candidate_readings(batch_df).withColumn(
            "last_available_day", available_day
        )
        self.table.upsert(self.table.combine(statuses), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("synced_at")


def stream_menu_status(
    spark: SparkSession, source: Source, restarts: Sequence[datetime] = DEFAULT_RESTARTS
) -> DataFrame:
    """Replay all readings and return each item's latest availability and last available day."""
    return replay(LiveMenuStatus, Warehouse.of(spark, source), restarts)


def _select_candidate_readings(readings: DataFrame) -> DataFrame:
    """Pre-aggregate to a few readings per item, including its latest and its latest available.

    `max` over a struct requires a sort aggregate, while `max` over a number uses a hash aggregate
    with one entry per group. Day, sync time and availability are therefore packed into one
    order-preserving decimal. Values that do not fit become grouping keys, so nothing is lost:
    the reason ID, the high bits of the day and sync time, and any availability outside 1 to 100.
    """
    epoch_day = "bigint(unix_date(date))"
    sync_micros = "unix_micros(synced_at)"
    day_modulus = 1 << _DAY_BITS
    sync_modulus = 1 << _SYNC_BITS
    in_range = "availability_percentage BETWEEN 1 AND 100"
    scaled_availability = f"bigint(availability_percentage * {_STEPS_PER_PERCENT})"
    group_columns = ["merchant_id", "item_name", "mar_reason_id"]
    return (
        readings.selectExpr(
            *group_columns,
            f"shiftright({epoch_day}, {_DAY_BITS}) AS day_era",
            f"shiftright({sync_micros}, {_SYNC_BITS}) AS sync_era",
            f"if({in_range}, NULL, availability_percentage) AS outside",
            f"pmod({epoch_day}, {day_modulus}) * {sync_modulus} + coalesce(pmod({sync_micros}, {sync_modulus}), 0) AS moment",
            f"if({in_range}, {_FULL_STEPS} - {scaled_availability}, 0) AS shortfall",
        )
        .groupBy(*group_columns, "day_era", "sync_era", "outside")
        .agg(
            expr(
                f"max(CAST(moment AS decimal(19)) * {_STEP_LIMIT} + shortfall) AS packed"
            )
        )
        .selectExpr(
            "*",
            f"packed DIV {_STEP_LIMIT} AS moment",
            f"({_FULL_STEPS} - bigint(packed % {_STEP_LIMIT})) / {_STEPS_PER_PERCENT} AS inside",
        )
        .selectExpr(
            *group_columns,
            f"date_from_unix_date(int(day_era * {day_modulus} + moment DIV {sync_modulus})) AS status_day",
            f"timestamp_micros(sync_era * {sync_modulus} + moment % {sync_modulus}) AS synced_at",
            "coalesce(outside, inside) AS availability_percentage",
        )
    )
