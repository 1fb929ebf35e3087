"""Approximate distinct transaction counts for any date range, from stored daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from storekpi.functions.clock import local_day, month_start
from storekpi.plans.populations import filter_valid_references, transaction_rows
from storekpi.sources.folders import create_scratch_folder
from storekpi.sources.keyed_table import AggregatingTable
from storekpi.sources.warehouse import Source, Warehouse

# 2^14 registers give a 0.8% standard error at 16 KB per sketch, or far less on low-volume days.
_HLL_LG_CONFIG_K = 14

_KEYS = ["store_id", "local_day"]
_SCHEMA = "store_id bigint, local_day date, codes binary"


class _SketchTable(AggregatingTable):
    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*_KEYS).agg(hll_union_agg("codes").alias("codes"))


class TransactionSketches:
    """Maintains one order code sketch per store and day under `<output>/transaction_sketches`."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._table = _SketchTable(
            spark, f"{output}/transaction_sketches", _SCHEMA, _KEYS
        )

    def add(self, source: Source) -> None:
        """Merge a source's online transactions for known stores into the sketches.

        Supports incremental loads: only new rows are needed, and replays are not double-counted.
        """
        warehouse = Warehouse.of(self._spark, source)
        # Hash the order codes first because the sketch ignores empty strings.
        new_sketches = (
            transaction_rows(warehouse)
            .where("ordered_at IS NOT NULL")
            .groupBy(
                "store_id",
                local_day("ordered_at", warehouse.rules.zone).alias("local_day"),
            )
            .agg(
                hll_sketch_agg(xxhash64("external_id"), _HLL_LG_CONFIG_K).alias("codes")
            )
        )
        self._table.upsert(filter_valid_references(warehouse, new_sketches, "stores"))

    def read(self) -> DataFrame:
        """Return the sketches in column `codes`. Any subset can be merged with `hll_union_agg`."""
        return self._table.read()

    def rollup(self) -> DataFrame:
        """Estimate transactions by store-month, store, month and total, using only the sketches."""
        grain_sql = "elt(int(grouping_id()) + 1, 'store_month', 'store', 'month', 'total') AS grain"
        merged_sketch = hll_union_agg("codes")
        return (
            self.read()
            .groupBy("store_id", month_start("local_day").alias("month_start"))
            .agg(merged_sketch.alias("codes"))
            .cube("store_id", "month_start")
            .agg(
                expr(grain_sql),
                hll_sketch_estimate(merged_sketch).alias("transactions"),
            )
            .select("grain", "store_id", "month_start", "transactions")
        )


def approx_transaction_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct transactions per store, per month and overall from daily sketches."""
    sketches = TransactionSketches(spark, create_scratch_folder(spark, "sketches"))
    sketches.add(source)
    return sketches.rollup()
