"""Load the fact tables into monthly partitions and quarantine invalid rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnull, when
from pyspark.sql.types import StructType

from storekpi.concurrency import map_concurrently
from storekpi.functions.clock import month_start
from storekpi.operators.joins import join_dimension
from storekpi.operators.totals import union_by_name
from storekpi.plans.populations import business_day, get_valid_merchants
from storekpi.sources.folders import replacing, create_scratch_folder
from storekpi.sources.schemas import FACT_TABLES, SCHEMAS
from storekpi.sources.warehouse import Source, Warehouse

_PARTITION_COLUMNS = ("area", "month_start")

# Predicates that flag impossible values. Nulls are never flagged.
_INVALID_ROW_CONDITIONS = {
    "mar_items": "availability_percentage NOT BETWEEN 0 AND 100",
    "platform_orders": "kitchen_preparation_duration < 0",
    "salesorders": "ready_at < accepted_at",
}


class LoadedFacts:
    """The fact tables under `<output>/facts/<table>`, partitioned by `area` and month.

    `area=loaded` holds the valid rows. `area=quarantine` holds the rest, unmodified, with the
    first matching `outcome`: `no_time`, `no_store` or `bad_value`. Both are written in one pass
    over the source. Rows are rebalanced by partition to produce a few evenly sized files.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._folder = f"{output}/facts"

    def load(self, source: Source) -> None:
        """Load all five tables concurrently, replacing the previous load once all succeed."""
        warehouse = Warehouse.of(self._spark, source).require(
            [*FACT_TABLES, "merchants", "stores"]
        )

        def write_table(staging_dir: str, table: str) -> None:
            df = _with_validation_outcome(warehouse, table).hint(
                "rebalance", *_PARTITION_COLUMNS
            )
            df.write.partitionBy(*_PARTITION_COLUMNS).parquet(f"{staging_dir}/{table}")

        with replacing(self._spark, self._folder) as staging_dir:
            map_concurrently(
                self._spark, partial(write_table, staging_dir), FACT_TABLES
            )

    def loaded(self, table: str) -> DataFrame:
        """Return a table's valid rows with their `month_start`."""
        return self._read(table).where("area = 'loaded'").drop("area", "outcome")

    def quarantined(self, table: str) -> DataFrame:
        """Return a table's quarantined rows with their `outcome` and `month_start`."""
        return self._read(table).where("area = 'quarantine'").drop("area")

    def row_counts(self) -> DataFrame:
        """Count the rows written per table, month and outcome."""
        outcomes = union_by_name(
            self._read(table).selectExpr(
                f"'{table}' AS source_table", "month_start", "outcome"
            )
            for table in FACT_TABLES
        )
        return outcomes.groupBy(*outcomes.columns).agg(count("*").alias("row_count"))

    def _read(self, table: str) -> DataFrame:
        metadata_fields = StructType.fromDDL(
            "outcome string, area string, month_start date"
        )
        schema = StructType([*SCHEMAS[table], *metadata_fields])
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{table}")


def load_source_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Load the fact tables and return row counts by table, month and validation outcome."""
    facts = LoadedFacts(spark, create_scratch_folder(spark, "load"))
    facts.load(source)
    return facts.row_counts()


def _with_validation_outcome(warehouse: Warehouse, table: str) -> DataFrame:
    df = warehouse.table(table)
    if "merchant_id" in df.columns:
        join_key = "merchant_id"
        dimension = get_valid_merchants(warehouse, "stores")
    else:
        join_key = "store_id"
        dimension = warehouse.ids("stores")
    outcome = (
        when(isnull("month_start"), "no_time")
        .when(isnull("has_store"), "no_store")
        .when(expr(_INVALID_ROW_CONDITIONS.get(table, "false")), "bad_value")
        .otherwise("loaded")
    )
    return (
        join_dimension(
            df, dimension.selectExpr(join_key, "true AS has_store"), join_key, "left"
        )
        .withColumn("month_start", month_start(business_day(warehouse, table)))
        .select(*df.columns, outcome.alias("outcome"), "month_start")
        .withColumn("area", expr("if(outcome = 'loaded', 'loaded', 'quarantine')"))
    )
