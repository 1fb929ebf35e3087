"""Lazily loaded source tables and business rules for one store chain."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storekpi.concurrency import map_concurrently
from storekpi.rules import DEFAULT_RULES, Rules
from storekpi.sources.footers import validate_file_schemas
from storekpi.sources.schemas import (
    FACT_TABLES,
    FOREIGN_KEYS,
    SCHEMAS,
    SMALL_DIMENSIONS,
    validate_schema,
)
from storekpi.sources.sizes import broadcast_if_small


class Warehouse:
    """Provides each source table with exactly the columns in its declared schema.

    Every query accepts either a folder of Parquet tables or a `Warehouse`. Create one to use
    custom rules, read from a catalog, or override individual tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        rules: Rules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.rules = rules
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str | PathLike, rules: Rules = DEFAULT_RULES
    ) -> Warehouse:
        """Read each table from `<folder>/<table>.parquet`, a single file or a folder of files."""
        return cls(
            spark,
            lambda name: read_parquet(spark, table_path(folder, name), name),
            rules,
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, rules: Rules = DEFAULT_RULES
    ) -> Warehouse:
        """Read each table, or a view of that name, from a database in Spark's catalog."""
        return cls(
            spark,
            lambda name: _select_schema_columns(
                spark.table(f"{database}.{name}"), name
            ),
            rules,
        )

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Warehouse:
        """Return `source` if it is a warehouse, else open it as a folder with default rules."""
        return (
            source if isinstance(source, Warehouse) else cls.from_folder(spark, source)
        )

    def table(self, name: str) -> DataFrame:
        """Return the named table. Raise `SchemaError` on a missing column or type mismatch."""
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def dimension(self, name: str) -> DataFrame:
        """Return a dimension table with `id` renamed to its join key, such as `store_id`.

        Brands, channels and reasons get a broadcast hint if they are small enough.
        """
        df = self.table(name).withColumnRenamed("id", FOREIGN_KEYS[name])
        return broadcast_if_small(df) if name in SMALL_DIMENSIONS else df

    def ids(self, name: str) -> DataFrame:
        """Return only the key column of `dimension(name)`."""
        return self.dimension(name).select(FOREIGN_KEYS[name])

    def require(self, names: Sequence[str]) -> Warehouse:
        """Eagerly open and validate the given tables so that a job fails fast on an invalid one."""
        map_concurrently(
            self.spark, self.table, [n for n in names if n not in self._opened]
        )
        return self

    def with_tables(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy with the named tables overridden by batch or streaming DataFrames."""

        def read_table(name: str) -> DataFrame:
            return (
                _select_schema_columns(overrides[name], name)
                if name in overrides
                else self.table(name)
            )

        return Warehouse(self.spark, read_table, self.rules)

    def synced(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> Warehouse:
        """Return a copy with fact tables filtered to `since <= synced_at < before`."""

        def read_table(name: str) -> DataFrame:
            df = self.table(name)
            if name in FACT_TABLES and since:
                df = df.where(col("synced_at") >= since)
            if name in FACT_TABLES and before:
                df = df.where(col("synced_at") < before)
            return df

        return Warehouse(self.spark, read_table, self.rules)

    def deliveries(self, cutoffs: Sequence[datetime]) -> list[Warehouse]:
        """Split fact rows by `synced_at` at each cutoff, oldest first, covering the full range."""
        bounds = sorted(cutoffs)
        return [
            self.synced(since, before)
            for since, before in zip([None, *bounds], [*bounds, None])
        ]


Source = str | PathLike | Warehouse


def table_path(folder: str | PathLike, table: str) -> str:
    """Return the Parquet path of `table` under `folder`."""
    return f"{folder}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data with the declared schema of `table`, validating every file's schema."""
    # Create the scan first so that its file listing cannot include files added after validation.
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    validate_file_schemas(spark, path, table)
    return df


def stream_parquet(
    spark: SparkSession, folder: str, table: str, batch_bytes: int
) -> DataFrame:
    """Stream a Parquet table with its declared schema.

    Callers must validate each micro-batch with an `IncrementalSchemaValidator`.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A glob pattern lets the path match a single file as well as a folder.
    return reader.parquet(table_path(folder, f"{{{table}}}"))


def _select_schema_columns(df: DataFrame, table: str) -> DataFrame:
    validate_schema(table, df.schema)
    return df.select(*SCHEMAS[table].names)
