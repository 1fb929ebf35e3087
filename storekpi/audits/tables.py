"""Table-level data quality checks to run on the sources before generating a report."""

from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructField

from storekpi.concurrency import map_concurrently
from storekpi.functions.clock import local_day, month_start
from storekpi.operators.joins import join_dimension
from storekpi.operators.quantiles import with_cumulative_weights, percentile
from storekpi.operators.totals import union_by_name
from storekpi.plans.populations import business_day
from storekpi.sources.folders import materialize
from storekpi.sources.literals import create_literal_table
from storekpi.sources.schemas import (
    EVENT_TIME_COLUMNS,
    FACT_TABLES,
    FOREIGN_KEYS,
    SCHEMAS,
)
from storekpi.sources.warehouse import Source, Warehouse

# Columns expected to uniquely identify a row in each fact table.
NATURAL_KEYS = {
    "mar_items": ["merchant_id", "date", "item_name"],
    "platform_orders": ["external_id"],
    "salesorders": ["reference_external_id"],
    "salesorder_brands": ["reference_external_id", "brand_id"],
    "reviews": ["id"],
}


class _SourceColumn(NamedTuple):
    number: int
    table: str
    name: str
    kind: str


def source_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each fact column: null and exact distinct counts, plus string padding and length."""
    warehouse = Warehouse.of(spark, source).require(FACT_TABLES)
    columns = _index_columns(
        (table, field) for table in FACT_TABLES for field in SCHEMAS[table]
    )
    summaries = []
    for dtype in sorted({column.kind for column in columns}):
        value_counts = _value_counts(
            warehouse, [column for column in columns if column.kind == dtype]
        )
        # Compute string stats once per distinct value rather than once per row.
        text_expr = "value" if dtype == "string" else "string(NULL)"
        summaries.append(
            value_counts.selectExpr(
                "number",
                "occurrences",
                "value IS NULL AS is_null",
                f"startswith({text_expr}, ' ') OR endswith({text_expr}, ' ') AS is_padded",
                f"length({text_expr}) AS text_length",
            )
        )
    profiles = (
        union_by_name(summaries)
        .groupBy("number")
        .agg(
            expr("sum(occurrences) AS row_count"),
            expr("sum(occurrences) FILTER (WHERE is_null) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
            expr("sum(occurrences) FILTER (WHERE is_padded) AS padded_count"),
            expr("bigint(max(text_length)) AS max_length"),
        )
    )
    return (
        _join_column_stats(columns, profiles)
        .fillna(0, ["row_count", "null_count", "distinct_count", "padded_count"])
        .withColumn("padded_count", expr("if(kind = 'string', padded_count, NULL)"))
        .drop("kind")
    )


def dangling_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and dangling foreign keys, which cause rows to be dropped from the reports."""
    warehouse = Warehouse.of(spark, source).require([*FACT_TABLES, *FOREIGN_KEYS])
    referenced_tables = {key: table for table, key in FOREIGN_KEYS.items()}
    foreign_keys = _index_columns(
        (table, field)
        for table in (*FACT_TABLES, "merchants")
        for field in SCHEMAS[table]
        if field.name in referenced_tables
    )
    known_ids = union_by_name(
        warehouse.table(table).select(
            explode(lit([fk.number for fk in foreign_keys if fk.name == key])).alias(
                "number"
            ),
            col("id").alias("value"),
            lit(True).alias("found"),
        )
        for key, table in referenced_tables.items()
    )
    is_dangling = "value IS NOT NULL AND found IS NULL"
    counts = (
        _value_counts(warehouse, foreign_keys)
        .join(known_ids, ["number", "value"], "left")
        .groupBy("number")
        .agg(
            expr("sum(occurrences) AS row_count"),
            expr("sum(occurrences) FILTER (WHERE value IS NULL) AS null_rows"),
            expr(f"sum(occurrences) FILTER (WHERE {is_dangling}) AS dangling_rows"),
            expr(f"count_if({is_dangling}) AS dangling_ids"),
        )
    )
    return _join_column_stats(foreign_keys, counts).fillna(0).drop("kind")


def repeated_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate natural keys per fact table, separating exact duplicates from conflicts.

    Rows that differ only in `synced_at` count as exact duplicates. Rows with a null in any key
    column are ignored.
    """
    warehouse = Warehouse.of(spark, source).require(FACT_TABLES)
    return union_by_name(
        map_concurrently(
            spark, lambda table: _audit_duplicate_keys(warehouse, table), FACT_TABLES
        )
    )


def late_row_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each table's ingestion lag in days to determine when monthly metrics are final."""
    warehouse = Warehouse.of(spark, source).require(FACT_TABLES)
    sync_day = local_day("synced_at", warehouse.rules.zone).alias("sync_day")
    arrivals = union_by_name(
        warehouse.table(table)
        .where(isnotnull(event_time_col))
        .select(business_day(warehouse, table).alias("day"), sync_day)
        .withColumn("source_table", lit(table))
        for table, event_time_col in EVENT_TIME_COLUMNS.items()
    )
    delay_histogram = arrivals.groupBy(
        "source_table",
        month_start("day").alias("month_start"),
        datediff("sync_day", "day").cast("bigint").alias("delay"),
    ).agg(count("*").alias("weight"), F.max("sync_day").alias("sync_day"))
    keys = ["source_table", "month_start"]
    return (
        with_cumulative_weights(delay_histogram, keys, "delay")
        .groupBy(*keys)
        .agg(
            expr("sum(weight) AS row_count"),
            expr("sum(if(delay > 1, weight, 0)) AS over_1_day"),
            expr("sum(if(delay > 7, weight, 0)) AS over_7_days"),
            percentile("delay", 99).alias("p99_delay_days"),
            F.max("sync_day").alias("last_sync_day"),
        )
    )


def _index_columns(fields: Iterable[tuple[str, StructField]]) -> list[_SourceColumn]:
    return [
        _SourceColumn(index, table, field.name, field.dataType.simpleString())
        for index, (table, field) in enumerate(fields)
    ]


def _value_counts(warehouse: Warehouse, columns: list[_SourceColumn]) -> DataFrame:
    """Count `occurrences` per column `number` and `value`. All columns must share a data type."""
    unpivoted_dfs = []
    for table, group in groupby(columns, lambda column: column.table):
        structs = [
            f"struct({column.number} AS number, {column.name} AS value)"
            for column in group
        ]
        unpivoted_dfs.append(
            warehouse.table(table).selectExpr(f"inline(array({', '.join(structs)}))")
        )
    return (
        union_by_name(unpivoted_dfs)
        .groupBy("number", "value")
        .agg(count("*").alias("occurrences"))
    )


def _join_column_stats(columns: list[_SourceColumn], stats: DataFrame) -> DataFrame:
    """Join column metadata to `stats` on `number`. Columns of an empty table get null stats."""
    schema = "number int, source_table string, column_name string, kind string"
    column_metadata = create_literal_table(stats.sparkSession, columns, schema)
    return column_metadata.join(stats, "number", "left").drop("number")


def _audit_duplicate_keys(warehouse: Warehouse, table: str) -> DataFrame:
    """Return a single-row summary of a table's duplicate keys.

    Most keys are unique, which their hashes alone can establish. Only rows with a duplicate hash
    are compared in full, so a hash collision adds a little work but never changes the result.
    """
    key_cols = NATURAL_KEYS[table]
    df = warehouse.table(table).drop("synced_at").dropna(subset=key_cols)
    hashed = df.withColumn("key_hash", xxhash64(*key_cols))
    # One row per duplicate hash, plus one row with a null hash that counts all unique hashes.
    hash_summary = materialize(
        hashed.groupBy("key_hash")
        .agg(expr("count(*) > 1 AS repeats"))
        .groupBy(expr("if(repeats, key_hash, NULL) AS key_hash"))
        .agg(expr("count(*) AS keys"))
    )
    unique_key_stats = hash_summary.where("key_hash IS NULL").selectExpr(
        "keys", "1 AS key_rows", "1 AS versions"
    )
    duplicate_candidate_stats = (
        join_dimension(hashed, hash_summary.select("key_hash"), "key_hash", "left_semi")
        .groupBy(*df.columns)
        .agg(expr("count(*) AS copies"))
        .groupBy(*key_cols)
        .agg(expr("sum(copies) AS key_rows"), expr("count(*) AS versions"))
        .selectExpr("1 AS keys", "key_rows", "versions")
    )
    return union_by_name([unique_key_stats, duplicate_candidate_stats]).selectExpr(
        f"'{table}' AS source_table",
        "coalesce(sum(keys), 0) AS key_count",
        "count_if(key_rows > 1) AS repeated_keys",
        "count_if(versions > 1) AS conflicting_keys",
        "coalesce(sum(key_rows - versions), 0) AS surplus_copies",
        "coalesce(max(key_rows), 0) AS max_rows_per_key",
    )
