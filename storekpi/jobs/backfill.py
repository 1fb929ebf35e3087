"""Resumable backfill of the weekly report history, one year at a time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storekpi.plans.calendar import build_report_weeks
from storekpi.plans.reports import WEEKLY_KPIS, WEEKLY_TABLES, build_weekly_report_rows
from storekpi.plans.servings import count_servings_by_store
from storekpi.sources.folders import find, replacing, create_scratch_folder, touch
from storekpi.sources.keyed_table import KeyedTable
from storekpi.sources.literals import create_literal_table
from storekpi.sources.warehouse import Source, Warehouse

DEFAULT_HISTORY_AS_OF = date(2026, 2, 1)

_COLUMNS = {
    "report_year": "bigint",
    "week_year": "string",
    "store": "string",
    **dict.fromkeys(WEEKLY_KPIS, "double"),
    "from_date": "date",
    "until_date": "date",
}
_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
_SERVINGS_SCHEMA = "store_id bigint, servings double, slow_servings double"


class WeeklyHistory:
    """The weekly report for all years as of a given date, partitioned by `report_year`.

    The table is stored at `<output>/weekly_history/<as_of>`. A year's completion marker is created
    only after its partition is fully written, and any year without a marker is rebuilt.
    """

    def __init__(self, spark: SparkSession, output: str, as_of: date):
        self._spark = spark
        self._as_of = as_of
        self._table = f"{output}/weekly_history/{as_of}"
        self._progress = f"{output}/weekly_history_progress/{as_of}"
        self._servings = KeyedTable(
            spark, f"{self._progress}/servings", _SERVINGS_SCHEMA, ["store_id"]
        )

    def complete_years(self) -> list[int]:
        """Return the years that have a completion marker."""
        markers = find(self._spark, self._progress, "[0-9]*.complete")
        return [int(marker.removesuffix(".complete")) for marker in markers]

    def backfill(self, source: Source, max_years: int | None = None) -> list[int]:
        """Backfill incomplete years, oldest first, and return the years written.

        `max_years` limits the number of years per run, for example to fit a maintenance window.
        """
        warehouse = Warehouse.of(self._spark, source).require(WEEKLY_TABLES)
        dates = warehouse.table("reference_dates").where(col("date") < self._as_of)
        years = {row.year for row in dates.select("year").distinct().collect()}
        pending_years = sorted(years.difference(self.complete_years()))[:max_years]
        for year in pending_years:
            weeks = build_report_weeks(warehouse, year, self._as_of)
            report = build_weekly_report_rows(
                warehouse, weeks, self._store_servings(warehouse)
            )
            with replacing(self._spark, self._partition(year)) as staging_path:
                report.write.parquet(staging_path)
            touch(self._spark, f"{self._progress}/{year}.complete")
        return pending_years

    def read(self) -> DataFrame:
        """Read the partitions of all completed years."""
        partitions = [self._partition(year) for year in self.complete_years()]
        if not partitions:
            return create_literal_table(self._spark, [], _SCHEMA)
        reader = self._spark.read.schema(_SCHEMA).option("basePath", self._table)
        return reader.parquet(*partitions).select(*_COLUMNS)

    def _store_servings(self, warehouse: Warehouse) -> DataFrame:
        """Return all-time serving counts per store.

        The counts are materialized once, so every year reports the same slow-serving share.
        """
        if self._servings.version() < 0:
            self._servings.upsert(
                count_servings_by_store(warehouse).where("store_id IS NOT NULL")
            )
        return self._servings.read()

    def _partition(self, year: int) -> str:
        return f"{self._table}/report_year={year}"


def weekly_report_backfill(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_HISTORY_AS_OF
) -> DataFrame:
    """Return the weekly report history from a backfill that stops after one year and resumes."""
    warehouse = Warehouse.of(spark, source)
    output = create_scratch_folder(spark, "backfill")
    WeeklyHistory(spark, output, as_of).backfill(warehouse, max_years=1)
    resumed_history = WeeklyHistory(spark, output, as_of)
    resumed_history.backfill(warehouse)
    return resumed_history.read()
