"""Incrementally refresh a stored monthly report with new and late-arriving rows."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from storekpi.operators.periods import Periods, explode_periods
from storekpi.operators.totals import union_by_name
from storekpi.plans.calendar import build_report_months
from storekpi.plans.populations import business_day
from storekpi.plans.reports import (
    MONTHLY_KPIS,
    MONTHLY_TABLES,
    build_monthly_report_rows,
    get_online_stores,
)
from storekpi.rules import DEFAULT_AS_OF, DEFAULT_YEAR
from storekpi.sources.folders import find, replacing, create_scratch_folder, touch
from storekpi.sources.keyed_table import DELETED_COLUMN, KeyedTable
from storekpi.sources.schemas import FACT_TABLES, FOREIGN_KEYS
from storekpi.sources.warehouse import Source, Warehouse

DEFAULT_FIRST_RUN = datetime(2025, 11, 10, tzinfo=UTC)

_DIMENSIONS = ["reference_dates", *FOREIGN_KEYS]
_KEYS = ["store_id", "month_year"]
_VALUE_COLUMNS = ["store", *MONTHLY_KPIS]
_SCHEMA = (
    "store_id bigint, month_year string, store string, "
    + "".join(f"{kpi} double, " for kpi in MONTHLY_KPIS)
    + "last_action string, changed_in int"
)


class StoredMonthlyReport:
    """The monthly report as a table keyed by store id and month.

    A refresh is a single upsert: if it fails midway, the previous version stays readable. The
    same upsert deletes the rows of stores that are no longer online. Each refresh records its
    inserts, updates and deletes in a change log.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._table = KeyedTable(
            spark, f"{output}/monthly_report_table", _SCHEMA, _KEYS
        )
        self._fingerprints = f"{output}/monthly_report_table/fingerprints"
        self._log = f"{output}/monthly_report_table/log"

    def refresh(
        self,
        source: Source,
        year: int,
        as_of: date,
        synced_since: datetime | None = None,
    ) -> None:
        """Recompute the report and upsert new or changed rows.

        Given `synced_since`, the previous refresh's high-water mark on the facts, only new months
        and months with rows synced since then are recomputed, unless a dimension or rule changed.
        """
        warehouse = Warehouse.of(self._spark, source).require(MONTHLY_TABLES)
        months = build_report_months(warehouse, year, as_of)
        current_version = self._table.version()
        fingerprint = _fingerprint(warehouse)
        if synced_since and find(
            self._spark, self._fingerprints, f"{current_version}_{fingerprint}"
        ):
            months = self._stale_months(months, warehouse.synced(since=synced_since))

        next_version = current_version + 1
        report = self._table.read()
        stored = report.select(*_KEYS, struct(*_VALUE_COLUMNS).alias("stored"))
        upserts = (
            build_monthly_report_rows(warehouse, months)
            .join(stored, _KEYS, "left")
            .where(~struct(*_VALUE_COLUMNS).eqNullSafe(col("stored")))
            .withColumn(
                "last_action", expr("if(stored IS NULL, 'inserted', 'updated')")
            )
            .withColumn("changed_in", lit(next_version))
        )
        offline_rows = report.join(
            get_online_stores(warehouse), "store_id", "left_anti"
        )
        deletes = offline_rows.withColumns(
            {"last_action": lit("deleted"), "changed_in": lit(next_version)}
        )
        with replacing(self._spark, f"{self._log}/{next_version}") as staging_dir:
            union_by_name([upserts, deletes]).select(report.columns).write.parquet(
                staging_dir
            )
        change_log = self._logged(next_version).withColumn(
            DELETED_COLUMN, col("last_action") == "deleted"
        )
        self._table.upsert(change_log, next_version)
        touch(self._spark, f"{self._fingerprints}/{next_version}_{fingerprint}")

    def read(self) -> DataFrame:
        """Return the stored rows, each with its `refresh_action` from the latest refresh."""
        is_changed = col("changed_in") == self._table.version()
        action = when(is_changed, col("last_action")).otherwise("unchanged")
        return self._table.read().select(
            *_KEYS, *_VALUE_COLUMNS, action.alias("refresh_action")
        )

    def changes(self, version: int | None = None) -> DataFrame:
        """Return the changes in `version` (default: latest). Deleted rows keep their last values."""
        change_log = self._logged(self._table.version() if version is None else version)
        return change_log.select(
            *_KEYS, *_VALUE_COLUMNS, col("last_action").alias("refresh_action")
        )

    def _logged(self, version: int) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(f"{self._log}/{version}")

    def _stale_months(self, months: Periods, new_data: Warehouse) -> Periods:
        """Return the months that have newly synced rows (by business day) or are not yet stored."""
        days = union_by_name(
            new_data.table(table).select(business_day(new_data, table).alias("day"))
            for table in FACT_TABLES
            if table in MONTHLY_TABLES
        )
        affected_months = months.describe(explode_periods(months.place(days, "day")))
        up_to_date_labels = _month_labels(self._table.read()) - _month_labels(
            affected_months
        )
        stale_months = [
            month for month in months if month.label not in up_to_date_labels
        ]
        return Periods(self._spark, months.label_column, stale_months)


def monthly_report_refresh(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    as_of: date = DEFAULT_AS_OF,
    first_run: datetime = DEFAULT_FIRST_RUN,
) -> DataFrame:
    """Return the monthly report, flagging rows that changed since an initial run at `first_run`."""
    warehouse = Warehouse.of(spark, source)
    report = StoredMonthlyReport(spark, create_scratch_folder(spark, "refresh"))
    report.refresh(warehouse.synced(before=first_run), year, first_run.date())
    report.refresh(warehouse, year, as_of, synced_since=first_run)
    return report.read()


def _fingerprint(warehouse: Warehouse) -> int | None:
    """Hash the report's non-fact inputs: the dimension tables and the rules."""
    row_hash = xxhash64(to_json(struct("*")), lit(repr(warehouse.rules))).alias(
        "row_hash"
    )
    hashes = union_by_name(
        warehouse.table(name).select(row_hash) for name in _DIMENSIONS
    )
    return hashes.agg(bit_xor("row_hash")).first()[0]


def _month_labels(df: DataFrame) -> set[str]:
    return {row.month_year for row in df.select("month_year").distinct().collect()}
