"""Tests for batch job output, failure recovery and idempotency."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from storekpi import Warehouse
from storekpi.jobs import backfill
from storekpi.jobs.current_orders import CurrentOrders
from storekpi.jobs.exports import export_monthly_report
from storekpi.jobs.load import LoadedFacts
from storekpi.jobs.refresh import StoredMonthlyReport
from storekpi.jobs.store_days import StoreDays
from storekpi.sources import keyed_table
from storekpi.sources.schemas import FACT_TABLES, SCHEMAS
from tests.support.comparison import (
    assert_matches_definition,
    assert_same_rows,
    rows_of,
)
from tests.support.tables import make_item, make_order, read_rows, store, utc


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def stop(*_):
    raise InterruptedError


def test_refresh_applies_late_data_recovers_from_interruption_and_is_idempotent(
    spark, tables, tmp_path, monkeypatch
):
    cutoff = utc("2025-03-01")
    april = date(2025, 4, 1)
    orders = [
        make_order("on time", prep=100),
        make_order("late", prep=300, synced_at=cutoff),
        make_order("february", utc("2025-02-10"), 500),
    ]
    source = tables(stores=[store(1, "Alpha Ltd", "Alpha")], platform_orders=orders)
    warehouse = Warehouse.from_folder(spark, source)
    report = StoredMonthlyReport(spark, str(tmp_path))

    def read_rows_by_month() -> dict:
        report_df = report.read().select(
            "month_year", "avg_serving_time", "refresh_action"
        )
        return {month.split()[0]: tuple(rest) for month, *rest in rows_of(report_df)}

    report.refresh(warehouse.synced(before=cutoff), 2025, cutoff.date())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "touch", stop)
        report.refresh(warehouse, 2025, april, synced_since=cutoff)
    assert read_rows_by_month() == {
        "January": (100, "inserted"),
        "February": (500, "inserted"),
    }

    report.refresh(warehouse, 2025, april, synced_since=cutoff)
    refreshed = read_rows_by_month()
    assert refreshed == {
        "January": (200, "updated"),
        "February": (500, "unchanged"),
        "March": (0, "inserted"),
    }

    report.refresh(warehouse, 2025, april, synced_since=cutoff)
    assert read_rows_by_month() == {
        month: (mean, "unchanged") for month, (mean, _) in refreshed.items()
    }


def test_refresh_recomputes_months_without_new_data_only_after_dimension_change(
    spark, tables, tmp_path
):
    cutoff = utc("2025-02-01")
    report = StoredMonthlyReport(spark, str(tmp_path))

    def refresh_and_read(alias: str, prep: int) -> list[tuple]:
        source = tables(
            stores=[store(1, "Ltd", alias)],
            platform_orders=[make_order("A", prep=prep)],
        )
        report.refresh(source, 2025, cutoff.date(), synced_since=cutoff)
        return rows_of(
            report.read().select("store", "avg_serving_time", "refresh_action")
        )

    assert refresh_and_read("Alpha", 100) == [("Alpha", 100, "inserted")]
    # Change the order without advancing synced_at to detect whether its month is recomputed.
    assert refresh_and_read("Alpha", 200) == [("Alpha", 100, "unchanged")]
    assert refresh_and_read("Renamed", 200) == [("Renamed", 200, "updated")]


def test_refresh_deletes_rows_when_store_goes_offline(spark, tables, tmp_path):
    report = StoredMonthlyReport(spark, str(tmp_path))

    def refresh_and_read(second_is_online: bool) -> list[tuple]:
        source = tables(
            stores=[store(1, "A", "A"), store(2, "B", "B", second_is_online)]
        )
        report.refresh(source, 2025, date(2025, 2, 1), synced_since=utc("2025-02-01"))
        return sorted(rows_of(report.read().select("store_id", "refresh_action")))

    assert refresh_and_read(True) == [(1, "inserted"), (2, "inserted")]
    assert refresh_and_read(False) == [(1, "unchanged")]
    assert rows_of(report.changes()) == [
        (2, "January 2025", "B", 0, 0, 0, 0, "deleted")
    ]
    assert refresh_and_read(True) == [(1, "unchanged"), (2, "inserted")]


OVERWRITE_JOBS = {
    "export": lambda spark, source, output: export_monthly_report(
        spark, source, output, 2025
    ),
    "load": lambda spark, source, output: LoadedFacts(spark, output).load(source),
    "days": lambda spark, source, output: StoreDays(spark, output).build(source),
    "month": lambda spark, source, output: StoreDays(spark, output).rebuild_month(
        source, date(2025, 1, 1)
    ),
}


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("job", OVERWRITE_JOBS)
def test_failed_write_preserves_previous_output(
    spark, tables, tmp_path, monkeypatch, job, adaptive
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    source = tables(platform_orders=[make_order("A")])
    OVERWRITE_JOBS[job](session, source, str(tmp_path))
    snapshot = {file: file.read_bytes() for file in tmp_path.rglob("part-*")}

    def inject_write_failure(write):
        def wrapper(writer, path, **options):
            if str(tmp_path) not in path:
                return write(writer, path, **options)
            failing_df = session.range(8).selectExpr(
                "if(id < 7, id, raise_error('disk full')) AS id"
            )
            write(failing_df.write.mode("overwrite"), path)

        return wrapper

    for method in ("csv", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            inject_write_failure(getattr(DataFrameWriter, method)),
        )
    with pytest.raises(Exception, match="disk full"):
        OVERWRITE_JOBS[job](session, source, str(tmp_path))
    assert snapshot and all(
        file.read_bytes() == content for file, content in snapshot.items()
    )


def test_load_writes_one_file_per_small_partition_regardless_of_task_count(
    spark_without_broadcast, messy, tmp_path
):
    LoadedFacts(spark_without_broadcast, str(tmp_path)).load(messy)
    files = list_parquet_files(tmp_path)
    assert len(files) == len({file.parent for file in files}) > 20


def test_load_preserves_values_and_is_idempotent(spark, messy, tmp_path):
    facts = LoadedFacts(spark, str(tmp_path))
    facts.load(messy)
    facts.load(messy)
    for table in FACT_TABLES:
        columns = SCHEMAS[table].names
        output_dfs = (facts.loaded(table), facts.quarantined(table))
        written_rows = [row for df in output_dfs for row in rows_of(df.select(columns))]
        assert_same_rows(
            written_rows, [tuple(row.values()) for row in read_rows(messy, table)]
        )
    assert facts.loaded("salesorders").where("ready_at < accepted_at").isEmpty()
    outcomes = {
        row[0] for row in rows_of(facts.quarantined("mar_items").select("outcome"))
    }
    assert outcomes == {"no_time", "no_store", "bad_value"}
    assert (tmp_path / "facts/reviews/area=loaded/month_start=2025-03-01").is_dir()


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_order_upsert_is_idempotent_and_handles_out_of_order_batches(
    request, session, messy, tmp_path, monkeypatch
):
    spark = request.getfixturevalue(session)
    batches = Warehouse.from_folder(spark, messy).deliveries([utc("2025-05-01")])
    early_df, late_df = [batch.table("platform_orders") for batch in batches]
    orders = CurrentOrders(spark, str(tmp_path))
    orders.merge(late_df, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "touch", stop)
        orders.merge(early_df, 0)
    orders.merge(early_df, 0)
    existing_files = list_parquet_files(tmp_path / "current_orders")
    orders.merge(late_df, 1)
    assert spark.read.parquet(
        *map(str, list_parquet_files(tmp_path / "current_orders") - existing_files)
    ).isEmpty()
    assert_matches_definition(orders.read(), "current_orders_upsert", messy)
    null_key_rows = [
        row for row in read_rows(messy, "platform_orders") if row["external_id"] is None
    ]
    assert orders.quarantined().count() == len(null_key_rows) > 0


def test_rebuild_month_overwrites_only_target_partition(spark, tables, tmp_path):
    first_of_february = utc("2025-01-31 17:00")
    orders = [
        make_order("A"),
        make_order("B", first_of_february),
        make_order("C", utc("2025-03-05")),
    ]
    table = StoreDays(spark, str(tmp_path))
    table.build(tables(platform_orders=orders))
    january_files = list_parquet_files(
        tmp_path / "store_day_facts/month_start=2025-01-01"
    )

    corrected_source = tables(
        platform_orders=[
            make_order("A", prep=1),
            make_order("B", first_of_february, 2),
        ],
        mar_items=[make_item("2025-01-31", 10), make_item("2025-02-28", 20)],
    )
    table.rebuild_month(corrected_source, date(2025, 2, 14))
    table.rebuild_month(corrected_source, date(2025, 3, 1))
    daily_df = table.read().select("local_day", "prep_seconds", "availability_sum")
    assert sorted(rows_of(daily_df)) == [
        (date(2025, 1, 2), 300, 0),
        (date(2025, 2, 1), 2, 0),
        (date(2025, 2, 28), 0, 20),
    ]
    assert (
        list_parquet_files(tmp_path / "store_day_facts/month_start=2025-01-01")
        == january_files
    )
