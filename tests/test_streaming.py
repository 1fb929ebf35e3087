"""Streaming tables produce the same result regardless of arrival order, failures and restarts."""

from datetime import date, timedelta
from itertools import product
from math import inf, nextafter
from pathlib import Path
from random import Random
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from storekpi import Warehouse
from storekpi.catalog import LIVE_TABLES
from storekpi.streaming import slow_serving
from storekpi.streaming.cancellation_alerts import LiveCancellationAlerts
from storekpi.streaming.ledger import Ledger
from storekpi.streaming.menu_status import LiveMenuStatus
from storekpi.streaming.slow_serving import LiveSlowServing
from storekpi.streaming.unbooked_orders import LiveUnbookedOrders
from tests.support.comparison import assert_matches_definition, rows_of
from tests.support.tables import (
    DEFAULT_EVENT_TIME,
    make_cancellation,
    make_item,
    make_order,
    read_rows,
    make_sale,
    utc,
    write_rows,
)

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)

# A timestamp on the boundary between two daily ledger partitions.
LEDGER_BOUNDARY = utc("2025-01-12 00:00")


class StreamHarness:
    """Writes batches to an input directory and creates a new stream instance for each one."""

    def __init__(self, kind, warehouse: Warehouse, folder: Path):
        self._kind = kind
        self._warehouse = warehouse
        self._folder = folder

    def deliver(self, **rows_by_table: list[dict]):
        for table in self._kind.inputs:
            file = (
                self._folder / "inbox" / f"{table}.parquet" / f"{uuid4().hex}.parquet"
            )
            write_rows(file, table, rows_by_table.get(table, []))
        return self._kind(
            self._warehouse, str(self._folder / "inbox"), str(self._folder)
        )

    def result_after(self, **rows_by_table: list[dict]) -> list[tuple]:
        stream = self.deliver(**rows_by_table)
        stream.catch_up()
        return sorted(rows_of(stream.read()))


@pytest.fixture
def feed(spark, no_facts, tmp_path):
    return lambda kind: StreamHarness(
        kind, Warehouse.from_folder(spark, no_facts), tmp_path
    )


def run_failing_at_upsert(stream, after_writing: bool) -> None:
    """Run a stream with a failure injected just before or just after its upsert."""
    original_upsert = stream.table.upsert

    def failing_upsert(df, version):
        if after_writing:
            original_upsert(df, version)
        raise InterruptedError("stopped for the test")

    stream.table.upsert = failing_upsert
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        stream.catch_up()


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_result_is_unaffected_by_out_of_order_rows_and_failures(
    spark, messy, tmp_path, name
):
    stream_cls = LIVE_TABLES[name]
    rows_by_table = {table: read_rows(messy, table) for table in stream_cls.inputs}
    for table_rows in rows_by_table.values():
        Random(11).shuffle(table_rows)
    batch_1, batch_2, batch_3 = [
        {table: rows_by_table[table][n::3] for table in rows_by_table} for n in range(3)
    ]

    harness = StreamHarness(stream_cls, Warehouse.from_folder(spark, messy), tmp_path)
    harness.deliver(**batch_1).catch_up()
    run_failing_at_upsert(harness.deliver(**batch_2), after_writing=False)
    run_failing_at_upsert(harness.deliver(), after_writing=True)
    stream = harness.deliver(**batch_3)
    stream.catch_up()
    assert_matches_definition(stream.read(), f"stream_{name}", messy)


def test_stream_reads_single_file_tables_in_place(spark, messy, tmp_path):
    stream = LiveMenuStatus(Warehouse.from_folder(spark, messy), messy, str(tmp_path))
    stream.catch_up()
    assert_matches_definition(stream.read(), "stream_menu_status", messy)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_starts_on_empty_source_and_splits_backlog_into_batches(
    spark, no_facts, tmp_path
):
    input_dir = tmp_path / "mar_items.parquet"
    input_dir.mkdir()
    stream = LiveMenuStatus(
        Warehouse.from_folder(spark, no_facts), str(tmp_path), str(tmp_path)
    )
    query = stream.start(every="100 milliseconds", batch_bytes=1)
    try:
        for day, availability in (("2025-01-03", 0), ("2025-01-02", 80)):
            write_rows(tmp_path / "staged", "mar_items", [make_item(day, availability)])
            (tmp_path / "staged").rename(input_dir / f"{day}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert stream.table.version() == 1
    assert rows_of(stream.read()) == [
        (10, "Tea", date(2025, 1, 3), 0, None, date(2025, 1, 2))
    ]


def test_menu_status_ranks_adjacent_and_extreme_values_exactly(feed):
    days = [
        "0001-01-01",
        "1969-12-31",
        "1970-01-01",
        "2026-01-26",
        "2026-01-27",
        "9999-12-31",
    ]
    epoch_micros = [-(2**55), -1, 0, 1, 2**51 - 1, 2**51, 2**57]
    sync_times = [
        None,
        *(utc("1970-01-01") + timedelta(microseconds=n) for n in epoch_micros),
    ]
    adjacent_floats = [
        value
        for x in (1, 100 / 3, 100)
        for value in (nextafter(x, 0), x, nextafter(x, inf))
    ]
    values = [-inf, -5, 0, 5e-324, *adjacent_floats, 1e300, inf]
    reasons = [-(2**63), 0, 1, 2**63 - 1, None]
    # Each pair has adjacent values in one sort column. Later columns favour the lower-ranked row.
    sort_columns = [days, sync_times, values[::-1], reasons[::-1]]
    rng, pairs = Random(5), []
    for (n, column), _ in product(enumerate(sort_columns), range(8)):
        for lower, higher in zip(column, column[1:]):
            shared_prefix, tiebreakers = [
                rng.choice(choices) for choices in sort_columns[:n]
            ], sort_columns[n + 1 :]
            lower_ranked_row = (
                *shared_prefix,
                lower,
                *(choices[-1] for choices in tiebreakers),
            )
            pairs.append(
                (
                    lower_ranked_row,
                    (*shared_prefix, higher, *(choices[0] for choices in tiebreakers)),
                )
            )

    batches, expected = ([], []), []
    for merchant_id, (pair, batch_indices) in enumerate(
        product(pairs, [(0, 0), (0, 1), (1, 0)])
    ):
        for (day, synced_at, value, reason), batch_index in zip(pair, batch_indices):
            row = make_item(
                day,
                value,
                merchant_id=merchant_id,
                synced_at=synced_at,
                mar_reason_id=reason,
            )
            batches[batch_index].append(row)
        available_dates = [
            date.fromisoformat(day) for day, _, value, _ in pair if value > 0
        ]
        day, _, value, reason = pair[1]
        status = (
            date.fromisoformat(day),
            value,
            reason,
            max(available_dates, default=None),
        )
        expected.append((merchant_id, "Tea", *status))

    harness = feed(LiveMenuStatus)
    harness.result_after(mar_items=batches[0])
    assert harness.result_after(mar_items=batches[1]) == expected
    assert harness.result_after(mar_items=batches[0]) == expected


def test_order_becomes_overdue_by_event_time_and_late_booking_is_recorded(feed):
    harness = feed(LiveUnbookedOrders)
    deadline = DEFAULT_EVENT_TIME + 24 * HOUR
    late_booking_time = DEFAULT_EVENT_TIME + 30 * HOUR
    orders = [make_order("A"), make_order("B")]
    assert (
        harness.result_after(
            platform_orders=orders, salesorders=[make_sale(None, deadline)]
        )
        == []
    )
    overdue = harness.result_after(salesorders=[make_sale(None, deadline + MINUTE)])
    assert overdue == [("A", DEFAULT_EVENT_TIME, None), ("B", DEFAULT_EVENT_TIME, None)]
    assert harness.result_after() == overdue
    bookings = [make_sale("A", late_booking_time), make_sale("B", deadline)]
    assert harness.result_after(salesorders=bookings) == [
        ("A", DEFAULT_EVENT_TIME, late_booking_time)
    ]
    assert rows_of(harness.deliver().table.read().select("external_id")) == [("A",)]


def test_late_cancellation_triggers_alert_across_ledger_partitions(feed):
    harness = feed(LiveCancellationAlerts)
    window_start = LEDGER_BOUNDARY - 30 * MINUTE
    cancellations = [
        make_cancellation("A", window_start),
        make_cancellation("A", window_start),
        make_cancellation("B", window_start),
    ]
    assert (
        harness.result_after(
            platform_orders=[
                *cancellations,
                make_cancellation("X", window_start + HOUR),
            ]
        )
        == []
    )
    late_cancellation = make_cancellation("C", window_start + 59 * MINUTE)
    assert harness.result_after(platform_orders=[late_cancellation]) == [
        (1, window_start, 3, 3)
    ]
    assert harness.result_after(platform_orders=[make_order("D", window_start)]) == [
        (1, window_start, 4, 3)
    ]


def test_sale_is_counted_after_platform_order_matches_and_can_be_reclassified_as_slow(
    feed,
):
    harness = feed(LiveSlowServing)
    ordered_at = LEDGER_BOUNDARY - MINUTE
    out_of_window_order = make_order("A", ordered_at + 61 * MINUTE, 900)
    untimed_sale = make_sale("A", ordered_at, None)
    assert (
        harness.result_after(
            salesorders=[untimed_sale], platform_orders=[out_of_window_order]
        )
        == []
    )
    day = LEDGER_BOUNDARY.date()
    assert harness.result_after(
        platform_orders=[make_order("A", ordered_at + HOUR)]
    ) == [(1, day, 1, 0, 0)]
    assert harness.result_after(platform_orders=[make_order("A", ordered_at, 900)]) == [
        (1, day, 1, 1, 1)
    ]


def test_slow_share_is_unaffected_by_nulls_duplicates_and_empty_batches(feed):
    harness = feed(LiveSlowServing)
    assert harness.result_after() == []
    sales = [
        make_sale("A", seconds=900),
        make_sale(None),
        make_sale("B", store_id=None),
        make_sale("C"),
        make_sale("D"),
    ]
    orders = [
        make_order("A"),
        make_order(None),
        make_order("B"),
        make_order("C", None),
        make_order("D", prep=None),
    ]
    expected = [(1, DEFAULT_EVENT_TIME.date(), 2, 1, 0.5)]
    assert (
        harness.result_after(salesorders=sales * 2, platform_orders=orders * 2)
        == expected
    )
    assert harness.result_after(salesorders=[make_sale(None)]) == expected
    assert harness.result_after(salesorders=sales, platform_orders=orders) == expected


def test_slow_share_materializes_batch_once_and_looks_up_only_earlier_rows(
    feed, monkeypatch
):
    materialized_dfs = []
    original_materialize = slow_serving.materialize

    def materialize_spy(*args, **kwargs):
        materialized_dfs.append(original_materialize(*args, **kwargs))
        return materialized_dfs[-1]

    monkeypatch.setattr(slow_serving, "materialize", materialize_spy)
    harness = feed(LiveSlowServing)
    harness.result_after(salesorders=[make_sale("A"), make_sale("B")])
    harness.result_after(platform_orders=[make_order("B"), make_order("C")])
    external_ids = [
        sorted(row.external_id for row in df.collect()) for df in materialized_dfs
    ]
    assert external_ids == [["A", "B"], ["B", "C"], ["B"]]


def test_ledger_reads_batch_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(row):
        read_count.add(1)
        return row

    timestamps_rdd = spark.sparkContext.parallelize(
        [(DEFAULT_EVENT_TIME,), (LEDGER_BOUNDARY,)], 2
    ).map(count_read)
    ledger = Ledger(spark, str(tmp_path), "at timestamp")
    ledger_df = ledger.record(
        spark.createDataFrame(timestamps_rdd, "at timestamp"), col("at"), 0
    )
    assert sorted(rows_of(ledger_df.select("at"))) == [
        (DEFAULT_EVENT_TIME,),
        (LEDGER_BOUNDARY,),
    ]
    assert read_count.value == 2


@pytest.mark.parametrize("kind", [LiveCancellationAlerts, LiveSlowServing])
def test_incremental_batch_reads_only_affected_and_adjacent_day_partitions(
    feed, monkeypatch, kind
):
    harness = feed(kind)
    harness.result_after(
        platform_orders=[
            make_order(str(n), DEFAULT_EVENT_TIME + 24 * n * HOUR) for n in range(365)
        ]
    )
    ledger_dfs, original_record = [], Ledger.record

    def record_spy(*args):
        ledger_dfs.append(original_record(*args))
        return ledger_dfs[-1]

    monkeypatch.setattr(Ledger, "record", record_spy)
    harness.result_after(
        platform_orders=[
            make_order("late", DEFAULT_EVENT_TIME + 24 * n * HOUR) for n in (100, 364)
        ]
    )
    first_epoch_day = (DEFAULT_EVENT_TIME - utc("1970-01-01")).days
    scanned_days = {
        int(file.split("day=")[1].split("/")[0]) - first_epoch_day
        for file in ledger_dfs[0].inputFiles()
    }
    assert scanned_days == {99, 100, 101, 363, 364}
