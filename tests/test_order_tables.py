"""Test the order master, sales linkage and review history on hand-computed synthetic examples."""

from datetime import date, timedelta

import pytest

from storekpi import Warehouse
from storekpi.jobs.review_history import ReviewHistory
from storekpi.sources import keyed_table
from tests.support.comparison import rows_of
from tests.support.tables import (
    DEFAULT_EVENT_TIME,
    make_brand_row,
    make_order,
    make_review,
    make_sale,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)


def test_order_master_takes_each_field_from_highest_priority_record(expect):
    order_date = date(2025, 1, 2)
    later_time = DEFAULT_EVENT_TIME + HOUR
    expect(
        "order_master_table",
        [
            ("A", 3, 2, DEFAULT_EVENT_TIME, order_date, "completed", "2,10", 500),
            ("B", 1, 1, DEFAULT_EVENT_TIME, order_date, "completed", None, None),
            ("C", None, None, None, None, None, "1", None),
        ],
        platform_orders=[
            make_order("A"),
            make_order(
                "A", None, 500, merchant_id=99, status=None, synced_at=later_time
            ),
            make_order("B"),
        ],
        salesorders=[
            make_sale("A", seconds=None, store_id=3, channel_id=2),
            make_sale("B", later_time, 20, store_id=3),
            make_sale("voided", deleted_at=later_time),
        ],
        salesorder_brands=[
            *[make_brand_row("A", brand_id=n) for n in (10, 2, 2, None)],
            make_brand_row("C"),
            make_brand_row(None),
        ],
    )


def test_orphan_sales_are_linked_only_on_unique_mutual_best_match(expect):
    def time_at(hours: int, seconds: int = 0):
        return DEFAULT_EVENT_TIME + hours * HOUR + seconds * SECOND

    unmatched_orders = {
        "A": time_at(0),
        "B": time_at(1),
        "C": time_at(2),
        "D": time_at(3, -9),
        "E": time_at(3, 9),
        "F": time_at(5),
    }
    orphan_sales = [
        (" a ", time_at(5), "A", "code"),
        (None, time_at(0), None, "ambiguous"),
        (None, time_at(1, 300), "B", "time"),
        (None, time_at(1, -301), None, "none"),
        (None, time_at(2, -10), "C", "time"),
        ("?", time_at(2, 11), None, "ambiguous"),
        (None, time_at(3), None, "ambiguous"),
        (None, time_at(5, 1), None, "ambiguous"),
        ("g", time_at(7), None, "ambiguous"),
        ("g", time_at(8), None, "ambiguous"),
    ]
    expect(
        "orphan_sales_linkage",
        [(code, 1, 1, *rest) for code, *rest in orphan_sales],
        platform_orders=[
            make_order(*row)
            for row in [
                *unmatched_orders.items(),
                ("G", None),
                ("taken", time_at(1, 300)),
            ]
        ],
        salesorders=[
            make_sale(code, ordered_at) for code, ordered_at, *_ in orphan_sales
        ]
        * 2
        + [
            make_sale("taken"),
            make_sale("B", deleted_at=DEFAULT_EVENT_TIME),
            make_sale(None, channel_id=4),
        ],
    )


def test_late_batch_splits_version_and_merge_is_idempotent_after_failure(
    spark, tables, tmp_path, monkeypatch
):
    t1, t2, t3 = [DEFAULT_EVENT_TIME + n * HOUR for n in range(3)]
    history = ReviewHistory(spark, str(tmp_path))

    def merge_and_read(*updates) -> list[tuple]:
        rows = [
            make_review(1, is_valid_complaint=is_valid, synced_at=ts)
            for ts, is_valid in updates
        ]
        history.merge(
            Warehouse.from_folder(spark, tables(reviews=rows)).table("reviews")
        )
        columns = [
            "version_number",
            "is_valid_complaint",
            "valid_from",
            "valid_to",
            "withdrawn",
        ]
        return sorted(rows_of(history.read().select(columns)))

    assert merge_and_read((t1, True), (t3, True), (t3, False)) == [
        (1, True, t1, None, False)
    ]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(keyed_table, "touch", None)
        merge_and_read((t2, None))
    for _ in range(2):
        assert merge_and_read((t2, None)) == [
            (1, True, t1, t2, False),
            (2, None, t2, t3, True),
            (3, True, t3, None, False),
        ]
