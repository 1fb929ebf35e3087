"""Edge-case tests for each audit, using small synthetic inputs and hand-computed results."""

from datetime import date, timedelta

from tests.support.tables import (
    BUNDLE_ITEM_NAME,
    DEFAULT_EVENT_TIME,
    make_cancellation,
    make_item,
    make_brand_row,
    make_order,
    make_review,
    make_sale,
    store,
    utc,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
DAY = timedelta(days=1)


def test_source_column_profile(expect):
    texts = [None, "", " é🌶", "a", "A", "a"]
    expect(
        "source_column_profile",
        [
            ("reviews", "review_text", 6, 1, 4, 1, 3),
            ("reviews", "id", 6, 0, 1, None, None),
            ("mar_items", "item_name", 0, 0, 0, 0, None),
        ],
        where="column_name IN ('review_text', 'id', 'item_name')",
        reviews=[make_review(1, review_text=text) for text in texts],
    )


def test_dangling_reference_audit(expect):
    expect(
        "dangling_reference_audit",
        [
            ("salesorder_brands", "brand_id", 5, 1, 3, 2),
            ("merchants", "brand_id", 4, 0, 0, 0),
        ],
        where="column_name = 'brand_id'",
        salesorder_brands=[
            make_brand_row("A", brand_id=brand) for brand in (2, None, 98, 99, 99)
        ],
    )


def test_repeated_key_audit(expect):
    duplicate_rows = [
        make_order("A", prep=None),
        make_order("A", prep=None, synced_at=DEFAULT_EVENT_TIME + DAY),
    ]
    conflicting_rows = [make_order("B"), make_order("B"), make_order("B", prep=1)]
    expect(
        "repeated_key_audit",
        [("platform_orders", 3, 2, 1, 2, 3), ("reviews", 0, 0, 0, 0, 0)],
        where="source_table IN ('platform_orders', 'reviews')",
        platform_orders=[
            *duplicate_rows,
            *conflicting_rows,
            make_order("b"),
            make_order(None),
            make_order(None),
        ],
    )


def test_late_row_profile(expect):
    delays = [0] * 95 + [-1, 1, 2, 7, 8]
    local_midnight = utc("2025-01-31 17:00")
    expect(
        "late_row_profile",
        [
            ("reviews", JANUARY, 100, 3, 1, 7, date(2025, 1, 10)),
            ("reviews", FEBRUARY, 1, 0, 0, 0, FEBRUARY),
        ],
        reviews=[
            make_review(1, synced_at=DEFAULT_EVENT_TIME + days * DAY) for days in delays
        ]
        + [make_review(2, local_midnight), make_review(3, None)],
    )


def test_prep_versus_serving_gap(expect):
    expect(
        "prep_versus_serving_gap",
        [
            (1, "7-14 menit", "< 7 menit", 4, 270.5, 270.5),
            (1, "7-14 menit", "> 14 menit", 2, -211, -211),
        ],
        salesorders=[make_sale("A", seconds=seconds) for seconds in (20, 420, 840)]
        + [make_sale(None)],
        platform_orders=[make_order("A", prep=prep) for prep in (20, 300, 419, 841)]
        + [make_order(None)],
    )


def test_store_alias_audit(expect):
    stores = [
        store(1, "A Ltd", "A"),
        store(2, "A", None),
        store(3, "B1", "B"),
        store(5, "C", ""),
    ]
    expect(
        "store_alias_audit",
        [
            (1, "name_clash", 2, 1, 2),
            (2, "no_alias", 0, 2, 0),
            (3, "shared_alias", 2, 0, 1),
            (5, "ok", 1, 0, 0),
        ],
        stores=[*stores, store(4, "B2", "B", online=False)],
        salesorder_brands=[
            make_brand_row(code, store_id=store_id)
            for code, store_id in [("X", 1), ("X", 2), ("Y", 2), ("Z", 4)]
        ],
    )


def test_availability_reporting_gaps(expect):
    orders = [
        make_order("A"),
        *[make_order("B", DEFAULT_EVENT_TIME + DAY)] * 2,
        make_order("C", utc("2025-01-03 17:00")),
    ]
    expect(
        "availability_reporting_gaps",
        [(10, JANUARY, 3, 2, 3)],
        platform_orders=[*orders, make_cancellation("D", merchant_id=20)],
        mar_items=[make_item("2025-01-02", 0), make_item("2025-01-03", None)],
    )


def test_unavailability_rule_bridge(expect):
    expect(
        "unavailability_rule_bridge",
        [(1, JANUARY, 0.65, 0.6, 0.7, 0.5), (2, JANUARY, 1.0, None, None, None)],
        mar_items=[
            make_item("2025-01-02", 20, mar_reason_id=2),
            make_item("2025-01-02", 60, merchant_id=11),
            make_item("2025-01-02", 60, item_name=BUNDLE_ITEM_NAME, mar_reason_id=1),
            make_item("2025-01-03", 0, item_name=BUNDLE_ITEM_NAME),
            make_item("2025-01-02", None, merchant_id=20, mar_reason_id=99),
        ],
    )


def test_copied_row_impact(expect):
    orders = [
        make_order("A", prep=100),
        make_order("A", prep=100),
        make_order("B", prep=400),
    ]
    expect(
        "copied_row_impact",
        [
            (1, "January 2025", "avg_serving_time", 200, 250),
            (1, "January 2025", "cancel_rate", 2, 1),
        ],
        platform_orders=[*orders, make_cancellation("C"), make_cancellation("C")],
        salesorder_brands=[make_brand_row("A"), make_brand_row("A")],
        reviews=[make_review(1), make_review(1)],
    )
