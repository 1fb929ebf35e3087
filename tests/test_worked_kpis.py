"""Test individual KPIs and report views against hand-calculated results on small synthetic datasets."""

from datetime import date, timedelta

import pytest

from storekpi.catalog import QUERIES
from storekpi.functions.clock import today
from tests.support.comparison import rows_of
from tests.support.tables import (
    BUNDLE_ITEM_NAME,
    make_cancellation,
    make_item,
    make_brand_row,
    make_order,
    make_review,
    make_sale,
    store,
    utc,
)

# The last second of January and the first second of February in local time.
JANUARY_END = utc("2025-01-31 16:59:59")
FEBRUARY_START = utc("2025-01-31 17:00")
SECOND_WEEK_START = utc("2025-01-05 17:00")

TWO_WEEK_TABLES = {
    "stores": [store(1, "One", "Shared"), store(2, "Two", "Shared")],
    "mar_items": [
        make_item("2025-01-05", 50),
        make_item("2025-01-06", 10, item_name=BUNDLE_ITEM_NAME),
    ],
    "platform_orders": [
        make_order("A", prep=100),
        make_cancellation("X"),
        make_order("B", SECOND_WEEK_START, 900),
    ],
    "salesorders": [make_sale("A"), make_sale("B", SECOND_WEEK_START, None)],
    "salesorder_brands": [
        make_brand_row("A"),
        make_brand_row("B", SECOND_WEEK_START),
        make_brand_row("B", SECOND_WEEK_START, brand_id=26),
    ],
    "reviews": [make_review(1, SECOND_WEEK_START)],
}


@pytest.mark.parametrize(
    "name, second_week",
    [
        ("weekly_report_by_store_id", (0.25, 500, 0.5, 0.5, 0.5)),
        ("single_week_kpis", (0, 900, 1, 0, 1)),
    ],
)
def test_month_to_date_and_single_week_kpis_by_store_id(expect, name, second_week):
    expected = [(1, "W1 Jan 2025", 0.5, 100, 0, 1, 0), (1, "W2 Jan 2025", *second_week)]
    expected += [(2, f"W{week} Jan 2025", *[None] * 5) for week in (1, 2)]
    expect(name, expected, where="week_year RLIKE 'W[12] Jan'", **TWO_WEEK_TABLES)


def test_monthly_prep_time(expect):
    january_orders = [
        make_order("A", JANUARY_END, prep_time) for prep_time in (100, 100, 102, None)
    ]
    expect(
        "monthly_prep_time",
        [("January 2025", "Alpha", 100.67), ("February 2025", None, -5)],
        platform_orders=[
            *january_orders,
            make_order("B", FEBRUARY_START, -5, merchant_id=20),
        ]
        + [make_order("own app", merchant_id=11)],
    )


def test_monthly_transaction_counts(expect):
    excluded_rows = [
        make_brand_row(None),
        make_brand_row("deleted brand", brand_id=2),
        make_brand_row("counter", channel_id=5),
    ]
    expect(
        "monthly_transaction_counts",
        [("January 2025", "Alpha", 1, 2), ("February 2025", "Alpha", 1, 1)],
        salesorder_brands=[
            make_brand_row("A"),
            make_brand_row("A", JANUARY_END),
            make_brand_row("A", FEBRUARY_START),
            *excluded_rows,
        ]
        + [make_brand_row("own app", channel_id=4)],
    )


def test_monthly_complaint_rate(expect):
    expect(
        "monthly_complaint_rate",
        [
            ("January 2025", "Alpha", 0.33333, 1, 3),
            ("February 2025", "Alpha", None, 1, None),
        ],
        stores=[store(1, "Alpha Ltd", "Alpha"), store(2, "Alpha", None)],
        salesorder_brands=[
            make_brand_row("A"),
            make_brand_row("B", channel_id=4),
            make_brand_row("C", store_id=2),
        ],
        reviews=[
            make_review(1),
            make_review(1, JANUARY_END),
            make_review(1, FEBRUARY_START),
        ]
        + [make_review(2, is_valid_complaint=None)],
    )


def test_monthly_cancellation_rate(expect):
    included_cancellations = [
        make_cancellation("X"),
        make_cancellation("X"),
        make_cancellation("own app", merchant_id=11),
    ]
    expect(
        "monthly_cancellation_rate",
        [("January 2025", "Alpha", 1.5, 3, 2)],
        platform_orders=[
            *included_cancellations,
            make_cancellation("Y", cancel_proposer="Merchant"),
        ],
        salesorder_brands=[
            make_brand_row("A"),
            make_brand_row("B"),
            make_brand_row("own app", channel_id=4),
        ],
    )


def test_avg_prep_time_does_not_overflow_on_max_long_values(expect):
    expect(
        "avg_prep_time",
        [("W1 Jan 2025", "Alpha", 2.0**64 / 3)],
        options={"as_of": date(2025, 1, 3)},
        platform_orders=[make_order("A", prep=2**63 - 1)] * 2
        + [make_order("B", prep=2)],
    )


def test_weekly_row_volumes_are_zero_for_weeks_without_data(expect):
    expect(
        "weekly_row_volumes",
        [
            ("W1 Jan 2025", 0, 2, 0, 0, 0),
            ("W2 Jan 2025", 0, 0, 0, 0, 1),
            ("W3 Jan 2025", *[0] * 5),
        ],
        options={"as_of": date(2025, 1, 14)},
        platform_orders=[
            make_order("A"),
            make_order("B", SECOND_WEEK_START - timedelta(seconds=1)),
        ],
        reviews=[make_review(1, SECOND_WEEK_START)],
    )


def test_orders_per_past_day_excludes_today_and_future_dates(expect):
    days = [today() + timedelta(days=offset) for offset in (-1, 0, 1)]
    orders = [make_order("A", utc(f"{day} 05:00")) for day in days]
    expect("orders_per_past_day", [(days[0], 1)], platform_orders=orders)


@pytest.mark.parametrize("name", ["sorted_prep_times", "prep_time_sheet"])
def test_prep_times_are_sorted_by_store_then_date(spark, tables, name):
    december_ts = utc("2025-12-30")
    orders = [
        make_order("A", ts) for ts in (december_ts, utc("2025-04-30"), JANUARY_END)
    ]
    data_dir = tables(
        stores=[store(1, "B", None), store(2, "A", None), store(3, None, None)],
        platform_orders=orders
        + [
            make_order("B", december_ts, merchant_id=merchant_id)
            for merchant_id in (20, 30)
        ],
    )
    assert [row[:2] for row in rows_of(QUERIES[name](spark, data_dir))] == [
        ("W5 Dec 2025", None),
        ("W5 Dec 2025", "A"),
        ("W5 Jan 2025", "B"),
        ("W5 Apr 2025", "B"),
        ("W5 Dec 2025", "B"),
    ]


def test_weekly_sheet_outline_is_sorted_by_store_then_week(spark, tables):
    data_dir = tables(
        stores=[store(1, "b", None), store(2, None, None), store(3, "Z", "B")]
    )
    outline_df = QUERIES["weekly_sheet_outline"](
        spark, data_dir, as_of=date(2025, 2, 2)
    )
    weeks = [f"W{week} Jan 2025" for week in range(1, 6)] + ["W1 Feb 2025"]
    expected = [(store_name, week) for store_name in (None, "B", "b") for week in weeks]
    assert [row[:2] for row in rows_of(outline_df)] == expected
