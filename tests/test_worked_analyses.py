"""Edge-case tests for each analysis, using small synthetic inputs and hand-computed results."""

import math
from datetime import date, timedelta

from tests.support.tables import (
    DEFAULT_EVENT_TIME,
    make_cancellation,
    make_item,
    make_brand_row,
    make_merchant,
    make_order,
    make_review,
    make_sale,
    store,
    utc,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
APRIL = date(2025, 4, 1)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)


def test_all_party_cancellations(expect):
    causes = [
        ("buyer", "customer_wants_to_cancel_order"),
        ("system", None),
        (None, None),
    ]
    causes += [
        ("buyer", "payment_failed"),
        ("merchant", None),
        ("merchant", "merchant_busy"),
    ]
    rows = [
        make_cancellation("A", cancel_proposer=proposer, cancel_reason=reason)
        for proposer, reason in causes
    ]
    expect(
        "all_party_cancellations",
        [(1, JANUARY, 3, 4, 1)],
        platform_orders=[
            *rows,
            rows[0] | {"merchant_id": 11},
            rows[5] | {"merchant_id": 99},
        ],
    )


def test_cancellation_reason_mix(expect):
    reasons = ["merchant_busy", "merchant_busy", None, ""]
    expect(
        "cancellation_reason_mix",
        [
            (JANUARY, 1, "merchant", "merchant_busy", 2, 0.5, True),
            (JANUARY, 1, "merchant", None, 1, 0.25, False),
            (JANUARY, 1, "merchant", "", 1, 0.25, False),
        ],
        platform_orders=[
            make_order("A"),
            *[make_cancellation("B", cancel_reason=reason) for reason in reasons],
        ],
    )


def test_brand_channel_kpi_cube(expect):
    known_brand_kpis = (2, 1, 100, 1, 1)
    null_brand_kpis = (1, 1, None, 0, 1)
    total_kpis = (3, 2, 100, 1, 2)
    expected = []
    for month_bit, month in ((0, JANUARY), (4, None)):
        for channel_bit, channel in ((0, 1), (1, None)):
            for brand_bit, brand, kpis in (
                (0, 1, known_brand_kpis),
                (0, None, null_brand_kpis),
                (2, None, total_kpis),
            ):
                expected.append(
                    (month_bit + brand_bit + channel_bit, month, brand, channel, *kpis)
                )
    expect(
        "brand_channel_kpi_cube",
        expected,
        merchants=[make_merchant(10), make_merchant(20, 2, None)],
        platform_orders=[
            make_order("A", prep=100),
            make_cancellation("B"),
            make_order("C", None),
        ]
        + [make_order("D", prep=None, merchant_id=20)],
    )


def test_kpi_correlations(expect):
    metrics_by_date = {
        "2025-01-10": (100, 90),
        "2025-02-10": (200, 90),
        "2025-03-10": (600, 60),
    }
    expect(
        "kpi_correlations",
        [
            (
                "avg_serving_time",
                "cmr_percentage",
                3,
                9 / math.sqrt(84),
                math.sqrt(3) / 2,
            ),
            ("avg_serving_time", "cancel_rate", 3, None, None),
            ("avg_serving_time", "complain_rate", 3, None, None),
        ],
        where="kpi_a = 'avg_serving_time'",
        stores=[store(1, "One", "Shared"), store(2, "Two", "Shared")],
        platform_orders=[
            make_order(day, utc(day), prep)
            for day, (prep, _) in metrics_by_date.items()
        ],
        mar_items=[
            make_item(day, availability)
            for day, (_, availability) in metrics_by_date.items()
        ],
    )


def test_complaint_service_context(expect):
    durations_by_time = {
        DEFAULT_EVENT_TIME - DAY - SECOND: 900,
        DEFAULT_EVENT_TIME - DAY: 841,
        DEFAULT_EVENT_TIME: 840,
        DEFAULT_EVENT_TIME + SECOND: 900,
    }
    later_review_time = DEFAULT_EVENT_TIME + 9 * DAY
    expect(
        "complaint_service_context",
        [
            (1, 1, DEFAULT_EVENT_TIME, 2, 1, DEFAULT_EVENT_TIME - DAY),
            (2, 1, later_review_time, 0, 0, DEFAULT_EVENT_TIME + SECOND),
            (3, 2, DEFAULT_EVENT_TIME, 0, 0, None),
        ],
        salesorders=[
            make_sale("A", event_time, seconds)
            for event_time, seconds in durations_by_time.items()
        ],
        reviews=[
            make_review(1),
            make_review(1, later_review_time),
            make_review(2, later_review_time),
            make_review(3, store_id=2),
        ],
    )


def test_unavailability_by_reason(expect):
    readings = [(0, 1), (50, 1), (100, 1), (-1, 1), (75, 2), (90, None), (85, 99)]
    expect(
        "unavailability_by_reason",
        [
            (1, JANUARY, "counted", "Operational Issue", 2, 1.5, 0.75),
            (1, JANUARY, "other", "Out of stock", 1, 0.25, 0.125),
            (1, JANUARY, "none", None, 1, 0.1, 0.05),
            (1, JANUARY, "unknown", None, 1, 0.15, 0.075),
        ],
        mar_items=[
            make_item("2025-01-31", value, mar_reason_id=reason)
            for value, reason in readings
        ],
    )


def test_item_outage_spells_span_months_and_apply_corrections(expect):
    corrected_at = utc("2025-06-01")
    year_end_rows = [
        make_item("2024-12-31", 0),
        make_item("2025-01-01", 0),
        make_item("2025-01-02", math.nan),
    ]
    month_end_rows = [
        make_item("2025-01-31", 0),
        make_item("2025-01-31", 90),
        make_item("2025-02-01", 5e-324),
    ]
    gap_rows = [
        make_item("2025-02-09", 0),
        make_item("2025-02-10", None),
        make_item("2025-02-11", 100),
    ]
    corrected_rows = [
        make_item("2025-03-01", 100),
        make_item("2025-03-01", 0, synced_at=corrected_at),
    ]
    corrected_rows += [
        make_item("2025-03-02", 0),
        make_item("2025-03-02", 70, synced_at=corrected_at),
    ]
    negative_rows = [
        make_item("2025-04-01", 0),
        make_item("2025-04-02", 0),
        make_item("2025-04-02", -1),
    ]
    null_key_rows = [
        make_item("2025-05-01", 0) | {key: None}
        for key in ("merchant_id", "item_name", "date")
    ]
    expect(
        "item_outage_spells",
        [
            (10, "Tea", JANUARY - DAY, JANUARY, 2, True),
            (10, "Tea", FEBRUARY - DAY, FEBRUARY - DAY, 1, True),
            (10, "Tea", date(2025, 2, 9), date(2025, 2, 9), 1, False),
            (10, "Tea", date(2025, 3, 1), date(2025, 3, 1), 1, True),
            (10, "Tea", APRIL, APRIL, 1, False),
        ],
        mar_items=[
            *year_end_rows,
            *month_end_rows,
            *gap_rows,
            *corrected_rows,
            *negative_rows,
            *null_key_rows,
        ]
        * 2,
    )


def test_item_outage_spells_treat_negative_zero_as_zero(expect):
    expect(
        "item_outage_spells",
        [(10, "Tea", JANUARY, JANUARY, 1, True)],
        mar_items=[make_item("2025-01-01", -0.0), make_item("2025-01-02", 100)],
    )


def test_brand_wide_outages(expect):
    availability_by_day = {
        2: [0, 0, 50, 100, 100, 100],
        3: [100, 0, 0, 0],
        4: [0] * 3 + [100] * 4,
        5: [0] * 3,
    }
    readings = [
        make_item(
            f"2025-01-0{day}", value, merchant_id=n, mar_reason_id=1 if day == 2 else 2
        )
        for day, values in (availability_by_day | {6: [0] * 3}).items()
        for n, value in enumerate(values)
    ]
    expect(
        "brand_wide_outages",
        [
            (1, "Tea", date(2025, 1, 2), date(2025, 1, 3), 4, 5.5, 2.5),
            (1, "Tea", date(2025, 1, 5), date(2025, 1, 5), 3, 3, 0),
        ],
        stores=[store(n, "Name", None) for n in range(7)],
        merchants=[make_merchant(n, n) for n in range(7)],
        mar_items=[*readings, make_item("2025-01-06", 100, merchant_id=0)],
    )


def test_store_cohort_ramp_up(expect):
    local_march_start = utc("2025-02-28 17:00")
    expect(
        "store_cohort_ramp_up",
        [(JANUARY, 0, 2, 2, 1.5, 200), (JANUARY, 2, 2, 1, 1, None)],
        platform_orders=[make_order("A", prep=100)] * 2
        + [
            make_order("B", prep=400, merchant_id=20),
            make_order("C", local_march_start, None),
        ],
    )


def test_prep_time_change_points_break_ties_by_earliest_split(expect):
    daily_orders = [
        make_order("A", DEFAULT_EVENT_TIME + n * DAY, prep)
        for n, prep in enumerate([100, 400, 100])
    ]
    low_volume_orders = [
        make_order("B", DEFAULT_EVENT_TIME + n * DAY, 100 + n, merchant_id=20)
        for n in (0, 1)
    ]
    expect(
        "prep_time_change_points",
        [(1, date(2025, 1, 3), 20, 40, 100, 250, 20 * 40 * 150**2 / 60)],
        platform_orders=daily_orders * 20
        + low_volume_orders * 19
        + [make_order("C", prep=20), make_order("D", prep=3601)],
    )


def test_serving_time_by_hour(expect):
    monday_midnight = utc("2025-01-05 17:00")
    expect(
        "serving_time_by_hour",
        [(1, 1, 0, 1, 2, 1, 0.25, 630), (1, 7, 23, 1, 0, 0, 0, 21)],
        salesorders=[
            make_sale("A", monday_midnight, s) for s in (None, 20, 419, 420, 840, 841)
        ]
        + [make_sale("B", monday_midnight - SECOND, 21)],
    )


def test_serving_time_percentiles(expect):
    durations = [20, 100, 100, 100, 100, 200, 300, 300, 300, 300, 90_000]
    expect(
        "serving_time_percentiles",
        [(1, JANUARY, 10, 200, 300, 90_000, 200)],
        salesorders=[make_sale("A", seconds=seconds) for seconds in durations],
    )


def test_kitchen_load_at_accept(expect):
    concurrent_sales = [
        make_sale("A", seconds=100),
        make_sale("A", seconds=100),
        make_sale(None, seconds=900),
    ]
    subsequent_sales = [
        make_sale("B", DEFAULT_EVENT_TIME + 100 * SECOND, 50),
        make_sale("C", DEFAULT_EVENT_TIME + 900 * SECOND, 30),
    ]
    expect(
        "kitchen_load_at_accept",
        [(1, 1, 3, 350, 1 / 3), (1, 0, 1, 30, 0), (2, 0, 1, 300, 0)],
        salesorders=[*concurrent_sales, *subsequent_sales, make_sale("D", store_id=2)],
    )


def test_kitchen_load_with_long_running_duplicate_and_invalid_sales(expect):
    long_running_sale = make_sale(None, seconds=400 * 86_400)
    overlapping_sales = [
        make_sale(code, DEFAULT_EVENT_TIME + 200 * DAY) for code in ("A", "B", None)
    ]
    subsequent_sale = make_sale("C", DEFAULT_EVENT_TIME + 400 * DAY)
    invalid_sales = [
        make_sale("D", store_id=None),
        make_sale("E", store_id=99),
        make_sale("F", accepted_at=None),
    ]
    invalid_sales += [make_sale("G", seconds=seconds) for seconds in (None, -50, 20)]
    expect(
        "kitchen_load_at_accept",
        [(1, 0, 2, 200 * 86_400 + 150, 0.5), (1, 3, 3, 300, 0)],
        salesorders=[
            long_running_sale,
            *overlapping_sales,
            subsequent_sale,
            *invalid_sales,
        ]
        * 2
        + [subsequent_sale] * 50,
    )


def test_store_league_table(expect):
    def make_store_orders(day: str, *prep_times: int) -> list[dict]:
        return [
            make_order("A", utc(day), prep, merchant_id=10 * n)
            for n, prep in enumerate(prep_times, 1)
        ] * 10

    orders = make_store_orders("2025-01-09", 100, 100, 200) + make_store_orders(
        "2025-02-09", 300, 100
    )
    expect(
        "store_league_table",
        [
            (1, JANUARY, 100, 0, 0, 3, 1, None),
            (2, JANUARY, 100, 0, 0.1, 5, 2, None),
            (3, JANUARY, 200, 0, 0, 5, 2, None),
            (1, FEBRUARY, 300, 0.1, 0, 5, 2, -1),
            (2, FEBRUARY, 100, 0, 0, 3, 1, 1),
            (1, APRIL, 100, 0, 0, 3, 1, None),
        ],
        platform_orders=[*orders, make_cancellation("B", utc("2025-02-09"))]
        + make_store_orders("2025-04-09", 100, 50)[:-1],
        reviews=[make_review(1, store_id=2)] * 2,
    )


def test_store_rate_outliers(expect):
    expect(
        "store_rate_outliers",
        [
            (
                1,
                "January 2025",
                "cancel_rate",
                10,
                8,
                4,
                math.sqrt(16 * math.log(2) - 8),
            ),
            (2, "January 2025", "cancel_rate", 10, 0, 4, -math.sqrt(8)),
        ],
        options={"min_z_score": 1.5},
        platform_orders=[make_cancellation("X")] * 8,
        salesorder_brands=[
            make_brand_row(str(n), store_id=1 + n % 2) for n in range(20)
        ],
    )


def test_daily_order_anomalies(expect):
    weekly_counts = {1: [4] * 8 + [0, 7, 8], 2: [4, 6] * 4 + [9], 3: [1] * 7 + [50]}
    expect(
        "daily_order_anomalies",
        [
            (1, date(2025, 2, 27), 0, 4, 0, "low"),
            (1, date(2025, 3, 13), 8, 4, 0, "high"),
        ],
        salesorders=[
            make_sale("A", DEFAULT_EVENT_TIME + 7 * week * DAY, store_id=store_id)
            for store_id, counts in weekly_counts.items()
            for week, count in enumerate(counts)
            for _ in range(count)
        ],
    )


def test_store_identity_groups(expect):
    linked_stores = [
        store(7, "Old", " Mid"),
        store(3, "MID ", "New"),
        store(9, "new", None),
    ]
    expect(
        "store_identity_groups",
        [(3, 3, 3, 2), (7, 3, 3, 2), (9, 3, 3, 2), (4, 4, 1, 0), (5, 5, 1, 0)],
        stores=[*linked_stores, store(4, "É", ""), store(5, "é", " ")],
        salesorder_brands=[
            make_brand_row("A", store_id=7),
            make_brand_row("A", store_id=9),
            make_brand_row("a", store_id=9),
        ],
    )
