"""Root cause analysis detects injected anomalies and reports their contributions accurately."""

from datetime import date, timedelta
from itertools import product
from random import Random

import pytest

from storekpi import Warehouse
from storekpi.analyses.kpi_cells import build_kpi_cells
from storekpi.analyses.root_causes import kpi_drop_root_causes
from storekpi.definitions import definition_sql
from tests.support.comparison import rows_of, fetch_sql_rows
from tests.support.tables import (
    make_cancellation,
    make_item,
    make_brand_row,
    make_merchant,
    make_order,
    make_review,
    make_sale,
    store,
    utc,
    write_tables,
)

FEBRUARY_START = date(2025, 2, 1)


def write_chain_with_february_anomalies(folder) -> str:
    """Write two similar months of synthetic store data, with one February anomaly per KPI."""
    rng = Random(4)
    listings = dict(enumerate(product(range(1, 7), (1, 26), (1, 2))))
    items = []
    orders = []
    sales = []
    brand_rows = []
    reviews = []
    for (merchant_id, dimension_ids), month, day in product(
        listings.items(), (1, 2), range(1, 29)
    ):
        store_id, brand_id, channel_id = dimension_ids
        is_february = month == 2
        date_str = str(date(2025, month, day))
        for name in ("Tea", "Rice", "Soup"):
            is_unavailable = rng.random() < (
                0.8 if is_february and (name, brand_id) == ("Soup", 26) else 0.02
            )
            reason = rng.choice([1, None]) if is_unavailable else None
            item_fields = {
                "merchant_id": merchant_id,
                "item_name": name,
                "mar_reason_id": reason,
            }
            items.append(
                make_item(date_str, 0 if is_unavailable else 100, **item_fields)
            )
        for hour in (9, 12, 19):
            code = f"{merchant_id}-{date_str}-{hour}"
            event_time = utc(date_str) + timedelta(hours=hour - 7)
            sale_fields = {"store_id": store_id, "channel_id": channel_id}
            delay = 600 if is_february and (store_id, brand_id) == (3, 1) else 0
            is_slow = rng.random() < (
                0.9 if is_february and (brand_id, hour) == (26, 9) else 0.05
            )
            orders.append(
                make_order(
                    code,
                    event_time,
                    rng.randrange(200, 400) + delay,
                    merchant_id=merchant_id,
                )
            )
            sales.append(
                make_sale(code, event_time, 900 if is_slow else 300, **sale_fields)
            )
            brand_rows.append(
                make_brand_row(code, event_time, brand_id=brand_id, **sale_fields)
            )
            if rng.random() < (
                0.5 if is_february and (channel_id, hour) == (2, 19) else 0.02
            ):
                reason = rng.choice(["merchant_busy", "merchant_already_closed"])
                orders.append(
                    make_cancellation(
                        "X", event_time, merchant_id=merchant_id, cancel_reason=reason
                    )
                )
            if rng.random() < (0.4 if is_february and store_id == 5 else 0.02):
                reviews.append(make_review(len(reviews), event_time, store_id=store_id))
    return write_tables(
        folder,
        stores=[store(n, f"Store {n}", f"S{n}") for n in range(1, 7)],
        merchants=[
            make_merchant(merchant_id, *dimension_ids)
            for merchant_id, dimension_ids in listings.items()
        ],
        mar_items=items,
        platform_orders=orders,
        salesorders=sales,
        salesorder_brands=brand_rows,
        reviews=reviews,
    )


def test_injected_anomaly_ranks_first_for_each_kpi(spark, tmp_path):
    causes = kpi_drop_root_causes(
        spark, write_chain_with_february_anomalies(tmp_path)
    ).collect()
    top_causes = [cause for cause in causes if cause.cause_rank == 1]
    assert {cause.kpi: cause.slice for cause in top_causes} == {
        "menu_unavailability": "brand_id=26, item_name=Soup",
        "prep_time": "store_id=3, brand_id=1",
        "cancellation_rate": "channel_id=2, local_hour=19",
        "complaint_rate": "store_id=5",
        "slow_share": "brand_id=26, local_hour=9",
    }
    for cause in top_causes:
        assert cause.month_start == FEBRUARY_START
        assert cause.explained_share == pytest.approx(1, abs=0.15)


def test_reported_contributions_match_row_level_calculation(spark, supplied):
    causes = kpi_drop_root_causes(spark, supplied).collect()
    assert all(
        cause.value > cause.previous_value and cause.cause_rank <= 3 for cause in causes
    )
    orders = fetch_sql_rows(
        supplied,
        f"""
        SELECT month_start, prep, store_id, brand_id, channel_id,
               hour(timezone('Asia/Jakarta', ordered_at))
        FROM ({definition_sql("delivery_orders")}) WHERE prep IS NOT NULL
        """,
    )

    def compute_excess_prep_time(cause, month: date) -> float:
        slice_key = (cause.store_id, cause.brand_id, cause.channel_id, cause.local_hour)
        month_rows = [row for row in orders if row[0] == month]
        slice_rows = [
            row
            for row in month_rows
            if all(k in (None, v) for k, v in zip(slice_key, row[2:]))
        ]
        return sum(row[1] - cause.previous_value for row in slice_rows) / len(
            month_rows
        )

    prep_causes = [cause for cause in causes if cause.kpi == "prep_time"]
    assert prep_causes
    for cause in prep_causes:
        previous_month = (cause.month_start - timedelta(days=1)).replace(day=1)
        change = compute_excess_prep_time(
            cause, cause.month_start
        ) - compute_excess_prep_time(cause, previous_month)
        assert cause.contribution == pytest.approx(change)


@pytest.mark.parametrize("data", ["messy", "no_facts"])
def test_slice_conditions_are_unique_per_kpi_and_month(spark, request, data):
    causes = kpi_drop_root_causes(spark, request.getfixturevalue(data)).collect()
    conditions = [
        (c.kpi, c.month_start, condition)
        for c in causes
        for condition in c.slice.split(", ")
    ]
    assert len(conditions) == len(set(conditions))
    assert bool(causes) == (data == "messy")


def test_increase_in_multi_brand_orders_does_not_skew_brand_attribution(spark, tables):
    """Store 2 cancels more in February, when brand 26's orders also begin to include brand 1."""
    listings = dict(enumerate(product((1, 2), (1, 26))))
    orders, brand_rows = [], []
    for (merchant_id, (store_id, brand_id)), month, n in product(
        listings.items(), (1, 2), range(500)
    ):
        code, event_time = f"{merchant_id}-{month}-{n}", utc(f"2025-0{month}-10")
        brands = {brand_id, 1} if month == 2 else {brand_id}
        brand_rows += [
            make_brand_row(code, event_time, store_id=store_id, brand_id=brand)
            for brand in brands
        ]
        orders.append(make_order(code, event_time, merchant_id=merchant_id))
        if n < (200 if (month, store_id) == (2, 2) else 100):
            orders.append(make_cancellation("X", event_time, merchant_id=merchant_id))
    merchants = [
        make_merchant(merchant_id, *dimension_ids)
        for merchant_id, dimension_ids in listings.items()
    ]
    folder = tables(
        merchants=merchants, platform_orders=orders, salesorder_brands=brand_rows
    )
    causes = sorted(
        kpi_drop_root_causes(spark, folder).collect(), key=lambda c: c.cause_rank
    )
    assert causes[0].slice == "store_id=2"
    assert [c.explained_share for c in causes if c.brand_id] in (
        [],
        [pytest.approx(0.5)],
    )


def test_complaint_rate_is_not_grouped_by_review_hour(spark, tables):
    folder = tables(
        salesorder_brands=[make_brand_row("A")],
        reviews=[make_review(1, utc("2025-01-02 15:00"))],
    )
    cells_df = build_kpi_cells(Warehouse.from_folder(spark, folder)).where(
        "kpi = 'complaint_rate'"
    )
    assert rows_of(cells_df.select("local_hour", "numerator", "denominator")) == [
        (None, 1, 1)
    ]
