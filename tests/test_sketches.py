"""Sketch estimates match the exact results within their stated error bounds."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from storekpi.definitions import definition_sql
from storekpi.sketches.overview import (
    approx_frequent_outage_items,
    approx_serving_percentiles,
)
from storekpi.sketches.transactions import (
    TransactionSketches,
    approx_transaction_rollup,
)
from tests.support.comparison import rows_of, fetch_sql_rows
from tests.support.tables import (
    DEFAULT_EVENT_TIME,
    make_item,
    make_brand_row,
    make_sale,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write high-cardinality tables with more distinct values than any sketch stores exactly."""
    rng = Random(2)
    event_times = [
        DEFAULT_EVENT_TIME + timedelta(days=rng.randrange(50)) for _ in range(60_000)
    ]
    item_names = [str(int(rng.paretovariate(0.15))) for _ in event_times]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        salesorder_brands=[
            make_brand_row(str(rng.randrange(50_000)), time) for time in event_times
        ],
        salesorders=[
            make_sale("A", time, rng.lognormvariate(6, 1)) for time in event_times
        ],
        mar_items=[make_item("2025-01-02", 0, item_name=name) for name in item_names],
    )


@pytest.fixture(params=["supplied", "messy", "crowded", "no_facts"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_transaction_rollup(spark, folder):
    exact_sql = f"""
        SELECT ['store_month', 'store', 'month', 'total'][grouping(store_id, month) + 1],
               store_id, month, count(DISTINCT code)
        FROM (SELECT *, date_trunc('month', day)::DATE AS month
              FROM ({definition_sql("transaction_rows")}))
        WHERE day IS NOT NULL AND store_id IN (SELECT id FROM stores)
        GROUP BY CUBE (store_id, month)
        HAVING count(*) > 0
    """
    exact_counts = {row[:3]: row[3] for row in fetch_sql_rows(folder, exact_sql)}
    rows = rows_of(approx_transaction_rollup(spark, folder))
    assert len(rows) == len(exact_counts)
    assert {row[:3]: row[3] for row in rows} == pytest.approx(
        exact_counts, rel=0.03, abs=0.5
    )


def test_sketches_merge_batches_and_count_duplicates_once(spark, tables, tmp_path):
    sketches = TransactionSketches(spark, str(tmp_path))
    sketches.add(
        tables(
            salesorder_brands=[
                make_brand_row("A"),
                make_brand_row("B"),
                make_brand_row("C", store_id=2),
            ]
        )
    )
    sketches.add(tables(salesorder_brands=[make_brand_row("B"), make_brand_row("")]))
    store_counts_df = (
        sketches.rollup().where("grain = 'store'").select("store_id", "transactions")
    )
    assert sorted(rows_of(store_counts_df)) == [(1, 3), (2, 1)]


def test_serving_percentiles(spark, folder):
    durations_by_group = defaultdict(list)
    sales_sql = f"""
        SELECT channel_id, date_trunc('month', local_at)::DATE, till
        FROM ({definition_sql("timed_sales")})
    """
    for channel, month, seconds in fetch_sql_rows(folder, sales_sql):
        durations_by_group[channel, month].append(seconds)
        durations_by_group[channel, None].append(seconds)

    rows = rows_of(approx_serving_percentiles(spark, folder))
    assert len(rows) == len(durations_by_group)
    for channel, month, count, *percentiles in rows:
        durations = durations_by_group[channel, month]
        assert count == len(durations) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in durations
            assert (
                sum(seconds < value for seconds in durations) / count
                <= quantile + 0.005
            )
            assert (
                sum(seconds <= value for seconds in durations) / count
                >= quantile - 0.005
            )


def test_frequent_outage_items(spark, folder):
    outages_sql = """
        SELECT item_name, count(*) FROM mar_items
        WHERE availability_percentage = 0 AND item_name IS NOT NULL GROUP BY ALL
    """
    exact_counts = dict(fetch_sql_rows(folder, outages_sql))
    total = sum(exact_counts.values())
    rows = rows_of(approx_frequent_outage_items(spark, folder))
    assert {row[0] for row in rows} >= {
        name for name, n in exact_counts.items() if n >= 0.005 * total
    }
    for name, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[name] >= 0.0025 * total
        assert math.isclose(estimate, exact_counts[name], abs_tol=0.0025 * total)
