"""Tests for invariants within and across queries, independent of their SQL definitions."""

from collections import Counter
from datetime import timedelta
from functools import cache

import pytest

from storekpi.catalog import QUERIES
from storekpi.definitions import definition_sql
from storekpi.sources.schemas import FACT_TABLES, SCHEMAS
from tests.support.comparison import assert_same_rows, rows_of, fetch_sql_rows
from tests.support.tables import read_rows, write_tables


@pytest.fixture(scope="module")
def result(spark, messy):
    """Return a cached function that runs a query on the messy tables and converts it to pandas."""
    return cache(lambda name: QUERIES[name](spark, messy).toArrow().to_pandas())


@pytest.fixture(scope="module")
def repeated(messy, tmp_path_factory) -> str:
    """Copy the messy tables with every second fact row duplicated and return the directory."""
    rows_by_table = {table: read_rows(messy, table) for table in SCHEMAS}
    for table in FACT_TABLES:
        rows_by_table[table] += rows_by_table[table][::2]
    return write_tables(tmp_path_factory.mktemp("repeated"), **rows_by_table)


@pytest.mark.parametrize(
    "name",
    [
        "transaction_counts",
        "rolling_complaint_rate",
        "cancellation_bursts",
        "brand_pair_serving",
        "top_unavailable_items",
        "item_outage_spells",
        "cross_channel_menu_mismatch",
        "outage_order_impact",
    ],
)
def test_duplicate_rows_do_not_affect_results(spark, messy, repeated, name):
    assert_same_rows(
        rows_of(QUERIES[name](spark, repeated)), rows_of(QUERIES[name](spark, messy))
    )


def test_transaction_counts_never_decrease_within_month_or_with_more_channels(result):
    weekly_counts = (
        result("transaction_counts")
        .merge(result("weekly_periods"))
        .sort_values("until_date")
    )
    assert (weekly_counts.trx_count.fillna(0) <= weekly_counts.trx_count_wide).all()
    by_store_month = weekly_counts.groupby(["store_name", "from_date"], dropna=False)
    assert by_store_month.trx_count_wide.is_monotonic_increasing.all()


def test_funnel_totals_match_sales_and_serving_row_counts(result, messy):
    funnel = result("serving_exclusion_funnel")
    assert funnel.sales_rows.sum() == len(read_rows(messy, "salesorders"))
    assert funnel.servings.sum() == len(result("serving_time_detail"))


def test_slow_serving_share_matches_detail_for_every_week(result):
    detail = result("serving_time_detail")
    is_slow = detail.serving_time_range == "> 14 menit"
    expected = is_slow.groupby(detail.store.fillna("no name")).mean()
    shares = result("slow_serving_share")
    assert list(shares.pct) == pytest.approx(
        list(expected[shares.store.fillna("no name")])
    )


def test_speed_and_mix_effects_sum_to_monthly_change_in_mean(result, messy):
    orders_sql = definition_sql("delivery_orders")
    means = dict(
        fetch_sql_rows(
            messy, f"SELECT month_start, avg(prep) FROM ({orders_sql}) GROUP BY ALL"
        )
    )
    changes = Counter()
    for row in result("prep_time_change_attribution").itertuples():
        changes[row.month_start] += row.speed_effect + row.mix_effect
    assert changes
    for month, change in changes.items():
        previous_month = (month - timedelta(days=1)).replace(day=1)
        assert change == pytest.approx(means[month] - means[previous_month])
