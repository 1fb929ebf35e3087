"""Test the weekly and monthly reports against hand-computed metrics for a small store chain."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from storekpi import Rules, Warehouse
from storekpi.functions.clock import today
from storekpi.jobs.exports import (
    export_monthly_report,
    export_monthly_sheet,
    export_weekly_report,
    monthly_report,
    weekly_report,
)
from storekpi.plans.calendar import build_calendar, weekly_periods
from storekpi.plans.servings import serving_time_detail
from storekpi.plans.weekly import avg_prep_time, slow_serving_share
from tests.support.comparison import assert_same_rows, rows_of
from tests.support.tables import (
    BUNDLE_ITEM_NAME,
    DIMENSIONS,
    DEFAULT_EVENT_TIME,
    make_calendar,
    make_cancellation,
    make_item,
    make_brand_row,
    make_order,
    make_review,
    make_sale,
    store,
    utc,
)

AS_OF = date(2025, 2, 4)

# Local midnight at the start of Monday 6 January and of 1 February, expressed in UTC.
SECOND_WEEK_START = utc("2025-01-05 17:00")
FEBRUARY_START = utc("2025-01-31 17:00")

FACTS = {
    "mar_items": [
        make_item("2025-01-02", 80),
        make_item("2025-01-03", 40, item_name=BUNDLE_ITEM_NAME, mar_reason_id=1),
        make_item("2025-01-07", 0, item_name=BUNDLE_ITEM_NAME, mar_reason_id=1),
        make_item("2025-01-03", 10, mar_reason_id=2),
        make_item("2025-01-04", 10, mar_reason_id=99),
        make_item("2025-01-03", 20, merchant_id=11),
        make_item("2025-01-03", 50, merchant_id=20),
        make_item("2025-01-03", None, merchant_id=30),
    ],
    "platform_orders": [
        make_order("A"),
        make_order("B", SECOND_WEEK_START, 900),
        make_order("C", FEBRUARY_START, 500),
        make_order("D", prep=100, merchant_id=11),
        make_cancellation("E", merchant_id=11),
        make_cancellation("F", cancel_proposer="buyer"),
        make_order("G", prep=700, merchant_id=20),
        make_cancellation("H", cancel_reason="merchant_already_closed"),
    ],
    "salesorders": [
        make_sale("A", DEFAULT_EVENT_TIME + timedelta(seconds=0.9), 419.2),
        make_sale("B", SECOND_WEEK_START, None),
        make_sale("C", FEBRUARY_START, 20),
        make_sale("D", channel_id=4),
        make_sale("G", seconds=841, store_id=2),
    ],
    "salesorder_brands": [
        make_brand_row("A"),
        make_brand_row("A", brand_id=2),
        make_brand_row("A", brand_id=26),
        make_brand_row("B", SECOND_WEEK_START),
        make_brand_row("C", FEBRUARY_START),
        make_brand_row("D", brand_id=26, channel_id=4),
        make_brand_row("G", store_id=2),
        make_brand_row("Z", brand_id=2),
        make_brand_row(None),
    ],
    "reviews": [
        make_review(1),
        make_review(1),
        make_review(2, is_valid_complaint=None),
        make_review(3, review_category="info"),
        make_review(4, store_id=3),
        make_review(5, store_id=99),
    ],
}

# Adds a store whose alias collides with the name of store 2, which has no alias.
ALIAS_COLLISION_TABLES = {
    **FACTS,
    "stores": [*DIMENSIONS["stores"], store(6, "Beta Two", "Beta")],
    "salesorder_brands": [*FACTS["salesorder_brands"], make_brand_row("Y", store_id=6)],
    "reviews": [
        *FACTS["reviews"],
        make_review(6, store_id=2),
        make_review(7, store_id=6),
    ],
}


def read_export_rows(folder: Path) -> list[dict]:
    rows = []
    for part_path in sorted(folder.glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_weekly_report(spark, tables):
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    alpha_rows = [
        ("W1 Jan 2025", 0.1, 300.0, 0.5, 2.0, 0.25, january, date(2025, 1, 5)),
        ("W2 Jan 2025", 0.4, 600.0, 0.33333, 1.0, 0.25, january, date(2025, 1, 12)),
        ("W3 Jan 2025", 0.4, 600.0, 0.33333, 1.0, 0.25, january, date(2025, 1, 19)),
        ("W4 Jan 2025", 0.4, 600.0, 0.33333, 1.0, 0.25, january, date(2025, 1, 26)),
        ("W5 Jan 2025", 0.4, 566.67, 0.25, 0.66667, 0.25, january, date(2025, 2, 2)),
        ("W1 Feb 2025", 0.0, 500.0, 0.0, 0.0, 0.25, february, date(2025, 2, 2)),
        ("W2 Feb 2025", 0.0, 500.0, 0.0, 0.0, 0.25, february, date(2025, 2, 9)),
    ]
    expected = []
    for week, *metrics, start, end in alpha_rows:
        expected.append((week, "Alpha", *metrics, start, end))
        expected.append((week, "Beta", 0.0, 0.0, 0.0, 0.0, 0.0, start, end))
        expected.append(
            (week, "Gamma", float(start == january), 0.0, 0.0, 0.0, 0.0, start, end)
        )
    assert_same_rows(
        rows_of(weekly_report(spark, tables(**FACTS), as_of=AS_OF)), expected
    )


def test_monthly_report(spark, tables):
    january = (date(2025, 1, 1), date(2025, 1, 31))
    february = (date(2025, 2, 1), date(2025, 2, 28))
    assert_same_rows(
        rows_of(monthly_report(spark, tables(**FACTS), as_of=AS_OF)),
        [
            ("January 2025", None, 0.0, 0.0, 0.0, 0.0, *january),
            ("February 2025", None, 0.0, 0.0, 0.0, 0.0, *february),
            ("January 2025", "Alpha", 0.65, 600.0, 0.33333, 1.0, *january),
            ("February 2025", "Alpha", 0.0, 500.0, 0.0, 0.0, *february),
            ("January 2025", "Gamma", 1.0, 0.0, 0.0, 0.0, *january),
            ("February 2025", "Gamma", 0.0, 0.0, 0.0, 0.0, *february),
        ],
    )


def test_alias_collision_merges_facts_and_doubles_weekly_rows(spark, tables):
    rows = rows_of(weekly_report(spark, tables(**ALIAS_COLLISION_TABLES), as_of=AS_OF))
    assert len(rows) == 33
    assert_same_rows(
        [row[2:7] for row in rows if row[:2] == ("W1 Jan 2025", "Beta")],
        [
            (0.0, 0.0, 0.0, 0.0, 0.0),
            (0.5, 700.0, 0.0, 0.0, 1.0),
            (0.5, 700.0, 0.5, 0.0, 1.0),
        ],
    )


def test_alias_collision_only_increases_monthly_complaint_denominator(spark, tables):
    rows = rows_of(monthly_report(spark, tables(**ALIAS_COLLISION_TABLES), as_of=AS_OF))
    assert len(rows) == 8
    assert [row[2:6] for row in rows if row[:2] == ("January 2025", "Beta")] == [
        (0, 0, 0.5, 0)
    ]


def test_serving_time_bucket_boundaries(spark, tables):
    seconds_by_code = {
        "a": 20,
        "b": 21,
        "c": 419,
        "d": 420,
        "e": 840,
        "f": 841,
        "g": -60,
        "h": None,
    }
    folder = tables(
        salesorders=[
            *(
                make_sale(code, seconds=seconds)
                for code, seconds in seconds_by_code.items()
            ),
            make_sale("b", deleted_at=DEFAULT_EVENT_TIME),
        ],
        platform_orders=[
            make_order(code, prep=500, status="cancelled") for code in seconds_by_code
        ],
        salesorder_brands=[
            make_brand_row(code, brand_id=99) for code in seconds_by_code
        ],
    )
    detail_df = serving_time_detail(spark, folder)
    assert sorted(
        rows_of(detail_df.select("external_id", "serving_time", "serving_time_range"))
    ) == [
        ("b", 21, "< 7 menit"),
        ("c", 419, "< 7 menit"),
        ("d", 420, "7-14 menit"),
        ("e", 840, "7-14 menit"),
        ("f", 841, "> 14 menit"),
        ("h", 500, "7-14 menit"),
    ]


def test_slow_serving_share_avoids_join_explosion_on_duplicate_keys(spark, tables):
    num_duplicates = 20_000
    folder = tables(
        salesorders=[make_sale("A", seconds=900)] * num_duplicates
        + [make_sale("A")] * (3 * num_duplicates),
        platform_orders=[make_order("A")] * num_duplicates,
        salesorder_brands=[make_brand_row("A")] * num_duplicates,
    )
    shares_df = slow_serving_share(spark, folder, as_of=date(2025, 1, 2))
    assert rows_of(shares_df) == [("W1 Jan 2025", "Alpha", 0.25)]


def test_exact_halves_round_away_from_zero(spark, tables):
    orders = [make_order("A", prep=23), make_order("B", prep=-23, merchant_id=30)]
    orders += [make_order("A", prep=0), make_order("B", prep=0, merchant_id=30)] * 39
    means_df = avg_prep_time(
        spark, tables(platform_orders=orders), as_of=date(2025, 1, 2)
    )
    assert sorted(row[1:] for row in rows_of(means_df)) == [
        ("Alpha", 0.58),
        ("Gamma", -0.58),
    ]


def test_custom_rules_override_time_zone_and_channels(spark, tables):
    rules = Rules(zone="UTC", delivery_channels=(1, 4))
    warehouse = Warehouse.from_folder(spark, tables(**FACTS), rules)
    means = rows_of(avg_prep_time(spark, warehouse, as_of=date(2025, 1, 2)))
    assert ("W1 Jan 2025", "Alpha", 433.33) in means


def test_week_is_included_only_when_as_of_is_after_its_first_day(spark, no_facts):
    assert weekly_periods(spark, no_facts, as_of=date(2025, 1, 6)).count() == 1
    assert weekly_periods(spark, no_facts, as_of=date(2025, 1, 7)).count() == 2


def test_reports_have_no_data_as_of_start_of_year(spark, tables, tmp_path):
    folder = tables(**FACTS)
    year_start = date(2025, 1, 1)
    assert export_weekly_report(
        spark, folder, str(tmp_path), 2025, year_start
    ).isEmpty()
    sheet_rows = rows_of(
        export_monthly_sheet(spark, folder, str(tmp_path), 2025, year_start)
    )
    assert [row[3:] for row in sheet_rows] == [(None,) * 12] * 12


def test_build_calendar_matches_reference(spark):
    calendar_df = build_calendar(spark, date(2024, 12, 1), date(2026, 1, 31))
    assert calendar_df.toArrow().to_pylist() == make_calendar()


@pytest.mark.parametrize(
    ("export", "name"),
    [
        (export_weekly_report, "weekly_report"),
        (export_monthly_report, "monthly_report"),
    ],
)
def test_export_is_sorted_across_files(
    spark_without_broadcast, messy, tmp_path, export, name
):
    export(spark_without_broadcast, messy, str(tmp_path), 2025, AS_OF)
    assert len(list((tmp_path / name).glob("part-*.csv"))) > 1
    sort_keys = [
        (row["store"], row["until_date"]) for row in read_export_rows(tmp_path / name)
    ]
    named_store_keys = [key for key in sort_keys if key[0]]
    assert (
        named_store_keys
        == sorted(named_store_keys)
        == sort_keys[-len(named_store_keys) :]
    )
    first_data_line = (
        min((tmp_path / name).glob("part-*.csv")).read_text().splitlines()[1]
    )
    assert (
        first_data_line.split(",")[1] == ""
    ), "the null store comes before the empty one"


def test_rerun_overwrites_only_the_export_and_defaults_to_today(
    spark, tables, tmp_path
):
    yesterday = today() - timedelta(days=1)
    folder = tables(
        reference_dates=make_calendar(date(2025, 1, 1), yesterday + timedelta(days=90))
    )
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    export_monthly_report(spark, folder, str(tmp_path), 2025, AS_OF)
    export_monthly_report(spark, folder, str(tmp_path), yesterday.year)
    assert len(read_export_rows(tmp_path / "monthly_report")) == 3 * yesterday.month
    assert unrelated_file.read_text() == "kept"


def test_fact_read_failure_preserves_previous_export(spark, tables, tmp_path):
    warehouse = Warehouse.from_folder(spark, tables(**FACTS))
    export_monthly_report(spark, warehouse, str(tmp_path), 2025, AS_OF)
    previous_rows = read_export_rows(tmp_path / "monthly_report")
    failing_expr = expr("if(id > 0, raise_error('unreadable'), id)")
    failing_warehouse = warehouse.with_tables(
        reviews=warehouse.table("reviews").withColumn("id", failing_expr)
    )
    with pytest.raises(Exception, match="unreadable"):
        export_monthly_report(spark, failing_warehouse, str(tmp_path), 2025, AS_OF)
    assert read_export_rows(tmp_path / "monthly_report") == previous_rows != []
