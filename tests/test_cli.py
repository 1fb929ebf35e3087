"""Tests for the CLI, using the shared test SparkSession."""

from datetime import date
from pathlib import Path

import pytest

from storekpi import cli
from storekpi.catalog import QUERIES
from tests.support.tables import make_item, make_brand_row, make_order

COMMANDS = {
    "weekly-report --year 2025 --as-of 2025-01-10": "weekly_report/*.csv",
    "monthly-report --year 2025": "monthly_report/*.csv",
    "monthly-sheet --year 2025": "monthly_sheet/*.csv",
    "backfill --as-of 2025-01-10 --max-years 1": "weekly_history/*/report_year=2024/*.parquet",
    "refresh --year 2025 --synced-since 2025-01-01": "monthly_report_table/*/_COMMITTED",
    "load": "facts/mar_items/area=loaded/month_start=2025-01-01/*.parquet",
    "store-days --month-of 2025-01-20": "store_day_facts/month_start=2025-01-01/*.parquet",
    "merge-orders --batch-id 3 --synced-before 2025-02-01": "current_orders/*/_COMMITTED",
    "merge-reviews": "review_history/*/_COMMITTED",
    "order-master": "order_master/month_start=2025-01-01/*.parquet",
    "link-sales": "sales_links/_SUCCESS",
    "sketch-transactions": "transaction_sketches/**/*.parquet",
    "live month_to_date_prep_time --year 2025": "month_to_date_prep_time/table/*/_COMMITTED",
    "query order_reconciliation": "order_reconciliation/*.parquet",
}


@pytest.fixture
def run(spark, tables, tmp_path, monkeypatch):
    """Return a function that runs a CLI command on a small dataset and writes to `tmp_path`."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    source = tables(
        platform_orders=[make_order("A"), make_order("B", prep=100, merchant_id=11)],
        salesorder_brands=[make_brand_row("A")],
        mar_items=[make_item("2025-01-02", 50)],
    )
    return lambda command: cli.main(
        [*command.split(), "--source", source, "--output", str(tmp_path)]
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_its_output(run, tmp_path, command):
    run(command)
    assert list(tmp_path.glob(COMMANDS[command]))


def test_query_writes_csv_with_custom_rules(run, tmp_path):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text("delivery_channels = [4]")
    run(f"query avg_prep_time --as-of 2025-01-03 --format csv --rules {rules_path}")
    [csv_path] = tmp_path.glob("avg_prep_time/*.csv")
    assert csv_path.read_text().splitlines() == [
        "week_year,store_name,kitchen_preparation_duration",
        "W1 Jan 2025,Alpha,100.0",
    ]


def test_query_defaults_to_periods_started_as_of_today(run, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "today", lambda: date(2026, 1, 5))
    run("query weekly_periods --year 2026 --format csv")
    [csv_path] = tmp_path.glob("weekly_periods/*.csv")
    assert csv_path.read_text().splitlines()[1:] == [
        "W1 Jan 2026,2026-01-01,2026-01-04"
    ]


def test_query_rejects_unsupported_option(run):
    with pytest.raises(SystemExit, match="takes no --year"):
        run("query order_reconciliation --year 2025")


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_documentation_lists_every_query():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []
