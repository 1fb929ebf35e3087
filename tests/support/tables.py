"""Helpers for building small source tables. All names, codes and text are synthetic."""

from calendar import monthrange
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from storekpi.sources.schemas import SCHEMAS

BUNDLE_ITEM_NAME = "Paket Mie Goreng Scramble Egg + Beef"


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


# 10:00 local time on a Thursday.
DEFAULT_EVENT_TIME = utc("2025-01-02 03:00")


def make_calendar(
    start_date: date = date(2024, 12, 1), end_date: date = date(2026, 1, 31)
) -> list[dict]:
    rows = []
    for day in (
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ):
        first_weekday, days_in_month = monthrange(day.year, day.month)
        rows.append(
            {
                "date": day,
                "year": day.year,
                "month_week": f"W{(day.day - 1 + first_weekday) // 7 + 1} {day:%b}",
                "month_name_year": f"{day:%B %Y}",
                "first_day_of_month": day.replace(day=1),
                "last_day_of_month": day.replace(day=days_in_month),
                "last_day_of_iso_week": day + timedelta(days=6 - day.weekday()),
            }
        )
    return rows


def store(
    store_id: int, name: str | None, alias: str | None, online: bool | None = True
) -> dict:
    return {
        "id": store_id,
        "name": name,
        "alternative_name": alias,
        "is_online_sales": online,
    }


def make_merchant(merchant_id: int, store_id=1, brand_id=1, channel_id=1) -> dict:
    return {
        "id": merchant_id,
        "store_id": store_id,
        "brand_id": brand_id,
        "channel_id": channel_id,
    }


def make_item(day: str, availability: float | None, **overrides) -> dict:
    return {
        "merchant_id": 10,
        "date": date.fromisoformat(day),
        "item_name": "Tea",
        "availability_percentage": availability,
        "synced_at": utc(day),
        **overrides,
    }


def make_order(
    code: str | None,
    at: datetime | None = DEFAULT_EVENT_TIME,
    prep: int | None = 300,
    **overrides,
):
    return {
        "external_id": code,
        "merchant_id": 10,
        "ordered_at": at,
        "status": "completed",
        "kitchen_preparation_duration": prep,
        "synced_at": at or DEFAULT_EVENT_TIME,
        **overrides,
    }


def make_cancellation(
    code: str, at: datetime = DEFAULT_EVENT_TIME, **overrides
) -> dict:
    defaults = {
        "status": "cancelled",
        "cancel_proposer": "merchant",
        "cancel_reason": "merchant_busy",
    }
    return make_order(code, at, None, **{**defaults, **overrides})


def make_sale(
    code: str | None,
    at: datetime = DEFAULT_EVENT_TIME,
    seconds: float | None = 300,
    **overrides,
) -> dict:
    accepted_at = at.replace(tzinfo=None)
    return {
        "reference_external_id": code,
        "store_id": 1,
        "channel_id": 1,
        "ordered_at": at,
        "accepted_at": accepted_at,
        "ready_at": (
            None if seconds is None else accepted_at + timedelta(seconds=seconds)
        ),
        "status": "completed",
        "synced_at": at,
        **overrides,
    }


def make_brand_row(
    code: str | None, at: datetime = DEFAULT_EVENT_TIME, **overrides
) -> dict:
    return {
        "reference_external_id": code,
        "store_id": 1,
        "brand_id": 1,
        "channel_id": 1,
        "ordered_at": at,
        "status": "completed",
        "synced_at": at,
        **overrides,
    }


def make_review(
    review_id: int, at: datetime | None = DEFAULT_EVENT_TIME, **overrides
) -> dict:
    return {
        "id": review_id,
        "store_id": 1,
        "reviewed_at": at,
        "is_valid_complaint": True,
        "review_category": "warning",
        "synced_at": at or DEFAULT_EVENT_TIME,
        **overrides,
    }


DIMENSIONS = {
    "reference_dates": make_calendar(),
    "stores": [
        store(1, "Alpha Ltd", "Alpha"),
        store(2, "Beta", None),
        store(3, "Gamma Ltd", "Gamma"),
        store(4, "Delta Ltd", "Delta", online=False),
        store(5, "Echo Ltd", "Echo", online=None),
    ],
    "brands": [
        {"id": 1, "name": "Live"},
        {"id": 2, "name": "Retired", "deleted_at": utc("2024-06-01")},
        {"id": 26, "name": "Excluded"},
    ],
    "channels": [{"id": n, "name": f"C{n}"} for n in (1, 2, 3, 4)],
    "merchants": [
        make_merchant(10),
        make_merchant(11, 1, 26, 4),
        make_merchant(20, 2),
        make_merchant(30, 3),
    ],
    "mar_reasons": [
        {"id": 1, "text": "Operational Issue"},
        {"id": 2, "text": "Out of stock"},
    ],
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the table's declared schema. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def read_rows(source_dir: str, table: str) -> list[dict]:
    """Read a source table as a list of dicts."""
    return pq.read_table(Path(source_dir, f"{table}.parquet")).to_pylist()


def write_tables(output_dir: Path, **rows_by_table: list[dict] | None) -> str:
    """Write all source tables, falling back to default dimensions and empty fact tables.

    Pass None for a table to skip it so the caller can write it separately.
    """
    for table in SCHEMAS:
        if (rows := rows_by_table.get(table, DIMENSIONS.get(table, []))) is not None:
            write_rows(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)
