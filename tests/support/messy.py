"""Generate random, low-cardinality tables so that key collisions and edge cases occur often.

All data is synthetic, including the malformed statuses and edge-case names.
"""

from datetime import date, timedelta
from pathlib import Path
from random import Random

from storekpi.rules import DEFAULT_RULES
from tests.support.tables import (
    BUNDLE_ITEM_NAME,
    make_calendar,
    make_merchant,
    store,
    utc,
    write_tables,
)

# Local midnights at year and month boundaries, job input cutoffs, and
# DST transitions in the test session's time zone.
_PEAK_TIMES = [
    utc(text)
    for text in (
        "2024-12-31 17:00",
        "2025-01-31 17:00",
        "2025-03-09 02:00",
        "2025-03-09 07:00",
        "2025-07-01 00:00",
        "2025-09-30 17:00",
        "2025-11-02 06:00",
        "2025-11-10 00:00",
        "2025-12-31 17:00",
    )
]
_DURATIONS_SECONDS = [
    None,
    None,
    -5,
    0,
    20,
    21,
    419,
    420,
    600,
    840,
    841,
    900,
    3600,
    3601,
    90_000,
]
_STATUSES = (
    ["completed"] * 12
    + ["cancelled"] * 5
    + ["pending", "Completed", "completed ", None]
)
_STORE_IDS = [1] * 8 + list(range(2, 13)) + [99, None]
_BRAND_IDS = [1, 1, 1, 2, 3, 4, 26, 99, None]
_CHANNEL_IDS = [1, 1, 1, 2, 2, 3, 4, 5, 12, None]
_MERCHANT_IDS = [1] * 20 + list(range(2, 41)) + [999, None]

_STORES = [
    store(1, "Alpha Ltd", "Alpha"),
    store(2, "Beta", None),
    store(3, "Gamma Ltd", "Beta"),
    store(4, "Delta Ltd", "Twin"),
    store(5, "Echo Ltd", "Twin", online=False),
    store(6, "Twin", "Moved"),
    store(7, " MOVED ", ' Café, "Wing"\n東 '),
    store(8, None, None),
    store(9, "Empty alias", ""),
    store(10, "", "ÉCLAIR", online=None),
    store(11, "éclair", "Twin"),
    store(12, "Alpha", None, online=False),
    store(13, "Never sells", "Idle"),
]


def write_messy_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all source tables and return the output directory."""
    rng = Random(seed)
    orders = [_random_order(rng, index) for index in range(2500)]
    facts = {
        "mar_items": [_random_item(rng) for _ in range(6000)],
        "platform_orders": [
            _random_platform_row(rng, order) for order in orders if rng.random() < 0.9
        ],
        "salesorders": [
            _random_sales_row(rng, order) for order in orders if rng.random() < 0.9
        ],
        "salesorder_brands": [
            _random_brand_row(rng, o) for o in orders for _ in range(rng.randrange(4))
        ],
        "reviews": [_random_review(rng) for _ in range(900)],
    }
    for rows in facts.values():
        rows += rng.choices(rows, k=len(rows) // 20)
    random_merchants = [
        make_merchant(
            n, rng.choice(_STORE_IDS), rng.choice(_BRAND_IDS), rng.choice(_CHANNEL_IDS)
        )
        for n in range(14, 41)
    ]
    return write_tables(
        output_dir,
        reference_dates=[
            day for day in make_calendar() if day["date"] != date(2025, 2, 12)
        ],
        stores=_STORES,
        brands=[
            {"id": 1, "name": "Live"},
            {"id": 2, "name": "Retired", "deleted_at": utc("2025-06-01")},
            {"id": 3, "name": None},
            {"id": 4, "name": "Live"},
            {"id": 26, "name": "Excluded"},
        ],
        channels=[{"id": n, "name": f"C{n}"} for n in (1, 2, 4, 5)],
        mar_reasons=[
            {"id": n, "text": text}
            for n, text in enumerate(
                ["Lainnya", "Lainnya", "lainnya", "Sold out", None], 1
            )
        ],
        merchants=[
            *(make_merchant(n, n) for n in range(1, 13)),
            make_merchant(13, 1, 1, 12),
            *random_merchants,
        ],
        **facts,
    )


def _random_event_time(rng: Random):
    """Return a random timestamp, usually within hours of a peak time, or occasionally None.

    Offsets use 15-minute steps so that gaps between events hit thresholds exactly.
    """
    if rng.random() < 0.03:
        return None
    days = rng.choice([0, 0, 0, 0, 1, -1, 27, 28, rng.randrange(-40, 40)])
    micros = rng.choice([0, 0, 0, 1, -1])
    offset = timedelta(
        days=days, minutes=15 * rng.randrange(-12, 12), microseconds=micros
    )
    return rng.choice(_PEAK_TIMES) + offset


def _random_sync_time(rng: Random, event_time):
    hour_start = (event_time or _PEAK_TIMES[0]).replace(
        minute=0, second=0, microsecond=0
    )
    return hour_start + timedelta(
        hours=rng.choice([0, 0, 0, 1, 24, 25, -30, 24 * 8, 24 * 45])
    )


def _random_order(rng: Random, index: int) -> dict:
    colliding_code = rng.choice([None, "", "HOT", f"r{index % 40}", f"R{index % 40}"])
    code = colliding_code if rng.random() < 0.06 else f"O{index}"
    return {
        "code": code,
        "at": _random_event_time(rng),
        "store_id": rng.choice(_STORE_IDS),
    }


def _random_platform_row(rng: Random, order: dict) -> dict:
    offset_minutes = rng.choice([0, 0, 0, 0, 45, 60, -60, 61, -75, 200])
    event_time = (
        order["at"] + timedelta(minutes=offset_minutes)
        if order["at"]
        else _random_event_time(rng)
    )
    other_reasons = ["payment_failed", "customer_wants_to_cancel_order", "", None]
    return {
        "external_id": order["code"],
        "merchant_id": rng.choice(_MERCHANT_IDS),
        "ordered_at": event_time if rng.random() < 0.98 else None,
        "status": rng.choice(_STATUSES),
        "kitchen_preparation_duration": rng.choice(
            [*_DURATIONS_SECONDS, rng.randrange(2000)]
        ),
        "cancel_proposer": rng.choice(
            ["merchant"] * 8 + ["buyer", "system", "Merchant", None]
        ),
        "cancel_reason": rng.choice(
            [*DEFAULT_RULES.store_fault_reasons * 2, *other_reasons]
        ),
        "synced_at": _random_sync_time(rng, event_time),
    }


def _random_sales_row(rng: Random, order: dict) -> dict:
    base_time = (order["at"] or _PEAK_TIMES[0]).replace(tzinfo=None, microsecond=0)
    duration = rng.choice(_DURATIONS_SECONDS)
    start_offset, end_offset = rng.choice([(0, 0), (0, 0), (0.9, 0.1), (0.1, 0.9)])
    return {
        **_random_brand_row(rng, order),
        "accepted_at": (
            None if rng.random() < 0.05 else base_time + timedelta(seconds=start_offset)
        ),
        "ready_at": (
            None
            if duration is None
            else base_time + timedelta(seconds=duration + end_offset)
        ),
        "deleted_at": _PEAK_TIMES[0] if rng.random() < 0.05 else None,
    }


def _random_brand_row(rng: Random, order: dict) -> dict:
    event_time = order["at"] if rng.random() < 0.85 else _random_event_time(rng)
    return {
        "reference_external_id": order["code"],
        "store_id": (
            order["store_id"] if rng.random() < 0.85 else rng.choice(_STORE_IDS)
        ),
        "brand_id": rng.choice(_BRAND_IDS),
        "channel_id": rng.choice(_CHANNEL_IDS),
        "ordered_at": event_time,
        "status": rng.choice(_STATUSES),
        "synced_at": _random_sync_time(rng, event_time),
    }


def _random_item(rng: Random) -> dict:
    event_time = _random_event_time(rng)
    day = event_time and event_time.date() + timedelta(days=rng.randrange(3))
    return {
        "merchant_id": rng.choice(_MERCHANT_IDS[15:]),
        "date": day,
        "item_name": rng.choice(
            ["Tea", "Tea", "Tea", "tea", "Tea ", "Ｚ", "🌶", "", BUNDLE_ITEM_NAME, None]
        ),
        "availability_percentage": rng.choice(
            [0, 0, 0, 0, 100, 100, 100, 112, 37.5, -1, None]
        ),
        "mar_reason_id": rng.choice([None, None, None, 1, 2, 3, 4, 5, 99]),
        "synced_at": _random_sync_time(rng, day and utc(str(day))),
    }


def _random_review(rng: Random) -> dict:
    event_time = _random_event_time(rng)
    return {
        "id": rng.randrange(400),
        "store_id": rng.choice(_STORE_IDS),
        "reviewed_at": event_time,
        "is_valid_complaint": rng.choice([True, True, True, False, None]),
        "review_category": rng.choice(["warning"] * 5 + ["Warning", "info", None]),
        "rating": rng.choice([1, 3, 5, None]),
        "review_text": rng.choice(
            [None, "", " cold soup 😐", "late\nand cold ", "word " * 3000]
        ),
        "synced_at": _random_sync_time(rng, event_time),
    }
