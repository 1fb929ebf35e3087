"""Business rules: the row filters and thresholds used by the KPIs."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date
from pathlib import Path

# Default reporting year and cutoff date for ad hoc queries. Scheduled jobs pass their own.
DEFAULT_YEAR = 2025
DEFAULT_AS_OF = date(2025, 12, 31)

# Default first local date of the holdout set, which is excluded from model training.
DEFAULT_HOLDOUT_FROM = date(2025, 10, 1)

# Order statuses.
COMPLETED = "completed"
CANCELLED = "cancelled"


@dataclass(frozen=True)
class Rules:
    """The chain's business rules. String comparisons are case- and whitespace-sensitive."""

    # Time zone for business days, hours and months.
    zone: str = "Asia/Jakarta"

    # Channel IDs of the delivery platforms. Online channels also include the chain's own app.
    delivery_channels: tuple[int, ...] = (1, 2, 3)
    online_channels: tuple[int, ...] = (1, 2, 3, 4)

    # Menu item unavailability reasons that count as the store's fault.
    counted_reasons: tuple[str, ...] = (
        "Operational Issue",
        "Kesalahan mematikan opsi alat makan",
        "Menu Lupa Diaktifkan",
        "Store Tidak Memberikan Alasan",
        "Store Belum Siap Beroperasi",
        "Peralatan Rusak",
        "Lainnya",
    )

    # Bundles that the weekly report treats as fully available if they had any availability.
    bundle_items: tuple[str, ...] = (
        "Paket Mie Goreng Hot Spicy Scramble Egg + Ayam Geprek",
        "Paket Mie Goreng Hot Spicy Scramble Egg + Ayam Katsu",
        "Paket Mie Goreng Hot Spicy Scramble Egg + Ayam Spicy",
        "Paket Mie Goreng Hot Spicy Scramble Egg + Set Wings",
        "Paket Mie Goreng Hot Spicy Scramble Egg + Beef",
        "Paket Mie Goreng Scramble Egg + Beef",
        "Paket Mie Goreng Double + Scramble Egg + Ayam Geprek",
        "Paket Mie Goreng Scramble Egg + 2 Ayam Geprek",
        "Paket Mie Goreng Scramble Egg + Ayam Geprek",
        "Paket Mie Goreng Scramble Egg + Set Wings",
    )

    # Brands whose menus are excluded from the weekly report.
    excluded_brands: tuple[int, ...] = (26, 27, 30)

    # Only reviews in this category can count as complaints.
    complaint_category: str = "warning"

    # A cancellation is the store's fault if this party proposed it for one of these reasons.
    store_proposer: str = "merchant"
    store_fault_reasons: tuple[str, ...] = (
        "merchant_already_closed",
        "driver_cant_found_merchant",
        "merchant_busy",
        "customer_waited_too_long",
    )

    # Customer-side cancellations, as (proposer, reason), that are excused on one channel.
    excused_channel: int = 1
    excused_cancellations: tuple[tuple[str, str], ...] = (
        ("buyer", "customer_wants_to_cancel_order"),
        ("system", "payment_failed"),
        ("system", "customer_wants_to_cancel_order"),
    )

    # Serving time thresholds in seconds. Values at or below the floor are accidental taps; the
    # rest are bucketed into three speed bands.
    serving_floor: int = 20
    fast_below: int = 420
    slow_above: int = 840
    speed_bands: tuple[str, str, str] = ("< 7 menit", "7-14 menit", "> 14 menit")

    # Inclusive range of preparation times, in seconds, considered plausible for model training.
    plausible_prep: tuple[int, int] = (21, 3600)

    @classmethod
    def from_toml(cls, path: str | Path) -> Rules:
        """Load rules from a TOML file whose keys override the defaults of the same name."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{name: _lists_to_tuples(value) for name, value in overrides.items()}
        )


def _lists_to_tuples(value):
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


DEFAULT_RULES = Rules()
