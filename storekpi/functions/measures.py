"""Column expressions for the KPI formulas."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when, zeroifnull

from storekpi.functions.clock import seconds_between
from storekpi.functions.conditions import is_bundle
from storekpi.rules import Rules

# Decimal places shown in the reports.
RATE_PLACES = 5
SECONDS_PLACES = 2

# Digits beyond this precision depend on floating-point summation order.
_NOISE_PLACES = 12


def display_name() -> Column:
    """Return a store's alias, falling back to its name."""
    return coalesce("alternative_name", "name")


def pos_serving_seconds() -> Column:
    """Return a sales order's seconds from accepted to ready, or null if either is missing."""
    return seconds_between("accepted_at", "ready_at")


def speed_band(seconds: Column, rules: Rules) -> Column:
    """Bucket a serving time into a labelled speed band. The middle band includes both bounds."""
    fast, medium, slow = rules.speed_bands
    return (
        when(seconds < rules.fast_below, fast)
        .when(seconds <= rules.slow_above, medium)
        .when(seconds.isNotNull(), slow)
        .otherwise("unknown")
    )


def adjusted_availability(rules: Rules) -> Column:
    """Return an item's availability, overridden to 100 for bundles with availability above 0."""
    availability = col("availability_percentage")
    # Most rows are already at 100, so checking that first short-circuits the item name comparison.
    is_overridden = (availability != 100) & (availability > 0) & is_bundle(rules)
    return when(is_overridden, 100.0).otherwise(availability)


def unavailability(availability: Column) -> Column:
    """Convert an availability percentage to the fraction of time unavailable."""
    return (100 - availability) / 100


def mean_unavailability(total: Column | str, count: Column | str) -> Column:
    """Compute mean unavailability from the sum and count of availability percentages.

    Returns 1 (fully unavailable) if there are no non-null values.
    """
    return unavailability(zeroifnull(try_divide(total, count)))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide two integers, rounding half away from zero. A null or zero denominator gives null."""
    return F.round(try_divide(numerator, denominator), scale)


def rounded_fraction(fraction: Column) -> Column:
    """Round a fraction deterministically by first removing floating-point summation noise."""
    return F.round(F.round(fraction, _NOISE_PLACES), RATE_PLACES)
