"""Sets of days within one month, encoded as bitmasks.

Availability has one row per item and day. Aggregating each month into a bitmask shrinks the
largest table about 30x before its first shuffle, and duplicate rows do not affect the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, bit_or, date_add, expr, transform, when


def collect_day_set(condition: Column, date_col: str) -> Column:
    """Aggregate one month's rows into a bitmask of the days with a row matching `condition`."""
    return bit_or(
        when(condition, expr(f"shiftleft(1L, day({date_col}) - 1)")).otherwise(0)
    )


def has_day(day_mask: Column | str, day: Column | str) -> Column:
    """Check whether a date's bit is set in the bitmask for its month."""
    return bit_get(day_mask, F.day(day) - 1) == 1


def day_set_to_dates(day_mask: Column, month_start_col: str) -> Column:
    """Decode a day bitmask into an array of dates."""
    offsets = F.filter(
        expr("sequence(0, 30)"), lambda offset: bit_get(day_mask, offset) == 1
    )
    return transform(offsets, lambda offset: date_add(month_start_col, offset))


def days_with_majority(subset_col: str, total_col: str) -> Column:
    """Aggregate day bitmasks by majority vote, including ties.

    A day is included if it is set in `subset_col` for at least half of the rows where it is set
    in `total_col`.
    """
    bit_exprs = [
        f"if(sum(2 * bit_get({subset_col}, {bit}) - bit_get({total_col}, {bit})) >= 0, {1 << bit}L, 0L)"
        for bit in range(31)
    ]
    return expr(f"({' | '.join(bit_exprs)}) & bit_or({total_col})")
