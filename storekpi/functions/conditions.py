"""Business rules expressed as predicates on source table columns."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit

from storekpi.rules import CANCELLED, COMPLETED, Rules


def is_completed() -> Column:
    """Match orders whose status is exactly `completed`."""
    return col("status") == COMPLETED


def is_cancelled() -> Column:
    """Match orders whose status is exactly `cancelled`."""
    return col("status") == CANCELLED


def is_not_deleted() -> Column:
    """Match brands or sales orders that have not been soft-deleted or voided."""
    return isnull("deleted_at")


def is_delivery(rules: Rules) -> Column:
    """Match rows from a delivery platform."""
    return col("channel_id").isin(*rules.delivery_channels)


def is_online(rules: Rules) -> Column:
    """Match rows from a delivery platform or the chain's own app."""
    return col("channel_id").isin(*rules.online_channels)


def is_bundle(rules: Rules) -> Column:
    """Match availability rows for bundle items."""
    return col("item_name").isin(*rules.bundle_items)


def is_scored_brand(rules: Rules) -> Column:
    """Match rows for brands whose menus are included in the weekly report."""
    return ~col("brand_id").isin(*rules.excluded_brands)


def is_complaint(rules: Rules) -> Column:
    """Match reviews in the complaint category that staff marked as valid."""
    return col("is_valid_complaint") & (
        col("review_category") == rules.complaint_category
    )


def is_cancelled_by_store(rules: Rules) -> Column:
    """Match platform orders cancelled by the store for any reason."""
    return is_cancelled() & (col("cancel_proposer") == rules.store_proposer)


def is_store_fault(rules: Rules) -> Column:
    """Match platform orders cancelled by the store for a store-fault reason."""
    return is_cancelled_by_store(rules) & col("cancel_reason").isin(
        *rules.store_fault_reasons
    )


def is_unexcused_cancellation(rules: Rules) -> Column:
    """Match cancellations that differ from every excused (proposer, reason) pair.

    Nulls are treated as unknown, so a row that could be an excused pair does not match.
    """
    excused_conditions = [
        (col("cancel_proposer") == proposer) & (col("cancel_reason") == reason)
        for proposer, reason in rules.excused_cancellations
    ]
    return reduce(or_, excused_conditions, lit(False)).eqNullSafe(False)


def has_plausible_prep(rules: Rules) -> Column:
    """Match platform orders whose preparation time is within the plausible range.

    This excludes outliers caused by mis-taps and unclosed tickets.
    """
    return col("kitchen_preparation_duration").between(*rules.plausible_prep)
