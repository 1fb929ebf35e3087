"""Maintain an SCD Type 2 history of reviews to trace complaints that staff later withdrew."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lag, struct, when

from storekpi.functions.conditions import is_complaint
from storekpi.jobs.current_orders import DEFAULT_BATCH_CUTOFFS
from storekpi.rules import DEFAULT_RULES, Rules
from storekpi.sources.folders import materialize, create_scratch_folder
from storekpi.sources.keyed_table import KeyedTable
from storekpi.sources.warehouse import Source, Warehouse

# States with the same sync time are ordered by these columns, and the greatest is kept.
_STATE_COLUMNS = ["is_valid_complaint", "review_category", "reviewed_at", "store_id"]
_KEYS = ["review_id", "valid_from"]
_SCHEMA = """
    review_id bigint, version_number bigint, is_valid_complaint boolean, review_category string,
    reviewed_at timestamp, store_id bigint, valid_from timestamp, valid_to timestamp,
    withdrawn boolean
"""


class ReviewHistory:
    """The table under `<output>/review_history`, with one row per review and sync time.

    A row that repeats the previous state has a null version number. It is still stored because a
    late-arriving batch can insert a different state between the two.
    """

    def __init__(self, spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES):
        self._rules = rules
        self._table = KeyedTable(spark, f"{output}/review_history", _SCHEMA, _KEYS)

    def merge(self, batch: DataFrame) -> None:
        """Merge review rows in one idempotent upsert. Batches may arrive out of order."""
        states = batch.selectExpr(
            "id AS review_id", "synced_at AS valid_from", *_STATE_COLUMNS
        )
        incoming = materialize(_deduplicate_states(states))
        stored = materialize(
            self._table.read().join(incoming, "review_id", "left_semi")
        )
        history = self._versions(
            _deduplicate_states(stored.select(incoming.columns).union(incoming))
        )
        self._table.upsert(history.select(stored.columns).subtract(stored))

    def read(self) -> DataFrame:
        """Return review versions with validity intervals. `withdrawn` flags a complaint's end."""
        return self._table.read().where("version_number IS NOT NULL")

    def _versions(self, states: DataFrame) -> DataFrame:
        """Assign versions to state changes. Expects one row per review and sync time."""
        review_window = Window.partitionBy("review_id").orderBy("valid_from")
        lookahead_window = review_window.orderBy(desc("valid_from")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        state = struct(*_STATE_COLUMNS)
        is_change = col("begins")
        has_complaint = is_complaint(self._rules).eqNullSafe(True)
        return states.withColumns(
            {
                "begins": ~state.eqNullSafe(lag(state).over(review_window)),
                "withdrawn": lag(has_complaint, default=False).over(review_window)
                & ~has_complaint,
            }
        ).withColumns(
            {
                "version_number": when(
                    is_change, count_if(is_change).over(review_window)
                ),
                "valid_to": when(
                    is_change,
                    F.min(when(is_change, col("valid_from"))).over(lookahead_window),
                ),
            }
        )


def review_verdict_history(
    spark: SparkSession,
    source: Source,
    cutoffs: Sequence[datetime] = DEFAULT_BATCH_CUTOFFS,
) -> DataFrame:
    """Merge review batches in arrival order and return each version with its validity interval."""
    warehouse = Warehouse.of(spark, source)
    history = ReviewHistory(
        spark, create_scratch_folder(spark, "reviews"), warehouse.rules
    )
    for batch in warehouse.deliveries(cutoffs):
        history.merge(batch.table("reviews"))
    return history.read()


def _deduplicate_states(states: DataFrame) -> DataFrame:
    deduplicated = states.groupBy(*_KEYS).agg(
        F.max(struct(*_STATE_COLUMNS)).alias("state")
    )
    return deduplicated.select(*_KEYS, "state.*")
