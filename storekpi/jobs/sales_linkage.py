"""Link POS sales with a missing or malformed order code to their platform orders.

An *orphan* is a delivery sale whose code matches no platform order; an *unmatched order* has a code
that no sale references. They are a `code` match if their codes are equal ignoring outer spaces and
ASCII case, and otherwise a `time` match if ordered at the same store and channel within a few
minutes. Code matches rank equally and above time matches, which rank by smallest time gap. A pair
is linked only if it is the unique best match for both sides. Candidate pairs are never enumerated:
code matching uses counts, and time matching uses windows to look backward and forward.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    struct,
    translate,
    trim,
    unix_micros,
    when,
)

from storekpi.functions.clock import MINUTE, time_slot
from storekpi.functions.conditions import is_delivery, is_not_deleted
from storekpi.operators.joins import join_dimension
from storekpi.operators.totals import union_by_name
from storekpi.plans.servings import get_rows_with_order_code
from storekpi.sources.folders import materialize, replacing, create_scratch_folder
from storekpi.sources.warehouse import Source, Warehouse

_MATCH_KEYS = ["store_id", "channel_id", "ordered_at"]
_ORPHAN_KEYS = ["reference_external_id", *_MATCH_KEYS]
_SCHEMA = """
    reference_external_id string, store_id bigint, channel_id bigint, ordered_at timestamp,
    external_id string, outcome string, list string
"""


class SalesLinks:
    """Orphan sales under `<output>/sales_links`, split into a lookup table and a review list."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._folder = f"{output}/sales_links"

    def build(self, source: Source) -> None:
        """Relink all orphans, replacing both partitions only after the write succeeds."""
        orphans = link_orphans(Warehouse.of(self._spark, source))
        classified = orphans.withColumn(
            "list", expr("nvl2(external_id, 'linked', 'review')")
        )
        with replacing(self._spark, self._folder) as staging_dir:
            classified.write.parquet(staging_dir, partitionBy="list")

    def linked(self) -> DataFrame:
        """Return linked orphans with their order's `external_id` and the match type as `outcome`."""
        return self._read("linked")

    def for_review(self) -> DataFrame:
        """Return unlinked orphans: `ambiguous` if they have a candidate match, otherwise `none`."""
        return self._read("review")

    def _read(self, list_name: str) -> DataFrame:
        df = self._spark.read.schema(_SCHEMA).parquet(self._folder)
        return df.where(col("list") == list_name).drop("list")


def orphan_sales_linkage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivery sale without a matching order code, with its linked order if any."""
    links = SalesLinks(spark, create_scratch_folder(spark, "links"))
    links.build(source)
    return links.linked().union(links.for_review())


def link_orphans(warehouse: Warehouse, max_gap: int = 5 * MINUTE) -> DataFrame:
    """Return each distinct orphan with its `external_id` and `outcome`, ignoring voided sales."""
    sales = warehouse.table("salesorders").where(is_not_deleted())
    sales = sales.withColumn("external_id", col("reference_external_id"))
    orders = get_rows_with_order_code(warehouse, "platform_orders")

    def find_unmatched(df: DataFrame, other_df: DataFrame, *columns: str) -> DataFrame:
        unmatched = join_dimension(
            df, other_df.select("external_id").distinct(), "external_id", "left_anti"
        )
        normalized_code = translate(
            trim("external_id"), string.ascii_lowercase, string.ascii_uppercase
        )
        return materialize(
            unmatched.select(*columns, normalized_code.alias("tidy")).distinct()
        )

    orphans = find_unmatched(
        sales.where(is_delivery(warehouse.rules)), orders, *_ORPHAN_KEYS
    )
    orphans = orphans.withColumn("orphan", struct(*_ORPHAN_KEYS))
    unmatched_orders = find_unmatched(
        orders, sales, "external_id", "merchant_id", "ordered_at"
    )
    unmatched_orders = join_dimension(
        unmatched_orders, warehouse.dimension("merchants"), "merchant_id", "left"
    )
    candidates = union_by_name([orphans, unmatched_orders])

    code_matches = materialize(
        candidates.groupBy("tidy")
        .agg(count("orphan").alias("claims"), *_min_max_aggregates("external_id"))
        .where("tidy IS NOT NULL AND claims > 0 AND least_external_id IS NOT NULL")
        .withColumn(
            "is_unique", expr("claims = 1 AND least_external_id = most_external_id")
        )
        .selectExpr("tidy", "claims", "if(is_unique, least_external_id, NULL) AS alike")
    )
    neighbours = materialize(
        _find_neighbours(candidates.dropna(subset=_MATCH_KEYS), max_gap)
    )
    remaining_orders = unmatched_orders.join(code_matches, "tidy", "left_anti")
    nearest_matches = _find_nearest_match(
        orphans, "orphan", neighbours, "external_id"
    ).join(
        _find_nearest_match(
            remaining_orders, "external_id", neighbours, "orphan"
        ).withColumn("agreed", lit(True)),
        ["orphan", "external_id"],
        "left",
    )
    time_matches = nearest_matches.selectExpr(
        "orphan", "if(agreed, external_id, NULL) AS closest", "true AS near"
    )
    outcome = (
        when(isnotnull("alike"), "code")
        .when(isnotnull("claims"), "ambiguous")
        .when(isnotnull("closest"), "time")
        .when(col("near"), "ambiguous")
        .otherwise("none")
    )
    return (
        join_dimension(orphans, code_matches, "tidy", "left")
        .join(time_matches, "orphan", "left")
        .select(
            *_ORPHAN_KEYS,
            expr("nvl2(claims, alike, closest) external_id"),
            outcome.alias("outcome"),
        )
    )


def _min_max_aggregates(column: str) -> list[Column]:
    """Return min and max aggregates, which are equal exactly when there is one distinct value."""
    return [
        F.min(column).alias(f"least_{column}"),
        F.max(column).alias(f"most_{column}"),
    ]


def _find_neighbours(df: DataFrame, max_gap: int) -> DataFrame:
    """Find the nearest orphans and unmatched orders within `max_gap` before and after each time.

    Timestamps are bucketed by `max_gap`, and each bucket is sorted with only the two adjacent ones.
    """
    timeline = (
        df.groupBy(*_MATCH_KEYS)
        .agg(*_min_max_aggregates("orphan"), *_min_max_aggregates("external_id"))
        .withColumns(
            {
                "micros": unix_micros("ordered_at"),
                "own": time_slot("ordered_at", max_gap),
            }
        )
        .withColumn("slot", expr("explode(sequence(own - 1, own + 1))"))
    )
    bucket_window = Window.partitionBy("store_id", "channel_id", "slot")
    for column in ("orphan", "external_id"):
        candidate_expr = f"named_struct('at', micros, 'least', least_{column}, 'most', most_{column})"
        last_candidate = last(
            expr(f"nvl2(least_{column}, {candidate_expr}, NULL)"), ignorenulls=True
        )
        neighbours = [
            last_candidate.over(bucket_window.orderBy(direction("micros")))
            for direction in (asc, desc)
        ]
        gap_filter = (
            f"filter(sides, side -> abs(side.at - micros) <= {max_gap * 1_000_000})"
        )
        timeline = timeline.withColumn("sides", array(*neighbours)).withColumn(
            f"near_{column}", expr(gap_filter)
        )
    return timeline.where("slot = own").select(
        *_MATCH_KEYS, "near_orphan", "near_external_id"
    )


def _find_nearest_match(
    df: DataFrame, key: str, neighbours: DataFrame, match_column: str
) -> DataFrame:
    """Return the nearest `match_column` for each `key` with a candidate in range; null on a tie."""
    gap = "abs(side.at - unix_micros(ordered_at))"
    return (
        df.join(neighbours, _MATCH_KEYS)
        .withColumn("side", explode(f"near_{match_column}"))
        .groupBy(key)
        .agg(
            expr(f"min(struct({gap}, side.least)).least AS least"),
            expr(f"max(struct(-{gap}, side.most)).most AS most"),
        )
        .selectExpr(key, f"if(least = most, least, NULL) AS {match_column}")
    )
