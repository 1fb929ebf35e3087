"""Estimate store and brand effects on preparation time.

Preparation time is modelled as the overall mean plus a store effect plus a brand effect, with a
ridge penalty. Given the brand effects, each store's effect has a closed form. Substituting it
leaves one equation per brand, so the exact solution needs no iteration, and the data collected
to the driver does not grow with the number of stores.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, expr, struct

from storekpi.functions.conditions import has_plausible_prep, is_completed
from storekpi.plans.populations import (
    get_delivery_merchants,
    filter_valid_references,
    aggregate_merchant_orders,
)
from storekpi.sources.folders import materialize
from storekpi.sources.literals import create_literal_table
from storekpi.sources.warehouse import Source, Warehouse


def prep_time_store_brand_effects(
    spark: SparkSession, source: Source, penalty: float = 10.0
) -> DataFrame:
    """Return preparation time per store adjusted for brand, and per brand adjusted for store."""
    warehouse = Warehouse.of(spark, source)
    orders = warehouse.table("platform_orders").where(
        is_completed() & has_plausible_prep(warehouse.rules)
    )
    store_brand_totals = materialize(
        aggregate_merchant_orders(warehouse, orders)
        .join(
            filter_valid_references(
                warehouse, get_delivery_merchants(warehouse), "brands"
            ),
            "merchant_id",
        )
        .groupBy("store_id", "brand_id")
        .agg(
            F.sum("prep_count").alias("orders"), F.sum("prep_seconds").alias("seconds")
        )
    )
    mean, brand_rows = _solve_brand_effects(store_brand_totals, penalty)
    schema = "brand_id bigint, order_count bigint, adjusted_seconds double"
    brands = create_literal_table(spark, brand_rows, schema)

    residual_seconds = expr("sum(seconds - orders * adjusted_seconds)")
    stores = (
        store_brand_totals.join(broadcast(brands), "brand_id")
        .groupBy("store_id")
        .agg(
            F.sum("orders").alias("order_count"),
            (mean + residual_seconds / (F.sum("orders") + penalty)).alias(
                "adjusted_seconds"
            ),
        )
    )
    return _to_entity_rows(stores, "store").unionByName(
        _to_entity_rows(brands, "brand")
    )


def _solve_brand_effects(
    store_brand_totals: DataFrame, penalty: float
) -> tuple[float, list[tuple[int, int, float]]]:
    """Return the overall mean and an (id, order count, mean plus effect) tuple per brand."""
    terms = _compute_brand_coefficients(store_brand_totals, penalty).collect()
    if not terms:
        return 0.0, []
    brand_index = {
        brand: i for i, brand in enumerate(sorted({term.brand_id for term in terms}))
    }
    coupling = np.zeros((len(brand_index), len(brand_index)))
    orders, seconds, store_seconds = np.zeros((3, len(brand_index)))
    for term in terms:
        i = brand_index[term.brand_id]
        coupling[i, brand_index[term.other_id]] = term.coupling
        if term.brand_id == term.other_id:
            orders[i], seconds[i], store_seconds[i] = (
                term.orders,
                term.seconds,
                term.store_seconds,
            )

    mean = float(seconds.sum() / orders.sum())
    residuals = seconds - store_seconds - mean * (orders - coupling.sum(axis=1))
    effects = np.linalg.solve(np.diag(orders + penalty) - coupling, residuals)
    return mean, [
        (brand, int(orders[i]), mean + float(effects[i]))
        for brand, i in brand_index.items()
    ]


def _compute_brand_coefficients(
    store_brand_totals: DataFrame, penalty: float
) -> DataFrame:
    """Sum the brand equations' coefficients over stores, returning at most one row per brand pair.

    `pull` is the sensitivity of a store's effect to a change in one of its brands' effects.
    """
    return (
        store_brand_totals.groupBy("store_id")
        .agg(
            collect_list(struct("brand_id", "orders", "seconds")).alias("brands"),
            (F.sum("orders") + penalty).alias("store_weight"),
            F.sum("seconds").alias("store_seconds"),
        )
        .selectExpr("*", "inline(brands)")
        .selectExpr("*", "orders / store_weight AS pull", "explode(brands) AS other")
        .groupBy("brand_id", col("other.brand_id").alias("other_id"))
        .agg(
            expr("sum(pull * other.orders) AS coupling"),
            expr("sum(pull * store_seconds) AS store_seconds"),
            expr("sum(orders) AS orders"),
            expr("sum(seconds) AS seconds"),
        )
    )


def _to_entity_rows(df: DataFrame, kind: str) -> DataFrame:
    return df.selectExpr(
        f"'{kind}' AS entity_kind",
        f"{kind}_id AS entity_id",
        "order_count",
        "adjusted_seconds",
    )
