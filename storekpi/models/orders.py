"""Predict order outcomes from features available when the order is placed.

Both models have a factor for the local hour, the store, the brand and the merchant, so an unseen
merchant is scored by its store and brand. Orders are aggregated by merchant and hour before
fitting, so only that aggregation scales with order volume.
"""

import math
from datetime import date
from statistics import geometric_mean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, ln

from storekpi.functions.clock import local_hour, start_of_day
from storekpi.functions.conditions import (
    has_plausible_prep,
    is_completed,
    is_delivery,
    is_store_fault,
)
from storekpi.models.factors import FactorModel
from storekpi.operators.joins import join_dimension
from storekpi.rules import DEFAULT_HOLDOUT_FROM
from storekpi.sources.folders import materialize, create_scratch_folder
from storekpi.sources.warehouse import Source, Warehouse

MERCHANT_FEATURES = ("store_id", "brand_id", "merchant_id")
ORDER_FEATURES = ("local_hour", *MERCHANT_FEATURES)

_ORDER_KEYS = ["external_id", "merchant_id", "ordered_at"]

# Prior weights: the order count at which a factor is shrunk halfway towards 1. Cancellations are
# rare, so they need a stronger prior.
_PREP_PRIOR_ORDERS = 10
_RISK_PRIOR_ORDERS = 200


def prep_time_model(
    spark: SparkSession,
    source: Source,
    holdout_from: date = DEFAULT_HOLDOUT_FROM,
    model_folder: str | None = None,
) -> DataFrame:
    """Return predicted and actual preparation times for delivery orders from `holdout_from` on.

    The model is trained on the log preparation time of earlier orders, so the long tail does not
    inflate its predictions. It is saved to `model_folder`, which must be new.
    """
    warehouse = Warehouse.of(spark, source)
    rules = warehouse.rules
    merchants = warehouse.dimension("merchants").where(is_delivery(rules))
    label = F.max("kitchen_preparation_duration").alias("actual_seconds")
    order_filter = is_completed() & has_plausible_prep(rules)
    training, holdout = _split_train_holdout(
        warehouse, order_filter, label, holdout_from
    )

    model = FactorModel(spark, model_folder or create_scratch_folder(spark, "model"))
    aggregates = _aggregate_examples(training, ln("actual_seconds"), merchants)
    log_midpoint = math.log(geometric_mean(rules.plausible_prep))
    model.fit(aggregates, ORDER_FEATURES, _PREP_PRIOR_ORDERS, prior_mean=log_midpoint)

    scored = _score_orders(warehouse, model, holdout, merchants)
    return scored.selectExpr(
        *_ORDER_KEYS, "actual_seconds", "exp(prediction) AS predicted_seconds"
    )


def cancellation_risk_model(
    spark: SparkSession,
    source: Source,
    holdout_from: date = DEFAULT_HOLDOUT_FROM,
    model_folder: str | None = None,
) -> DataFrame:
    """Return the store-fault cancellation risk and actual outcome per order from `holdout_from` on.

    The model is trained on earlier orders and saved to `model_folder`, which must be new.
    """
    warehouse = Warehouse.of(spark, source)
    merchants = warehouse.dimension("merchants")
    label = (count_if(is_store_fault(warehouse.rules)) > 0).alias("was_cancelled")
    training, holdout = _split_train_holdout(warehouse, lit(True), label, holdout_from)

    model = FactorModel(spark, model_folder or create_scratch_folder(spark, "model"))
    aggregates = _aggregate_examples(
        training, col("was_cancelled").cast("int"), merchants
    )
    model.fit(aggregates, ORDER_FEATURES, _RISK_PRIOR_ORDERS, prior_mean=0.5)

    scored = _score_orders(warehouse, model, holdout, merchants)
    return scored.selectExpr(
        *_ORDER_KEYS, "was_cancelled", "least(prediction, 1D) AS risk"
    )


def _split_train_holdout(
    warehouse: Warehouse, order_filter: Column, label: Column, holdout_from: date
) -> tuple[DataFrame, DataFrame]:
    """Return training and holdout sets, one row per order with `label` aggregated over versions."""
    zone = warehouse.rules.zone
    order_versions = warehouse.table("platform_orders").where(
        order_filter & isnotnull("external_id")
    )
    is_before_holdout = col("ordered_at") < start_of_day(holdout_from, zone)

    def build_examples(split_filter: Column) -> DataFrame:
        orders = order_versions.where(split_filter).groupBy(*_ORDER_KEYS).agg(label)
        return orders.withColumn("local_hour", local_hour("ordered_at", zone))

    return build_examples(is_before_holdout), build_examples(~is_before_holdout)


def _aggregate_examples(
    examples: DataFrame, target: Column, merchants: DataFrame
) -> DataFrame:
    return materialize(
        examples.groupBy("merchant_id", "local_hour")
        .agg(count("*").alias("examples"), F.sum(target).alias("total"))
        .join(merchants, "merchant_id")
    )


def _score_orders(
    warehouse: Warehouse, model: FactorModel, orders: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Score orders, precomputing merchant scores so they join only one potentially large table."""
    merchant_scores = model.predict(merchants, MERCHANT_FEATURES).select(
        "merchant_id", "prediction"
    )
    raw_orders = warehouse.table("platform_orders")
    raw_orders = raw_orders.withColumn(
        "local_hour", local_hour("ordered_at", warehouse.rules.zone)
    )
    scored = join_dimension(
        orders, materialize(merchant_scores), "merchant_id", raw=raw_orders
    )
    return model.adjust(scored, "local_hour", raw=raw_orders)
