"""Cluster stores by their hourly order distribution.

Runs k-means on each store's 24 hourly shares. Clusters are initialized from each store's busiest
daypart instead of random centroids, so the result is deterministic and no worse than that baseline.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    broadcast,
    col,
    expr,
    lit,
    sqrt,
    transform,
    zip_with,
)

from storekpi.functions.clock import local_hour
from storekpi.models.convergence import ConvergenceError
from storekpi.plans.populations import completed_sales, filter_valid_references
from storekpi.sources.folders import materialize
from storekpi.sources.literals import literal_column, create_literal_table
from storekpi.sources.warehouse import Source, Warehouse

_HOURS_OF_DAY = range(24)

# Local hours of morning, midday, evening and night.
_DAYPARTS = (range(5, 11), range(11, 16), range(16, 22), (22, 23, 0, 1, 2, 3, 4))


def store_daypart_segments(
    spark: SparkSession, source: Source, min_orders: int = 30, max_steps: int = 1000
) -> DataFrame:
    """Return each store's segment, out of at most four, and its distance to the segment's centroid.

    Segments are numbered from 0 in the order of their lowest store id. Iterates until no store
    changes segment, and raises `ConvergenceError` if that takes more than `max_steps` iterations.
    """
    profiles = materialize(
        _build_store_profiles(Warehouse.of(spark, source), min_orders)
    )
    assignment = _busiest_daypart()
    clusters = _summarize_clusters(profiles, assignment, assignment)
    for _ in range(max_steps):
        previous_assignment = assignment
        assignment = _nearest_centroid([row.centre for row in clusters])
        clusters = _summarize_clusters(profiles, assignment, previous_assignment)
        if not any(row.moved for row in clusters):
            break
    else:
        raise ConvergenceError(
            f"Stores were still changing segment after {max_steps} steps."
        )

    clusters.sort(key=lambda row: row.first_store)
    segments = create_literal_table(
        spark,
        [(row.cluster, segment, row.centre) for segment, row in enumerate(clusters)],
        "cluster bigint, segment bigint, centre array<double>",
    )
    distance = sqrt(_squared_distance(col("centre")))
    return (
        profiles.withColumn("cluster", assignment)
        .join(broadcast(segments), "cluster")
        .select("store_id", "order_count", "segment", distance.alias("distance"))
    )


def _build_store_profiles(warehouse: Warehouse, min_orders: int) -> DataFrame:
    shares_sql = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in _HOURS_OF_DAY
    )
    profiles = (
        completed_sales(warehouse)
        .where("ordered_at IS NOT NULL")
        .withColumn("hour", local_hour("ordered_at", warehouse.rules.zone))
        .groupBy("store_id")
        .agg(expr("count(*) AS order_count"), expr(f"array({shares_sql}) AS profile"))
        .where(col("order_count") >= min_orders)
    )
    return filter_valid_references(warehouse, profiles, "stores")


def _summarize_clusters(
    profiles: DataFrame, assignment: Column, previous_assignment: Column
) -> list[Row]:
    """Collect each cluster's centroid, lowest store id and reassignment count, in cluster order."""
    # Round away floating-point differences from summation order to keep runs deterministic.
    centroid_sql = ", ".join(
        f"round(avg(profile[{hour}]), 12)" for hour in _HOURS_OF_DAY
    )
    clusters = (
        profiles.withColumns({"cluster": assignment, "previous": previous_assignment})
        .groupBy("cluster")
        .agg(
            expr(f"array({centroid_sql}) AS centre"),
            expr("min(store_id) AS first_store"),
            expr("count_if(cluster <> previous) AS moved"),
        )
    )
    return sorted(clusters.collect(), key=lambda row: row.cluster)


def _busiest_daypart() -> Column:
    # Compare order counts rather than fractional shares, so that ties are exact.
    shares = [" + ".join(f"profile[{hour}]" for hour in hours) for hours in _DAYPARTS]
    order_counts = array(*[expr(f"round(({share}) * order_count)") for share in shares])
    return array_position(order_counts, array_max(order_counts))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = transform(
        literal_column(centroids, "array<array<double>>"), _squared_distance
    )
    return array_position(distances, array_min(distances))


def _squared_distance(centre: Column) -> Column:
    differences = zip_with("profile", centre, lambda share, mean: share - mean)
    return aggregate(differences, lit(0.0), lambda acc, diff: acc + diff * diff)
