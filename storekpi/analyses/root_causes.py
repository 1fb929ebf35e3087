"""Root cause analysis: find the dimension slices that best explain a chain-wide KPI regression.

Each KPI is a ratio of sums, and higher is worse. Given the previous month's ratio `r`, a slice's
*excess* is `numerator - r * denominator`, divided by the chain-wide denominator.
Its *contribution* is the month-over-month change in excess. For any partition of the data, the
contributions sum to the change in the KPI, so they capture both rate effects (a slice getting
worse) and mix effects (a poorly performing slice growing).
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    expr,
    lag,
    lit,
    max_by,
    struct,
)

from storekpi.analyses.kpi_cells import DIMENSIONS, build_kpi_cells
from storekpi.operators.totals import sum_by_key, union_by_name
from storekpi.plans.populations import filter_known_stores
from storekpi.plans.reports import WEEKLY_TABLES
from storekpi.sources.folders import materialize
from storekpi.sources.warehouse import Source, Warehouse

# A regression is a month in which a KPI got worse.
_REGRESSION_KEYS = ["kpi", "month_start"]

# A slice with one more condition must have a z-score higher by this factor to be preferred.
_CONDITION_PENALTY = 1.05


def kpi_drop_root_causes(
    spark: SparkSession,
    source: Source,
    causes: int = 3,
    max_conditions: int = 3,
    min_worsening: float = 0.01,
    min_share: float = 0.1,
    min_z_score: float = 2.0,
) -> DataFrame:
    """Return the slices that best explain each month-over-month regression in a chain-wide KPI.

    Evaluates all combinations of up to `max_conditions` dimensions (store, brand, channel, hour,
    item and reason); a null dimension means any value. A slice must explain at least `min_share`
    of the change. Slices are ranked by `z_score` (contribution divided by standard error), which
    is highest when a slice covers the whole cause and little else. Up to `causes` slices are
    returned per regression, with no conditions in common. Because of multiple comparisons, use
    the score for ranking only, not as evidence of statistical significance.
    """
    warehouse = Warehouse.of(spark, source).require(WEEKLY_TABLES)
    cells = filter_known_stores(warehouse, materialize(build_kpi_cells(warehouse)))
    regressions = broadcast(
        materialize(_find_kpi_regressions(warehouse, cells, min_worsening))
    )
    conditions = [
        concat(lit(f"{name}="), col(name).cast("string")) for name in DIMENSIONS
    ]
    contributions = _merge_minor_values(
        _compute_contributions(cells, regressions), regressions, min_share
    )
    candidates = materialize(
        _aggregate_slices(contributions, max_conditions)
        .join(regressions, _REGRESSION_KEYS)
        .withColumn("explained_share", expr("contribution / (value - previous_value)"))
        .withColumn("z_score", _z_score())
        .where((col("explained_share") >= min_share) & (col("z_score") >= min_z_score))
        .withColumn("conditions", array_compact(array(*conditions)))
    )
    return _select_top_unrelated_slices(candidates, causes).selectExpr(
        *_REGRESSION_KEYS,
        "previous_value",
        "value",
        "cause_rank",
        "array_join(conditions, ', ') AS slice",
        *DIMENSIONS,
        "contribution",
        "explained_share",
        "z_score",
    )


def _find_kpi_regressions(
    warehouse: Warehouse, cells: DataFrame, min_worsening: float
) -> DataFrame:
    """Return one row per KPI and calendar month whose relative increase exceeds `min_worsening`."""
    months = warehouse.table("reference_dates").selectExpr(
        "first_day_of_month AS month_start"
    )
    month_window = Window.partitionBy("kpi").orderBy("month_start")
    lag_cols = ("month_start", "value", "total", "unit_variance")
    return (
        cells.groupBy(*_REGRESSION_KEYS)
        .agg(
            expr("try_divide(sum(numerator), sum(denominator)) AS value"),
            expr("sum(denominator) AS total"),
            expr("try_divide(sum(squares), sum(denominator)) AS squares"),
            expr("try_divide(sum(products), sum(denominator)) AS products"),
        )
        .withColumn(
            "unit_variance", expr("squares - 2 * value * products + value * value")
        )
        .join(months, "month_start", "left_semi")
        .withColumns(
            {f"previous_{name}": lag(name).over(month_window) for name in lag_cols}
        )
        .where("previous_month_start = add_months(month_start, -1)")
        .where(expr("value - previous_value") > min_worsening * F.abs("previous_value"))
    )


def _compute_contributions(cells: DataFrame, regressions: DataFrame) -> DataFrame:
    """Compute each cell's contribution to a regression and its variance, for both months."""
    scale_factors = regressions.selectExpr(
        *_REGRESSION_KEYS,
        "previous_value AS r",
        """stack(2, month_start, 1 / total, unit_variance,
                    previous_month_start, -1 / previous_total, previous_unit_variance)
           AS (cell_month, scale, unit_variance)""",
    )
    return (
        cells.withColumnRenamed("month_start", "cell_month")
        .join(broadcast(scale_factors), ["kpi", "cell_month"])
        .selectExpr(
            *_REGRESSION_KEYS,
            *DIMENSIONS,
            "scale * (numerator - r * denominator) AS contribution",
            "scale * scale * (squares - 2 * r * products + r * r * denominator) AS variance",
            "scale * scale * unit_variance * denominator AS usual_variance",
        )
    )


def _merge_minor_values(
    contributions: DataFrame, regressions: DataFrame, min_share: float
) -> DataFrame:
    """Null out stores and items that cannot reach `min_share`, then merge their cells.

    The sum of a store's or item's positive contributions is an upper bound for any of its slices.
    This pruning is therefore lossless, and leaves few cells to combine in a large chain.
    """
    merged = contributions
    for name in ("store_id", "item_name"):
        major_values = (
            contributions.groupBy(*_REGRESSION_KEYS, name)
            .agg(expr("sum(greatest(contribution, 0)) AS most"))
            .join(regressions, _REGRESSION_KEYS)
            .where(col("most") >= min_share * expr("value - previous_value"))
            .selectExpr(*_REGRESSION_KEYS, name, "true AS is_major")
        )
        merged = (
            merged.join(materialize(major_values), [*_REGRESSION_KEYS, name], "left")
            .withColumn(name, expr(f"if(is_major, {name}, NULL)"))
            .drop("is_major")
        )
    return sum_by_key([*_REGRESSION_KEYS, *DIMENSIONS], merged)


def _aggregate_slices(contributions: DataFrame, max_conditions: int) -> DataFrame:
    """Sum contributions over every grouping set of up to `max_conditions` non-null dimensions."""
    dimension_bits = {name: 1 << position for position, name in enumerate(DIMENSIONS)}
    grouping_masks = [
        str(sum(selected_bits))
        for size in range(1, max_conditions + 1)
        for selected_bits in combinations(dimension_bits.values(), size)
    ]
    non_null_mask_sql = " + ".join(
        f"nvl2({name}, {bit}, 0)" for name, bit in dimension_bits.items()
    )
    exploded_cells = (
        contributions.selectExpr("*", f"{non_null_mask_sql} AS present")
        .selectExpr("*", f"explode(array({', '.join(grouping_masks)})) AS choice")
        .where("choice & present = choice")
        .selectExpr(
            *_REGRESSION_KEYS,
            *[
                f"if(choice & {bit} > 0, {name}, NULL) AS {name}"
                for name, bit in dimension_bits.items()
            ],
            "contribution",
            "variance",
            "usual_variance",
        )
    )
    return sum_by_key([*_REGRESSION_KEYS, *DIMENSIONS], exploded_cells)


def _z_score() -> Column:
    """Return a slice's contribution divided by its standard error.

    The slice's own variance prevents a few outliers from inflating the score. The expected
    variance for its size penalizes a slice that is broader than the cause. Cancellation reason
    slices have a zero denominator, so only their own variance is used.
    """
    variance_sql = "if(usual_variance > 0, (variance + usual_variance) / 2, variance)"
    return expr(f"try_divide(contribution, sqrt(greatest({variance_sql}, 0)))")


def _select_top_unrelated_slices(candidates: DataFrame, causes: int) -> DataFrame:
    """Greedily select the top-scoring slices per regression so that no two share a condition."""
    score = F.round(col("z_score") / F.pow(_CONDITION_PENALTY, F.size("conditions")), 6)
    slice_struct = struct(
        *[name for name in candidates.columns if name not in _REGRESSION_KEYS]
    )
    selected_slices = []
    for rank in range(1, causes + 1):
        best_slices = materialize(
            candidates.groupBy(*_REGRESSION_KEYS)
            .agg(max_by(slice_struct, struct(score, "conditions")).alias("best"))
            .select(
                *_REGRESSION_KEYS,
                "best.*",
                lit(rank).cast("bigint").alias("cause_rank"),
            )
        )
        selected_slices.append(best_slices)
        used_conditions = broadcast(
            best_slices.select(*_REGRESSION_KEYS, col("conditions").alias("taken"))
        )
        remaining = candidates.join(used_conditions, _REGRESSION_KEYS).where(
            "NOT arrays_overlap(conditions, taken)"
        )
        candidates = remaining.drop("taken")
    return union_by_name(selected_slices)
