"""A multiplicative model over categorical features, with coefficients stored as tables.

A prediction is the overall mean times one factor per feature. Store and merchant cardinality is
too high to broadcast a coefficient vector, so each feature's factors are stored as a Parquet
table, fitted with one aggregation and applied with one join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from storekpi.operators.joins import join_dimension


class FactorModel:
    """A model stored in `folder`. Features are bigint columns; null or unseen values get factor 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def fit(
        self,
        aggregates: DataFrame,
        features: Sequence[str],
        prior_weight: float,
        prior_mean: float,
    ) -> None:
        """Fit and save the model from rows of features, an `examples` count and a target `total`.

        Features are fitted sequentially, each correcting the predictions so far: a value's factor
        is its actual total divided by its predicted total. Both are smoothed with `prior_weight`
        pseudo-examples at the mean, which shrinks rare values towards 1. `prior_mean` adds one
        pseudo-example to the overall mean, keeping it positive when the data is empty or all zero.
        """
        mean = (zeroifnull(F.sum("total")) + prior_mean) / (
            zeroifnull(F.sum("examples")) + 1
        )
        aggregates.agg(mean.alias("mean")).write.parquet(f"{self._folder}/mean")

        mean = self._mean()
        prior = prior_weight * mean
        factor = (F.sum("total") + prior) / (expr("sum(examples * prediction)") + prior)
        scored = aggregates.withColumn("prediction", lit(mean))
        for feature in features:
            factors = scored.groupBy(feature).agg(factor.alias("factor"))
            factors.write.parquet(f"{self._folder}/{feature}")
            scored = self.adjust(scored, feature, raw=aggregates)

    def predict(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add a `prediction`: the saved mean times the saved factors of the given features."""
        scored = df.withColumn("prediction", lit(self._mean()))
        for feature in features:
            scored = self.adjust(scored, feature, raw=df)
        return scored

    def adjust(
        self, df: DataFrame, feature: str, raw: DataFrame | None = None
    ) -> DataFrame:
        """Multiply each `prediction` by a feature's factor. `raw` is passed to `join_dimension`."""
        reader = self._spark.read.schema(f"{feature} bigint, factor double")
        return (
            join_dimension(
                df, reader.parquet(f"{self._folder}/{feature}"), feature, "left", raw
            )
            .withColumn("prediction", expr("prediction * ifnull(factor, 1)"))
            .drop("factor")
        )

    def _mean(self) -> float:
        return (
            self._spark.read.schema("mean double")
            .parquet(f"{self._folder}/mean")
            .first()
            .mean
        )
