"""Predict the probability that staff accept a warning review as a valid complaint.

The complaint rate excludes unlabelled reviews; this model estimates how many of them are valid.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    expr,
    isnotnull,
    lit,
    regexp_extract_all,
    struct,
)

from storekpi.functions.clock import start_of_day
from storekpi.models.convergence import ConvergenceError
from storekpi.rules import DEFAULT_HOLDOUT_FROM
from storekpi.sources.folders import materialize, create_scratch_folder
from storekpi.sources.literals import create_literal_table
from storekpi.sources.warehouse import Source, Warehouse

# Terms are hashed, so the model's size does not depend on the vocabulary.
_NUM_HASH_FEATURES = 1 << 15

# The ridge penalty, relative to the loss summed over all reviews.
_PENALTY = 3.0

# A run of letters or digits in any script, or a single symbol such as an emoji.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def complaint_validity_model(
    spark: SparkSession,
    source: Source,
    holdout_from: date = DEFAULT_HOLDOUT_FROM,
    model_folder: str | None = None,
    tolerance: float = 1e-6,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return the valid-complaint probability of each holdout, undated or unlabelled warning review.

    A logistic regression is trained on the tokens and rating of labelled warning reviews written
    before `holdout_from`. It is saved to `model_folder`, which must be new. The fit runs until its
    relative improvement is below `tolerance`, and raises `ConvergenceError` if it reaches
    `max_iterations` first.
    """
    warehouse = Warehouse.of(spark, source)
    is_before_holdout = col("first_at") < start_of_day(
        holdout_from, warehouse.rules.zone
    )
    is_training = (isnotnull("verdict") & is_before_holdout).eqNullSafe(True)
    reviews = materialize(get_warning_reviews(warehouse))

    model_folder = model_folder or f"{create_scratch_folder(spark, 'model')}/validity"
    _fit(reviews.where(is_training), tolerance, max_iterations).save(model_folder)
    return score_reviews(reviews.where(~is_training), model_folder)


def get_warning_reviews(warehouse: Warehouse) -> DataFrame:
    """Return one row per warning review with its `verdict`, earliest time `first_at` and `terms`.

    The verdict is true if any version was accepted. The terms are the distinct tokens of the
    latest version's full text, plus a token for its rating.
    """
    tokens = regexp_extract_all(
        expr("lower(ifnull(latest.review_text, ''))"), lit(_TOKEN_PATTERN), 0
    )
    rating = expr("array(concat_ws(' ', 'rated', string(latest.rating), 'stars'))")
    return (
        warehouse.table("reviews")
        .where(col("review_category") == warehouse.rules.complaint_category)
        .groupBy(col("id").alias("review_id"))
        .agg(
            F.max("is_valid_complaint").alias("verdict"),
            F.min("reviewed_at").alias("first_at"),
            F.max(struct("reviewed_at", "review_text", "rating")).alias("latest"),
        )
        .withColumn("terms", array_union(tokens, rating))
        .drop("latest")
    )


def score_reviews(reviews: DataFrame, model_folder: str) -> DataFrame:
    """Score rows from `get_warning_reviews` with a saved model."""
    scored = LogisticRegressionModel.load(model_folder).transform(
        _with_features(reviews)
    )
    probability = vector_to_array("probability")[1]
    return scored.select("review_id", "verdict", probability.alias("valid_probability"))


def _fit(
    training: DataFrame, tolerance: float, max_iterations: int
) -> LogisticRegressionModel:
    # Add one empty example per class so the fit is well defined even if a class is missing.
    prior_rows = [([], 0.0), ([], 1.0)]
    prior = create_literal_table(
        training.sparkSession, prior_rows, "terms array<string>, label double"
    )
    examples = training.selectExpr("terms", "double(verdict) AS label").union(
        prior.coalesce(1)
    )
    model = LogisticRegression(
        regParam=_PENALTY / examples.count(),
        standardization=False,
        tol=tolerance,
        maxIter=max_iterations,
    ).fit(_with_features(examples))
    if model.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"The review model did not converge in {max_iterations} iterations."
        )
    return model


def _with_features(reviews: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(reviews)
