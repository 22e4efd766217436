"""Predict the probability of a large error in the providers' consensus forecast."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import GROUP_HOUR
from gatecast.functions.measures import clip

# A miss is large if the absolute error exceeds the capacity divided by this value.
LARGE_MISS_DIVISOR = 10

# L2 regularization strength: RIDGE / 2 * sum(weights ** 2) is added to the mean log loss.
RIDGE = 0.001

PROBABILITIES_SCHEMA = (
    "id_fg bigint, ts_h timestamp, is_large boolean, probability double"
)


def build_examples(consensus: DataFrame) -> DataFrame:
    """Build hourly `is_large` labels and `features`: load factor, its square, relative spread."""
    load_factor = clip(F.expr("median_kwh / capacity"), 0.0, 1.0)
    spread = clip(F.expr("spread_kwh / capacity"), 0.0, 1.0)
    return consensus.select(
        *GROUP_HOUR,
        F.expr(
            f"{LARGE_MISS_DIVISOR} * abs(median_kwh - v_metered) > capacity AS is_large"
        ),
        array_to_vector(F.array(load_factor, load_factor * load_factor, spread)).alias(
            "features"
        ),
    )


def has_both_classes(train_df: DataFrame) -> bool:
    """Return whether the training data contains both positive and negative examples."""
    return train_df.select("is_large").distinct().count() == 2


def fit_classifier(
    train_df: DataFrame, max_passes: int = 1000
) -> LogisticRegressionModel:
    """Fit an L2-regularized logistic regression on the unscaled features.

    Raises ArithmeticError if training reaches `max_passes` iterations.
    """
    estimator = LogisticRegression(
        regParam=RIDGE, standardization=False, tol=0.0, maxIter=max_passes
    )
    classifier = estimator.fit(
        train_df.withColumn("label", F.col("is_large").cast("double"))
    )
    if classifier.summary.totalIterations >= max_passes:
        raise ArithmeticError(
            f"the regression has not converged after {max_passes} passes"
        )
    return classifier


def predict_probabilities(
    classifier: LogisticRegressionModel, examples: DataFrame
) -> DataFrame:
    """Return each example's label and predicted probability of a large miss."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return classifier.transform(examples).select(*GROUP_HOUR, "is_large", probability)
