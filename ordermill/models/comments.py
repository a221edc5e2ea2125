"""Predict low review scores from review text."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, trim

from ordermill.functions.scores import star_score
from ordermill.functions.times import utc_midnight
from ordermill.models.training import (
    apply_saved_model,
    fit_and_save,
    positive_probability,
)

LOW_SCORE_THRESHOLD = 2

# Feature hashing needs no vocabulary, so the model size is fixed and unseen words cause no errors.
_NUM_HASH_FEATURES = 1 << 16


def get_commented_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a message, adding the full ``text`` and, for valid scores, ``is_low``."""
    return reviews.filter(trim("review_comment_message") != "").withColumns(
        {
            "text": concat_ws(" ", "review_comment_title", "review_comment_message"),
            "is_low": (star_score() <= LOW_SCORE_THRESHOLD).cast("int"),
        }
    )


def is_training_example(cutoff: str) -> Column:
    """Return whether a commented review has a valid score and was created before the cutoff."""
    is_before_cutoff = col("review_creation_date") < utc_midnight(cutoff)
    return col("is_low").isNotNull() & is_before_cutoff.eqNullSafe(True)


def train_comment_model(comments: DataFrame, cutoff: str, model_dir: str) -> None:
    """Fit and save a logistic regression model on binary bag-of-words features."""
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}\p{So}]+"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            labelCol="is_low",
            regParam=0.005,
            standardization=False,
            maxIter=50,
            tol=1e-4,
        ),
    ]
    training_data = comments.filter(is_training_example(cutoff)).select(
        "text", "is_low"
    )
    fit_and_save(Pipeline(stages=stages), training_data, model_dir)


def score_comments(comments: DataFrame, model_dir: str) -> DataFrame:
    """Predict each commented review's ``low_probability`` from its text alone."""
    return apply_saved_model(model_dir, comments).select(
        "review_id",
        "order_id",
        "is_low",
        positive_probability().alias("low_probability"),
    )
