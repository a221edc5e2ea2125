"""Fitting, saving and applying MLlib pipelines."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame

from ordermill.sources.scratch import cached


def fit_and_save(pipeline: Pipeline, training_df: DataFrame, model_dir: str) -> None:
    """Fit a pipeline and save it to a new directory; an existing model is never overwritten."""
    with cached(training_df):
        if training_df.isEmpty():
            raise ValueError("there is nothing to learn from before the cutoff")
        pipeline.fit(training_df).save(model_dir)


def apply_saved_model(model_dir: str, df: DataFrame) -> DataFrame:
    """Load a saved pipeline model and add its output columns to ``df``."""
    return PipelineModel.load(model_dir).transform(df)


def positive_probability() -> Column:
    """Return a binary classifier's probability for the positive class (label 1)."""
    return vector_to_array("probability")[1]
