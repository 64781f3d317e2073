"""Shared helpers for scaling values and for fitting and evaluating models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.runtime import materialize
from sensorgrid.sinks.reports import report_stats


def to_model_scale(value: str) -> str:
    """Apply asinh: concentrations vary multiplicatively, and this log-like scale also accepts zero and negatives."""
    return f"asinh({value})"


def from_model_scale(value: str) -> str:
    return f"sinh({clamp(value, 700)})"


def clamp(value: str, limit: float) -> str:
    """Clamp a value to ``[-limit, limit]`` so that outliers cannot dominate a fit. Nulls are preserved."""
    return f"(sign({value}) * least(abs({value}), {limit}D))"


def daily_fourier_features(hour: str, harmonics: int = 2) -> dict[str, str]:
    """Encode the time of day as sine and cosine features."""
    return {
        f"day_{trig_func}_{harmonic}": f"{trig_func}({hour} * {2 * math.pi * harmonic / 24}D)"
        for harmonic in range(1, harmonics + 1)
        for trig_func in ("sin", "cos")
    }


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], path: str
) -> PipelineModel | None:
    """Fit and save a ridge regression that predicts ``target``. Return None if the training set is empty."""
    if train_df.isEmpty():
        return None
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            LinearRegression(labelCol="target", solver="normal", regParam=1e-3),
        ]
    ).fit(train_df)
    model.save(path)
    return model


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column. Without a model it is 0, which each model interprets as its baseline."""
    return (
        df.select("*", *aliased_columns(prediction="0D"))
        if model is None
        else model.transform(df)
    )


def save_and_evaluate(
    predictions: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    """Materialize the predictions and report the mean absolute error of the model and the baseline."""
    predictions = materialize(predictions, "predictions")
    errors = predictions.agg(
        *aliased_columns(
            tested="count(observed)",
            model_mae="avg(abs(predicted - observed))",
            baseline_mae="avg(abs(baseline - observed))",
        )
    )
    report_stats(predictions.sparkSession, output_dir, name, **errors.first().asDict())
    return predictions
