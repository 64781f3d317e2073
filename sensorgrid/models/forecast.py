"""Forecast each sensor one hour ahead from its own history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.functions.times import (
    HOUR_SECONDS,
    bucket,
    bucket_start,
    hour_of_day,
    instant,
)
from sensorgrid.models.common import (
    clamp,
    daily_fourier_features,
    fit_linear,
    from_model_scale,
    predict,
    save_and_evaluate,
    to_model_scale,
)
from sensorgrid.runtime import materialize, resolve_output_folder, store
from sensorgrid.settings import DEFAULTS, FillSettings
from sensorgrid.sources.inputs import read_observed

_MAX_STEP = 0.7


def _build_hourly_lags(slots: DataFrame) -> DataFrame:
    """Build lag features for each observed hour whose previous hour also has a value.

    Each hour is exploded into itself and the next two, which avoids sorting each sensor's history.
    """
    hourly_stats = slots.groupBy(
        "sensor", *aliased_columns(hour=bucket("ts", HOUR_SECONDS))
    ).agg(
        *aliased_columns(
            mean="avg(observed)",
            typical=to_model_scale("median(observed)"),
            latest=to_model_scale("max_by(observed, slot)"),
        )
    )

    def lag_expr(lag_hours: int, column: str) -> str:
        return f"max(IF(age = {lag_hours}, {column}, NULL))"

    return (
        hourly_stats.selectExpr("*", "explode(array(0, 1, 2)) AS age")
        .groupBy(
            "sensor",
            *aliased_columns(hour_start=bucket_start("hour + age", HOUR_SECONDS)),
        )
        .agg(
            *aliased_columns(
                observed=lag_expr(0, "mean"),
                baseline=lag_expr(1, "mean"),
                anchor=lag_expr(1, "typical"),
                latest=lag_expr(1, "latest"),
                earlier=lag_expr(2, "typical"),
            )
        )
        .where("observed IS NOT NULL AND baseline IS NOT NULL")
    )


def next_hour_forecast(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    split: datetime,
    metric: str = "pm2_5",
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Train on the hours before ``split`` and forecast each remaining hour from prior observations.

    The model predicts the change from the previous hour's median using the recent trend, the deviation
    from the sensor's usual level, and the sensor's average change at this time of day. It is
    saved under ``<output>/model``. The baseline is the previous hour's mean.
    """
    output_dir = resolve_output_folder(spark, output)
    is_training = f"hour_start < {instant(split)}"
    hourly_lags = _build_hourly_lags(
        read_observed(spark, tables, metric, settings)
    ).select(
        "*",
        *aliased_columns(
            day_hour=hour_of_day("hour_start", settings.zone),
            target=clamp(f"{to_model_scale('observed')} - anchor", _MAX_STEP),
        ),
    )
    hourly_lags = materialize(hourly_lags, "hours")
    seasonal_stats = (
        hourly_lags.where(is_training)
        .groupBy("sensor", "day_hour")
        .agg(
            *aliased_columns(
                steps="sum(target)", anchors="sum(anchor)", days="count(*)"
            )
        )
    )
    seasonal_stats = store(seasonal_stats, f"{output_dir}/model/habits")

    def leave_one_out(total: str, row_value: str) -> str:
        """Exclude a training row from its own seasonal total to prevent target leakage."""
        return f"({total} - IF({is_training}, {row_value}, 0))"

    num_other_days = leave_one_out("days", "1")
    mean_anchor = f"try_divide({leave_one_out('anchors', 'anchor')}, {num_other_days})"
    features = {
        "usual_step": f"{leave_one_out('steps', 'target')} / ({num_other_days} + 2)",
        "above_usual": clamp(f"anchor - {mean_anchor}", 2 * _MAX_STEP),
        "last_minutes": clamp("latest - anchor", _MAX_STEP / 2),
        "last_hours": clamp("anchor - earlier", _MAX_STEP),
        "skew": clamp(f"{to_model_scale('baseline')} - anchor", _MAX_STEP / 10),
    }
    features = {name: f"coalesce({value}, 0)" for name, value in features.items()}
    features |= daily_fourier_features("day_hour", harmonics=4)
    features_df = hourly_lags.join(
        seasonal_stats, ["sensor", "day_hour"], "left"
    ).select("*", *aliased_columns(features))
    model = fit_linear(
        features_df.where(is_training), features, f"{output_dir}/model/regression"
    )
    forecasts = predict(model, features_df.where(f"NOT {is_training}")).select(
        "sensor",
        "hour_start",
        "observed",
        "baseline",
        *aliased_columns(predicted=from_model_scale("anchor + prediction")),
    )
    return save_and_evaluate(forecasts, output_dir, "next_hour_forecast")
