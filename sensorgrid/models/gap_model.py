"""Impute a sensor's missing values from the other sensors in its city."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.functions.times import hour_of_week, instant
from sensorgrid.models.common import (
    clamp,
    daily_fourier_features,
    fit_linear,
    from_model_scale,
    predict,
    save_and_evaluate,
    to_model_scale,
)
from sensorgrid.operators.networks import sensor_cities
from sensorgrid.runtime import materialize, resolve_output_folder, store
from sensorgrid.settings import DEFAULTS, FillSettings
from sensorgrid.sources.inputs import read_observed
from sensorgrid.sources.tables import read_table

_MAX_ANOMALY = 2.0
# Sum anomalies as integer millionths so that subtracting a sensor's own value leaves no floating-point residue.
_UNITS = 1_000_000


def _compute_sensor_medians(slots: DataFrame) -> DataFrame:
    """Compute each sensor's exact median over its slot means (at most 105,120 per year)."""
    return slots.groupBy("sensor").agg(
        *aliased_columns(baseline="median(observed)", training_slots="count(*)")
    )


def _fit_peer_regressions(train_df: DataFrame) -> DataFrame:
    """Regress each sensor on its peers. With little overlap the slope shrinks toward 0 and fleet-wide terms dominate."""
    slope = "regr_sxy(target, peers) / (regr_sxx(target, peers) + 1)"
    return train_df.groupBy("sensor").agg(
        *aliased_columns(slope=slope, offset=f"avg(target) - {slope} * avg(peers)")
    )


def _with_peer_anomalies(slots: DataFrame, sensor_medians: DataFrame) -> DataFrame:
    """Add ``target``, a slot's deviation from its sensor's median, and ``peers``, the other sensors' mean deviation.

    The peer mean is derived by subtracting the sensor's value from the city total, avoiding a pairwise self-join.
    """
    anomalies = (
        slots.join(sensor_medians, "sensor", "left")
        .select(
            "*",
            *aliased_columns(
                target=clamp(
                    f"{to_model_scale('observed')} - {to_model_scale('baseline')}",
                    _MAX_ANOMALY,
                )
            ),
        )
        .select("*", *aliased_columns(units=f"bigint(target * {_UNITS})"))
    )
    city_totals = anomalies.groupBy("city", "slot").agg(
        *aliased_columns(reporting="count(*)", rated="count(units)", total="sum(units)")
    )
    return anomalies.join(city_totals.where("reporting > 1"), ["city", "slot"]).select(
        "sensor",
        "ts",
        "observed",
        "baseline",
        "training_slots",
        "target",
        *aliased_columns(
            peers=f"coalesce(try_divide(total - units, rated - 1), 0) / {_UNITS}D",
            peer_count="rated - 1",
        ),
    )


def learned_gap_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    split: datetime,
    metric: str = "pm2_5",
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Train on the slots before ``split`` and predict each sensor's remaining slots from its peers in the city.

    The model consists of per-sensor medians, per-sensor regressions on the city's anomaly, and a fleet-wide
    regression that combines their output with the number of peers and the time of day. All three
    are saved under ``<output>/model``. The baseline is the sensor's training median.
    """
    output_dir = resolve_output_folder(spark, output)
    is_training = f"ts < {instant(split)}"
    cities = sensor_cities(read_table(spark, tables, "sensor_registry"))
    slots = materialize(
        read_observed(spark, tables, metric, settings).join(cities, "sensor"), "slots"
    )
    sensor_medians = store(
        _compute_sensor_medians(slots.where(is_training)), f"{output_dir}/model/levels"
    )
    anomalies = materialize(
        _with_peer_anomalies(slots, sensor_medians).where(
            f"training_slots >= {settings.min_shared_slots}"
        ),
        "peers",
    )
    coefficients = store(
        _fit_peer_regressions(anomalies.where(is_training)), f"{output_dir}/model/lines"
    )
    sensor_prediction = "coalesce(offset + slope * peers, 0)"
    features = {
        "own_line": sensor_prediction,
        "city_mean": "peers",
        "thin_support": f"{sensor_prediction} / (peer_count + 1)",
        **daily_fourier_features(hour_of_week("ts", settings.zone)),
    }
    features_df = anomalies.join(coefficients, "sensor", "left").select(
        "*", *aliased_columns(features)
    )
    model = fit_linear(
        features_df.where(is_training), features, f"{output_dir}/model/regression"
    )
    estimates = predict(model, features_df.where(f"NOT {is_training}")).select(
        "sensor",
        "ts",
        "observed",
        "baseline",
        *aliased_columns(
            predicted=from_model_scale(f"{to_model_scale('baseline')} + prediction")
        ),
    )
    return save_and_evaluate(estimates, output_dir, "learned_gap_model")
