"""Tests for the data quality checks against hand-computed results."""

import math
from datetime import datetime

from sensorgrid.plans import quality
from tests.brute_force.basics import DAY, LOCAL_TZ, SLOT
from tests.made_up import SECOND, START, reading
from tests.support import collect, write_tables

MIDNIGHT = datetime(2025, 7, 7, tzinfo=LOCAL_TZ)


def run_job_and_collect(job, spark, folder, readings, cities=None):
    registry = [
        {"sensor": sensor, "feed": "flat", "city": city}
        for sensor, city in (cities or {}).items()
    ]
    tables = write_tables(folder, readings=readings, sensor_registry=registry)
    return {tuple(row.values()) for row in collect(job(spark, tables.folder))}


def test_flags_implausible_values(spark, tmp_path):
    readings = [
        reading(
            1, START, humidity=100.0, temperature=-40.0, pm1=5.0, pm2_5=5.0, pm10=5.0
        ),
        reading(
            1,
            START + SLOT,
            humidity=100.1,
            temperature=math.nan,
            pm1=6.0,
            pm2_5=5.0,
            pm10=-1.0,
        ),
        reading(1, START + 2 * SLOT, humidity=250.0),
        reading(None, START, humidity=-5.0),
    ]
    assert run_job_and_collect(
        quality.implausible_readings, spark, tmp_path, readings
    ) == {
        (1, "humidity", "too_high", 2, START + SLOT, START + 2 * SLOT),
        (1, "temperature", "not_finite", 1, START + SLOT, START + SLOT),
        (1, "pm1", "above_coarser_dust", 1, START + SLOT, START + SLOT),
        (1, "pm10", "too_low", 1, START + SLOT, START + SLOT),
    }


def test_spike_detection_flags_dips_and_peaks_but_not_step_changes(spark, tmp_path):
    series = {
        (1, "pm2_5"): {0: 300, 1: 0, 2: 300},
        (2, "humidity"): {0: 40, 3: 100, 30: 40},
        (3, "temperature"): {0: 20, 1: 30, 2: 21},
        (4, "pm10"): {0: 20, 1: 30, 2: 21},
        (5, "pm2_5"): {0: 10, 1: 400, 2: 300, 3: 300},
        (6, "pm2_5"): {0: 900, 1: 10, 2: 10},
    }
    readings = [
        reading(sensor, START + slot * SLOT, **{metric: float(value)})
        for (sensor, metric), values in series.items()
        for slot, value in values.items()
    ]
    assert run_job_and_collect(quality.spike_slots, spark, tmp_path, readings) == {
        (1, START + SLOT, "pm2_5", 0, 300, 0),
        (2, START + 3 * SLOT, "humidity", 100, 60, 2 + 12),
        (3, START + SLOT, "temperature", 30, 9, 0),
    }


def test_drift_includes_short_series_and_sensors_without_peers(spark, tmp_path):
    levels_by_sensor = {
        1: [10, 12, 14],
        2: [10, 10, 10],
        3: [7],
        4: [5],
        5: [1, 2, 3],
        6: [1],
    }
    readings = [
        reading(sensor, MIDNIGHT + day * DAY, pm1=float(level))
        for sensor, daily_levels in levels_by_sensor.items()
        for day, level in enumerate(daily_levels)
    ]
    assert run_job_and_collect(
        quality.sensor_drift, spark, tmp_path, readings, dict(zip(range(1, 6), "AABBC"))
    ) == {
        ("A", 1, "pm1", 3, 2, 2),
        ("A", 2, "pm1", 3, -2, -2),
        ("B", 3, "pm1", 1, 2, None),
        ("B", 4, "pm1", 1, -2, None),
        ("C", 5, "pm1", 0, None, None),
        (None, 6, "pm1", 0, None, None),
    }


def test_reporting_cadence(spark, tmp_path):
    declared_rates = {0: "30", 60: "60", 120: "slow", 210: None, 3810: None}
    readings = [
        reading(1, START + offset * SECOND, sampling_rate=rate)
        for offset, rate in declared_rates.items()
    ]
    assert run_job_and_collect(
        quality.reporting_cadence,
        spark,
        tmp_path,
        [*readings, readings[1], reading(2, START)],
    ) == {
        (1, 4, 60, 3600, 60),
        (2, 0, None, None, None),
    }


def test_counts_guideline_exceedance_days(spark, tmp_path):
    """Day 1 exceeds the guideline, day 2 equals it, and day 3 exceeds it with 17 measured and 2 interpolated hours."""
    slots = [*range(2 * 288 + 60), *range(2 * 288 + 144, 3 * 288)]
    readings = [
        reading(1, MIDNIGHT + slot * SLOT, pm2_5=(16.0, 15.0, 20.0)[slot // 288])
        for slot in slots
    ]
    assert run_job_and_collect(
        quality.guideline_exceedances, spark, tmp_path, readings
    ) == {
        (1, "pm2_5", "2025-07", 3, 2, 1, 3, 2),
        (1, "pm10", "2025-07", 3, 0, 0, 0, 0),
    }
