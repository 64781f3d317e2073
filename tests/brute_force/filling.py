"""Reference implementations of the time grid, the four gap-filling tiers and their reports.

A grid is a dict mapping each sensor to its rows in timestamp order.
"""

import statistics
from bisect import bisect
from collections import defaultdict
from datetime import timedelta
from functools import cache
from itertools import permutations

from tests.brute_force.basics import (
    CORE_METRICS,
    DAY,
    LOCAL_TZ,
    METADATA,
    SLOT,
    get_sensor_cities,
    finite_or_none,
    floor_to,
    group_by,
    has_value,
    is_late,
    drop_null_keys,
    known,
    mean,
    round_to_digits,
    run_length_encode,
    weekday_and_hour,
)

REACH = timedelta(minutes=30)
DONOR_LIMIT = timedelta(minutes=360)


def flatten_grid(grid):
    return [row for series in grid.values() for row in series]


def copy_grid(grid):
    return {sensor: [dict(row) for row in series] for sensor, series in grid.items()}


def compute_slot_means(readings, metrics=CORE_METRICS, step=SLOT):
    rows = []
    for (sensor, ts), group in group_by(
        drop_null_keys(readings), "sensor", lambda row: floor_to(row["ts"], step)
    ).items():
        row = {"sensor": sensor, "ts": ts, "reading_count": len(group)}
        row |= {
            metric: mean(finite_or_none(reading[metric]) for reading in group)
            for metric in metrics
        }
        for name in METADATA:
            candidates = [
                (
                    reading["ts"],
                    reading["id"] is None,
                    reading["id"] or 0,
                    reading[name],
                )
                for reading in group
                if reading[name] is not None
            ]
            row[name] = min(candidates)[-1] if candidates else None
        rows.append(row | {"has_raw": has_value(row, metrics)})
    return rows


def build_dense_grid(readings, metrics=CORE_METRICS, step=SLOT):
    grid = {}
    for (sensor,), slots in group_by(
        compute_slot_means(readings, metrics, step), "sensor"
    ).items():
        rows_by_ts = {row["ts"]: row for row in slots}
        first_ts, last_ts = min(rows_by_ts), max(rows_by_ts)
        empty_row = dict.fromkeys(metrics + METADATA) | {
            "sensor": sensor,
            "has_raw": False,
        }
        series = [
            rows_by_ts.get(ts, empty_row | {"ts": ts})
            for ts in (
                first_ts + n * step for n in range((last_ts - first_ts) // step + 1)
            )
        ]
        for ordered_rows in (series, series[::-1]):
            for prev_row, row in zip(ordered_rows, ordered_rows[1:]):
                row.update(
                    {name: prev_row[name] for name in METADATA if row[name] is None}
                )
        grid[sensor] = series
    return grid


def interpolated(readings, metrics=CORE_METRICS, step=SLOT, whole_gaps=False):
    grid = build_dense_grid(readings, metrics, step)
    limit_slots = REACH // step
    for series in grid.values():
        for metric in metrics:
            values = [row[metric] for row in series]
            non_null_indices = [
                index for index, value in enumerate(values) if value is not None
            ]
            for index, row in enumerate(series):
                value, outcome = values[index], "raw"
                if value is None:
                    next_pos = bisect(non_null_indices, index)
                    endpoints = non_null_indices[max(next_pos - 1, 0) : next_pos + 1]
                    gap_slots = (
                        (
                            non_null_indices[next_pos]
                            if next_pos < len(non_null_indices)
                            else len(series)
                        )
                        - (non_null_indices[next_pos - 1] if next_pos else -1)
                        - 1
                    )
                    if (
                        not endpoints
                        or (
                            gap_slots
                            if whole_gaps
                            else min(abs(endpoint - index) for endpoint in endpoints)
                        )
                        > limit_slots
                    ):
                        outcome = "unfilled"
                    else:
                        weight = (
                            (index - endpoints[0]) / (endpoints[-1] - endpoints[0])
                            if len(endpoints) == 2
                            else 0
                        )
                        value, outcome = (
                            values[endpoints[0]] * (1 - weight)
                            + values[endpoints[-1]] * weight,
                            "interpolated",
                        )
                row[metric], row["outcome", metric] = round_to_digits(value, 2), outcome
        for row in series:
            row["data_source"] = (
                "raw"
                if row["has_raw"]
                else "interpolated" if has_value(row, metrics) else "sensor_down"
            )
            row["timestamp_utc"] = f"{row['ts']:%Y-%m-%dT%H:%M:%SZ}"
    return grid


def values_by_time(grid, metric):
    return {
        sensor: {row["ts"]: row[metric] for row in series if row[metric] is not None}
        for sensor, series in grid.items()
    }


def compare(own, other, flat_within=0.0):
    shared_timestamps = sorted(own.keys() & other.keys())
    x = [own[ts] for ts in shared_timestamps]
    y = [other[ts] for ts in shared_timestamps]
    can_correlate = (
        len(shared_timestamps) >= 100
        and min(max(x) - min(x), max(y) - min(y)) > flat_within
    )
    return {
        "shared_slots": len(shared_timestamps),
        "r": statistics.correlation(x, y) if can_correlate else None,
        "x": x,
        "y": y,
    }


def compute_pair_stats(grid, city_by_sensor, metrics=CORE_METRICS, flat_within=0.0):
    pairs = []
    for metric in metrics:
        values = values_by_time(grid, metric)
        for (city,), sensors in group_by(
            [sensor for sensor in grid if sensor in city_by_sensor], city_by_sensor.get
        ).items():
            for sensor, donor in permutations(sensors, 2):
                pairs.append(
                    {"city": city, "metric": metric, "sensor": sensor, "donor": donor}
                    | compare(values[sensor], values[donor], flat_within)
                )
    return [pair for pair in pairs if pair["shared_slots"]]


def donors_of(pairs, min_correlation=0.7):
    return group_by(
        [
            pair
            for pair in pairs
            if pair["r"] is not None and pair["r"] >= min_correlation
        ],
        "sensor",
        "metric",
    )


def iter_city_axis_cells(grid, city_by_sensor, metrics=CORE_METRICS, unmeasured=False):
    for metric in metrics:
        values = values_by_time(grid, metric)
        for (city,), sensors in group_by(
            [
                sensor
                for sensor in sorted(grid)
                if sensor in city_by_sensor and (values[sensor] or unmeasured)
            ],
            city_by_sensor.get,
        ).items():
            time_axis = sorted({ts for sensor in sensors for ts in values[sensor]})
            for sensor in sensors:
                for is_present, start, length in run_length_encode(
                    ts in values[sensor] for ts in time_axis
                ):
                    for ts in time_axis[start : start + length]:
                        yield {
                            "city": city,
                            "metric": metric,
                            "ts": ts,
                            "sensor": sensor,
                            "cell_value": values[sensor].get(ts),
                            "run_slots": 0 if is_present else length,
                        }


def get_spatial_fill_candidates(
    grid, city_by_sensor, metrics=CORE_METRICS, step=SLOT, unmeasured=False
):
    return [
        cell
        for cell in iter_city_axis_cells(grid, city_by_sensor, metrics, unmeasured)
        if REACH // step < cell["run_slots"] <= DONOR_LIMIT // step
        and grid[cell["sensor"]][0]["ts"]
        <= cell["ts"]
        <= grid[cell["sensor"]][-1]["ts"]
    ]


def get_row_at(grid, sensor, ts, step=SLOT):
    series = grid.get(sensor)
    return (
        series[(ts - series[0]["ts"]) // step]
        if series and series[0]["ts"] <= ts <= series[-1]["ts"]
        else {}
    )


def correlation_weighted_mean(pairs, value=lambda pair: pair["donor_value"]):
    return sum(pair["r"] * value(pair) for pair in pairs) / sum(
        pair["r"] for pair in pairs
    )


def compute_donor_fills(grid, cells, donors, step=SLOT):
    fills = []
    for cell in cells:
        donor_rows = [
            (pair, get_row_at(grid, pair["donor"], cell["ts"], step))
            for pair in donors[cell["sensor"], cell["metric"]]
        ]
        available_donors = [
            pair
            | {
                "donor_value": row[cell["metric"]],
                "donor_observed": row["outcome", cell["metric"]] == "raw",
            }
            for pair, row in donor_rows
            if row.get(cell["metric"]) is not None
        ]
        if available_donors:
            fills.append(
                cell
                | {
                    "fill_value": round_to_digits(
                        correlation_weighted_mean(available_donors), 2
                    ),
                    "present": available_donors,
                }
            )
    return fills


def apply_fills(grid, fills, step=SLOT):
    for fill in fills:
        metric = fill["metric"]
        get_row_at(grid, fill["sensor"], fill["ts"], step).update(
            {
                metric: fill["fill_value"],
                ("outcome", metric): "spatial",
                "data_source": "spatial",
            }
        )
    return grid


def compute_climatology(grid, metrics=CORE_METRICS):
    climatology = defaultdict(list)
    for (sensor, weekday_hour), rows in group_by(
        flatten_grid(grid), "sensor", weekday_and_hour
    ).items():
        for metric in metrics:
            climatology[sensor, metric, weekday_hour] = known(
                row[metric] for row in rows
            )
    return climatology


def finalize_grid(
    grid, climatology, metrics=CORE_METRICS, step=SLOT, skip_unmeasured=False
):
    for sensor, series in grid.items():
        for metric in metrics:
            for is_null, start, length in list(
                run_length_encode(row[metric] is None for row in series)
            ):
                if not is_null or (skip_unmeasured and length == len(series)):
                    continue
                for row in series[start : start + length]:
                    if length > DAY // step:
                        row["data_source"] = row["outcome", metric] = "sensor_down"
                    elif values := climatology[sensor, metric, weekday_and_hour(row)]:
                        row[metric] = statistics.median(values)
                        row["data_source"] = row["outcome", metric] = "climatology"
    return grid


def filled(
    readings,
    city_by_sensor,
    metrics=CORE_METRICS,
    step=SLOT,
    skip_unmeasured=False,
    history=None,
):
    grid = interpolated(readings, metrics, step)
    training_grid = grid if history is None else history
    donors = donors_of(compute_pair_stats(training_grid, city_by_sensor, metrics))
    cells = get_spatial_fill_candidates(
        grid, city_by_sensor, metrics, step, unmeasured=history is not None
    )
    apply_fills(grid, compute_donor_fills(grid, cells, donors, step), step)
    return flatten_grid(
        finalize_grid(
            grid,
            compute_climatology(training_grid, metrics),
            metrics,
            step,
            skip_unmeasured,
        )
    )


@cache
def first_tier(tables):
    return interpolated(tables.readings)


@cache
def eligible_cells(tables):
    return get_spatial_fill_candidates(first_tier(tables), get_sensor_cities(tables))


@cache
def sensor_correlation(tables):
    return compute_pair_stats(first_tier(tables), get_sensor_cities(tables))


@cache
def second_tier_fills(tables):
    return compute_donor_fills(
        first_tier(tables),
        eligible_cells(tables),
        donors_of(sensor_correlation(tables)),
    )


@cache
def second_tier(tables):
    return apply_fills(copy_grid(first_tier(tables)), second_tier_fills(tables))


@cache
def slot_means(tables):
    return compute_slot_means(tables.readings)


def stream_slot_means(tables):
    return compute_slot_means(
        row for row in drop_null_keys(tables.readings) if not is_late(row)
    )


def densify_grid(tables):
    return flatten_grid(build_dense_grid(tables.readings))


def resample_grid(tables):
    return flatten_grid(first_tier(tables))


def stream_resample(tables):
    return resample_grid(tables)


def interpolate_whole_gaps(tables):
    return flatten_grid(interpolated(tables.readings, whole_gaps=True))


def find_value_runs(grid):
    """Yield each run of consecutive equal values, including nulls, per sensor and metric."""
    for sensor, series in grid.items():
        for metric in CORE_METRICS:
            for value, start, length in run_length_encode(
                row[metric] for row in series
            ):
                rows = series[start : start + length]
                yield {
                    "sensor": sensor,
                    "metric": metric,
                    "first_ts": rows[0]["ts"],
                    "last_ts": rows[-1]["ts"],
                    "slots": length,
                    "value": value,
                    "rows": rows,
                }


def gap_runs(tables):
    gaps = [run for run in find_value_runs(first_tier(tables)) if run["value"] is None]
    return [
        gap
        | {
            "gap_no": gap_no,
            "spatial_eligible": 7 <= gap["slots"] <= 72,
            "climatology_eligible": gap["slots"] <= 288,
            "is_outage": gap["slots"] > 288,
        }
        for series_gaps in group_by(gaps, "sensor", "metric").values()
        for gap_no, gap in enumerate(series_gaps, 1)
    ]


def gap_lengths(tables):
    lengths = {
        (gap["sensor"], row["ts"], gap["metric"]): gap["slots"]
        for gap in gap_runs(tables)
        for row in gap["rows"]
    }
    return [
        row
        | {
            f"{metric}_gap_slots": lengths.get((row["sensor"], row["ts"], metric), 0)
            for metric in CORE_METRICS
        }
        for row in resample_grid(tables)
    ]


def sensor_coverage(tables):
    labels = {
        "raw_slots": "raw",
        "interpolated_slots": "interpolated",
        "missing_slots": "sensor_down",
    }
    return [
        {
            "sensor": sensor,
            "first_ts": series[0]["ts"],
            "last_ts": series[-1]["ts"],
            "total_slots": len(series),
        }
        | {
            name: sum(row["data_source"] == label for row in series)
            for name, label in labels.items()
        }
        for sensor, series in first_tier(tables).items()
    ]


def climatology_profile(tables):
    return [
        {
            "sensor": sensor,
            "metric": metric,
            "local_weekday": weekday,
            "local_hour": hour,
            "slots": len(values),
            "median_value": statistics.median(values),
        }
        for (sensor, metric, (weekday, hour)), values in compute_climatology(
            first_tier(tables)
        ).items()
        if values
    ]


def spatial_fill(tables):
    return flatten_grid(second_tier(tables))


def climatology_fill(tables):
    return filled(tables.readings, {})


@cache
def fill_readings(tables):
    return filled(tables.readings, get_sensor_cities(tables))


def fill_quarter_hours(tables):
    return filled(
        tables.readings, get_sensor_cities(tables), step=3 * SLOT, skip_unmeasured=True
    )


def fill_from_history(tables, split):
    readings = drop_null_keys(tables.readings)
    history = interpolated([row for row in readings if row["ts"] < split])
    return filled(
        [row for row in readings if row["ts"] >= split],
        get_sensor_cities(tables),
        history=history,
    )


def flag_outages(tables):
    grid = second_tier(tables)

    def classify_outage(run):
        if run["slots"] == len(grid[run["sensor"]]):
            return "never_measured"
        return "channel" if any(map(has_value, run["rows"])) else "whole_sensor"

    return [
        run | {"kind": classify_outage(run)}
        for run in find_value_runs(grid)
        if run["value"] is None and run["slots"] > 288
    ]


def cell_provenance(tables):
    return [
        {
            "sensor": row["sensor"],
            "ts": row["ts"],
            "metric": metric,
            "cell_value": row[metric],
            "outcome": row["outcome", metric],
            "data_source": row["data_source"],
        }
        for row in fill_readings(tables)
        for metric in CORE_METRICS
    ]


def fill_summary(tables):
    return [
        {
            "metric": metric,
            "outcome": outcome,
            "cells": len(cells),
            "sensors": len({cell["sensor"] for cell in cells}),
            "other_label_cells": sum(cell["data_source"] != outcome for cell in cells),
        }
        for (metric, outcome), cells in group_by(
            cell_provenance(tables), "metric", "outcome"
        ).items()
    ]


def city_daily_means(tables):
    city_by_sensor = get_sensor_cities(tables)
    rows = []
    daily_groups = group_by(
        cell_provenance(tables),
        lambda cell: city_by_sensor.get(cell["sensor"]),
        "metric",
        lambda cell: cell["ts"].astimezone(LOCAL_TZ).date(),
    )
    for (city, metric, day), cells in daily_groups.items():
        values = known(cell["cell_value"] for cell in cells)
        raw_values = [cell["cell_value"] for cell in cells if cell["outcome"] == "raw"]
        if city is not None:
            rows.append(
                {
                    "city": city,
                    "metric": metric,
                    "local_date": day,
                    "cells": len(cells),
                    "known_cells": len(values),
                    "raw_cells": len(raw_values),
                    "filled_mean": mean(values),
                    "raw_mean": mean(raw_values),
                }
            )
    return rows
