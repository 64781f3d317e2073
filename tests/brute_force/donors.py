"""Reference implementations of the Tier 2 (spatial fill) analyses and holdout error evaluation."""

import math
import statistics
from itertools import combinations, count

from tests.brute_force.basics import (
    CORE_METRICS,
    LOCAL_TZ,
    get_sensor_cities,
    group_by,
    mean,
    weekday_and_hour,
)
from tests.brute_force.filling import (
    REACH,
    iter_city_axis_cells,
    compare,
    copy_grid,
    compute_donor_fills,
    donors_of,
    eligible_cells,
    first_tier,
    compute_pair_stats,
    apply_fills,
    second_tier_fills,
    sensor_correlation,
    slot_means,
    values_by_time,
    correlation_weighted_mean,
)


def matrix_cells(tables):
    return list(iter_city_axis_cells(first_tier(tables), get_sensor_cities(tables)))


def sensor_matrix(tables):
    return [
        cells[0]
        | {
            "sensors": [cell["sensor"] for cell in cells],
            "cell_values": [cell["cell_value"] for cell in cells],
        }
        for cells in group_by(matrix_cells(tables), "city", "metric", "ts").values()
    ]


def measured_sensor_metrics(tables):
    return [
        (sensor, metric)
        for metric in CORE_METRICS
        for sensor, values in values_by_time(first_tier(tables), metric).items()
        if values
    ]


def select_donors(tables):
    donors = donors_of(sensor_correlation(tables))
    return [
        {
            "sensor": sensor,
            "metric": metric,
            "donors": sorted(pair["donor"] for pair in donors[sensor, metric]),
            "donor_count": len(donors[sensor, metric]),
            "best_r": max((pair["r"] for pair in donors[sensor, metric]), default=None),
        }
        for sensor, metric in measured_sensor_metrics(tables)
    ]


def donor_contributions(tables):
    return [
        fill
        | pair
        | {"weight": pair["r"] / sum(other["r"] for other in fill["present"])}
        for fill in second_tier_fills(tables)
        for pair in fill["present"]
    ]


def donor_threshold_sweep(tables):
    rows = []
    for metric in CORE_METRICS:
        cells = [cell for cell in eligible_cells(tables) if cell["metric"] == metric]
        for min_r_percent in (50, 60, 70, 80, 90):
            donors = donors_of(
                [
                    pair
                    for pair in sensor_correlation(tables)
                    if pair["metric"] == metric
                ],
                min_r_percent / 100,
            )
            rows.append(
                {
                    "metric": metric,
                    "min_r_percent": min_r_percent,
                    "donor_pairs": sum(map(len, donors.values())),
                    "eligible_cells": len(cells),
                    "filled_cells": len(
                        compute_donor_fills(first_tier(tables), cells, donors)
                    ),
                }
            )
    return rows


def donor_groups(tables):
    donors = donors_of(sensor_correlation(tables))
    rows = []
    for sensor, metric in measured_sensor_metrics(tables):
        hops, queue = {sensor: 0}, [sensor]
        for node in queue:
            for neighbour in (
                pair["donor"]
                for pair in donors[node, metric]
                if pair["donor"] not in hops
            ):
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
        rows.append(
            {
                "metric": metric,
                "sensor": sensor,
                "group_id": min(hops),
                "group_size": len(hops),
                "hops": hops[min(hops)],
            }
        )
    return rows


def cascade_spatial_fill(tables):
    grid = copy_grid(first_tier(tables))
    donors = donors_of(sensor_correlation(tables))
    rows = []
    unfilled_cells = {
        (cell["sensor"], cell["ts"], cell["metric"]): cell
        for cell in eligible_cells(tables)
    }
    for fill_round in count(1):
        fills = compute_donor_fills(grid, unfilled_cells.values(), donors)
        if not fills:
            return rows + [
                cell | {"fill_value": None, "fill_round": None}
                for cell in unfilled_cells.values()
            ]
        apply_fills(grid, fills)
        rows += [
            unfilled_cells.pop((fill["sensor"], fill["ts"], fill["metric"]))
            | fill
            | {"fill_round": fill_round}
            for fill in fills
        ]


def donor_calibration(tables):
    rows = []
    for pair in (
        pair
        for pairs in donors_of(sensor_correlation(tables)).values()
        for pair in pairs
    ):
        slope, intercept = statistics.linear_regression(pair["y"], pair["x"])
        rows.append(
            pair
            | {
                "slope": slope,
                "intercept": intercept,
                "rmse_before": math.sqrt(
                    mean((x - y) ** 2 for x, y in zip(pair["x"], pair["y"]))
                ),
                "rmse_after": math.sqrt(
                    mean(
                        (x - intercept - slope * y) ** 2
                        for x, y in zip(pair["x"], pair["y"])
                    )
                ),
            }
        )
    return rows


def calibrated_spatial_fill(tables):
    fits = {
        (fit["metric"], fit["sensor"], fit["donor"]): fit
        for fit in donor_calibration(tables)
    }

    def calibrate_donor_value(pair):
        fit = fits[pair["metric"], pair["sensor"], pair["donor"]]
        return fit["intercept"] + fit["slope"] * pair["donor_value"]

    return [
        fill
        | {
            "donor_count": len(fill["present"]),
            "plain_value": fill["fill_value"],
            "calibrated_value": correlation_weighted_mean(
                fill["present"], calibrate_donor_value
            ),
        }
        for fill in second_tier_fills(tables)
    ]


def sparse_grid(tables):
    return {
        sensor: sorted(rows, key=lambda row: row["ts"])
        for (sensor,), rows in group_by(slot_means(tables), "sensor").items()
    }


def stream_donor_correlation(tables):
    return [
        pair | {"is_donor": pair["r"] is not None and pair["r"] >= 0.7}
        for pair in compute_pair_stats(
            sparse_grid(tables), get_sensor_cities(tables), ("pm2_5",), flat_within=1e-9
        )
        if pair["sensor"] < pair["donor"] and pair["shared_slots"] >= 100
    ]


def cross_city_pairs(tables):
    """Return every pair the approximate search may find. ``is_owed`` flags those with enough overlap to be expected."""
    city_by_sensor = get_sensor_cities(tables)
    series_by_sensor = values_by_time(first_tier(tables), "pm2_5")
    pairs = []
    for sensor, donor in combinations(sorted(series_by_sensor), 2):
        if sensor not in city_by_sensor or city_by_sensor[sensor] != city_by_sensor.get(
            donor
        ):
            pair = compare(series_by_sensor[sensor], series_by_sensor[donor])
            if pair["r"] is not None and pair["r"] >= 0.7:
                pairs.append(
                    pair
                    | {
                        "sensor": sensor,
                        "donor": donor,
                        "is_owed": 2 * pair["shared_slots"]
                        >= max(
                            len(series_by_sensor[sensor]), len(series_by_sensor[donor])
                        ),
                    }
                )
    return pairs


def tier_holdout_errors(tables):
    donors = donors_of(sensor_correlation(tables))
    rows = []
    for metric in CORE_METRICS:
        errors_by_method = {"interpolated": [], "spatial": [], "climatology": []}
        series_by_sensor = values_by_time(sparse_grid(tables), metric)
        for sensor, series in series_by_sensor.items():
            timestamps = list(series)
            for prev_ts, ts, next_ts in zip(timestamps, timestamps[1:], timestamps[2:]):
                if max(ts - prev_ts, next_ts - ts) <= REACH:
                    errors_by_method["interpolated"].append(
                        series[prev_ts]
                        + (series[next_ts] - series[prev_ts])
                        * ((ts - prev_ts) / (next_ts - prev_ts))
                        - series[ts]
                    )
            for ts in timestamps:
                if available_donors := [
                    pair
                    for pair in donors[sensor, metric]
                    if ts in series_by_sensor[pair["donor"]]
                ]:
                    errors_by_method["spatial"].append(
                        correlation_weighted_mean(
                            available_donors,
                            lambda pair, ts=ts: series_by_sensor[pair["donor"]][ts],
                        )
                        - series[ts]
                    )
            for hour_timestamps in group_by(
                timestamps, lambda ts: weekday_and_hour({"ts": ts})
            ).values():
                for holdout_timestamps in group_by(
                    hour_timestamps, lambda ts: ts.astimezone(LOCAL_TZ).date()
                ).values():
                    if training_values := [
                        series[ts]
                        for ts in hour_timestamps
                        if ts not in holdout_timestamps
                    ]:
                        errors_by_method["climatology"] += [
                            statistics.median(training_values) - series[ts]
                            for ts in holdout_timestamps
                        ]
        rows += [
            {
                "metric": metric,
                "method": method,
                "cells": len(errors),
                "bias": mean(errors),
                "mae": mean(map(abs, errors)),
                "rmse": math.sqrt(mean(e * e for e in errors)),
            }
            for method, errors in errors_by_method.items()
            if errors
        ]
    return rows
