"""Reference implementations of the reports on flat readings and fleet health."""

from datetime import timedelta

from tests.brute_force.basics import (
    CORE_METRICS,
    DAY,
    EXTENDED_METRICS,
    ORIGIN,
    SLOT,
    WINDOW,
    get_sensor_cities,
    finite_or_none,
    floor_to,
    group_by,
    has_value,
    is_late,
    drop_null_keys,
    known,
    run_length_encode,
    window_number,
)
from tests.brute_force.feeds import clean_records, unify_feeds
from tests.brute_force.filling import first_tier, find_value_runs


def extract_public_readings(tables, start, end):
    public_sensors = {
        row["sensor"]: row
        for row in tables.sensor_registry
        if row["is_public"] and None not in (row["city"], row["country"])
    }
    return [
        row
        | public_sensors[row["sensor"]]
        | {metric: finite_or_none(row[metric]) for metric in CORE_METRICS}
        for row in drop_null_keys(tables.readings)
        if row["sensor"] in public_sensors and start <= row["ts"] <= end
    ]


def ingest_summary(tables):
    return [
        {
            "batch_number": batch_number,
            "window_start": (
                ORIGIN + (batch_number - 1) * WINDOW if batch_number else None
            ),
            "window_end": ORIGIN + batch_number * WINDOW if batch_number else None,
            "records": len(rows),
            "distinct_ids": len({row["id"] for row in rows}),
            "sensors": len(known({row["sensor"] for row in rows})),
            "no_sensor_rows": sum(row["sensor"] is None for row in rows),
            "no_value_rows": sum(not has_value(row) for row in rows),
        }
        for (batch_number,), rows in group_by(
            tables.readings,
            lambda row: max(window_number(row["ts"]), 0) if row["ts"] else 0,
        ).items()
    ]


def late_arrival_loss(tables):
    return [
        {
            "sensor": sensor,
            "reading_count": len(rows),
            "late_readings": sum(map(is_late, rows)),
            "late_windows": len(
                {window_number(row["ts"]) for row in rows if is_late(row)}
            ),
            "lost_slots": sum(
                all(map(is_late, slot_rows))
                for slot_rows in group_by(
                    rows, lambda row: floor_to(row["ts"], SLOT)
                ).values()
            ),
            "max_delay_seconds": max(row["received_at"] - row["ts"] for row in rows)
            // timedelta(seconds=1),
        }
        for (sensor,), rows in group_by(
            drop_null_keys(tables.readings), "sensor"
        ).items()
    ]


def silent_sensors(tables, as_of):
    all_readings = drop_null_keys(
        tables.readings + clean_records(tables) + unify_feeds(tables)
    )
    readings_by_sensor = group_by(
        [
            row
            for row in all_readings
            if row["ts"] <= as_of and has_value(row, EXTENDED_METRICS)
        ],
        "sensor",
    )
    rows = []
    for entry in tables.sensor_registry:
        last_seen = max(
            (row["ts"] for row in readings_by_sensor[(entry["sensor"],)]), default=None
        )
        rows.append(
            entry
            | {
                "last_seen": last_seen,
                "status": (
                    "never_seen"
                    if last_seen is None
                    else "down" if as_of - last_seen > DAY else "live"
                ),
            }
        )
    return rows


def get_valid_reading_times(tables):
    return {
        sensor: sorted({row["ts"] for row in rows})
        for (sensor,), rows in group_by(
            filter(has_value, drop_null_keys(tables.readings)), "sensor"
        ).items()
    }


def network_blackouts(tables):
    city_by_sensor = get_sensor_cities(tables)
    times_by_sensor = get_valid_reading_times(tables)
    rows = []
    for (city,), sensors in group_by(
        times_by_sensor.keys() & city_by_sensor.keys(), city_by_sensor.get
    ).items():
        active_slots = sorted(
            {floor_to(ts, SLOT) for sensor in sensors for ts in times_by_sensor[sensor]}
        )
        for prev_ts, next_ts in zip(active_slots, active_slots[1:]):
            if (gap_slots := (next_ts - prev_ts) // SLOT - 1) > 6:
                affected_count = sum(
                    times_by_sensor[sensor][0] < prev_ts + SLOT
                    and times_by_sensor[sensor][-1] >= next_ts
                    for sensor in sensors
                )
                rows.append(
                    {
                        "city": city,
                        "first_ts": prev_ts + SLOT,
                        "last_ts": next_ts - SLOT,
                        "slots": gap_slots,
                        "sensors_affected": affected_count,
                    }
                )
    return rows


def stream_outage_alerts(tables):
    times_by_sensor = get_valid_reading_times(tables)
    max_event_time = max(
        (times[-1] for times in times_by_sensor.values()), default=None
    )
    return [
        {
            "sensor": sensor,
            "last_seen": last_seen,
            "resumed_at": resumed_at,
            "silent_minutes": ((resumed_at or max_event_time) - last_seen)
            // timedelta(minutes=1),
        }
        for sensor, times in times_by_sensor.items()
        for last_seen, resumed_at in zip(times, [*times[1:], None])
        if (resumed_at or max_event_time) - last_seen > DAY
    ]


def stream_sensor_status(tables):
    rows = []
    for metric in CORE_METRICS:
        for (sensor,), sensor_readings in group_by(
            [
                row
                for row in drop_null_keys(tables.readings)
                if finite_or_none(row[metric]) is not None
            ],
            "sensor",
        ).items():
            last_ts, _, latest_value = max(
                (row["ts"], row["id"], row[metric]) for row in sensor_readings
            )
            rows.append(
                {
                    "sensor": sensor,
                    "metric": metric,
                    "value_count": len(sensor_readings),
                    "first_ts": min(row["ts"] for row in sensor_readings),
                    "last_ts": last_ts,
                    "latest_value": latest_value,
                }
            )
    return rows


def metadata_history(tables):
    return [
        series[start]
        | {
            "version_no": version_no,
            "valid_from": series[start]["ts"],
            "slots": length,
            "valid_to": (
                series[start + length]["ts"] if start + length < len(series) else None
            ),
        }
        for series in first_tier(tables).values()
        for version_no, (_, start, length) in enumerate(
            run_length_encode(
                (row["location_id"], row["software_version"]) for row in series
            ),
            1,
        )
    ]


def stuck_value_runs(tables):
    return [
        run
        | {
            "stuck_value": run["value"],
            "observed_slots": sum(
                row["outcome", run["metric"]] == "raw" for row in run["rows"]
            ),
        }
        for run in find_value_runs(first_tier(tables))
        if run["value"] is not None and run["slots"] > 72
    ]
