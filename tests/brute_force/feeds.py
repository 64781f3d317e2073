"""Reference implementations of the feed readers and feed audits."""

import csv
import json
import math
import re
from functools import cache

from tests.brute_force.basics import (
    CORE_METRICS,
    EXTENDED_METRICS,
    HOUR,
    LOCAL_TZ,
    METADATA,
    ORIGIN,
    get_sensor_cities,
    finite_or_none,
    floor_to,
    group_by,
    known,
    mean,
    number,
    parse_time,
    round_to_digits,
    run_length_encode,
    whole,
)

VALUE_TYPES = {
    "P0": "pm1",
    "P1": "pm10",
    "P2": "pm2_5",
    "humidity": "humidity",
    "temperature": "temperature",
}
STATION_HEADER_TO_METRIC = {
    name: name.lower()
    for name in "PM2_5 PM10 TEMPERATURE HUMIDITY NO2 O3 SO2 CO NOX TSP".split()
}
STATION_HEADER_TO_METRIC |= {
    "PIDVOC": "voc",
    "WINDSPEED": "wind_speed",
    "WINDDIRECTION": "wind_direction",
}


def as_dict(value):
    return value if isinstance(value, dict) else {}


def as_list(value):
    return value if isinstance(value, list) else []


def as_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def parse_json_object(body):
    try:
        document = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def split_csv_lines(body):
    return [
        line
        for line in re.split(r"\r?\n", (body or "").removeprefix("﻿"))
        if line.strip()
    ]


def parse_csv_line(line):
    return next(csv.reader([line]))


def parse_csv_record(header, line):
    """Parse a CSV line into a dict keyed by column name, using the first occurrence of a duplicate name."""
    columns = parse_csv_line(header)
    fields = parse_csv_line(line)
    return {
        name: fields[columns.index(name)]
        for name in columns
        if columns.index(name) < len(fields)
    }


def page_results(page):
    results = as_dict(parse_json_object(page["body"])).get("results")
    return results if isinstance(results, list) else None


@cache
def scan_record_pages(tables):
    rows = []
    for page in tables.record_pages:
        for record_no, record in enumerate(map(as_dict, page_results(page) or []), 1):
            location, entries = as_dict(record.get("location")), as_list(
                record.get("sensordatavalues")
            )
            rows.append(
                {
                    "page_id": page["page_id"],
                    "record_no": record_no,
                    "sensor": whole(record.get("sensor")),
                    "id": whole(record.get("id")),
                    "ts_text": as_text(record.get("timestamp")),
                    "ts": parse_time(record.get("timestamp")),
                    "sampling_rate": as_text(record.get("sampling_rate")),
                    "software_version": as_text(record.get("software_version")),
                    "location_id": whole(location.get("id")),
                    "location_country": as_text(location.get("country")),
                    "measurement_count": len(entries),
                    "entries": [
                        (entry.get("value_type"), entry.get("value"))
                        for entry in map(as_dict, entries)
                    ],
                }
            )
    return rows


@cache
def clean_records(tables):
    def compute_metric_mean(record, value_type):
        values = [value for name, value in record["entries"] if name == value_type]
        if any(str(value).strip().lower() == "nan" for value in values):
            return None
        return round_to_digits(finite_or_none(mean(map(number, values))), 4)

    return [
        record
        | {
            metric: compute_metric_mean(record, value_type)
            for value_type, metric in VALUE_TYPES.items()
        }
        for record in scan_record_pages(tables)
    ]


def mean_within_record(tables):
    rows = []
    for record in scan_record_pages(tables):
        parsed_entries = [
            (
                value_type,
                math.nan if str(value).strip().lower() == "nan" else number(value),
            )
            for value_type, value in record["entries"]
        ]
        for (value_type,), entries in group_by(
            [entry for entry in parsed_entries if None not in entry], 0
        ).items():
            rows.append(
                record
                | {
                    "value_type": value_type,
                    "mean_value": round_to_digits(
                        finite_or_none(mean(value for _, value in entries)), 4
                    ),
                }
            )
    return rows


@cache
def screened(tables):
    registry = {row["sensor"]: row for row in tables.sensor_registry}

    def get_quarantine_reason(record):
        if record["ts"] is None:
            return "bad_time"
        if record["sensor"] is None:
            return "no_sensor"
        if record["ts"] < ORIGIN:
            return "before_origin"
        if record["sensor"] not in registry:
            return "unregistered"
        if not registry[record["sensor"]]["is_public"]:
            return "not_public"
        return "no_city" if registry[record["sensor"]]["city"] is None else None

    return [
        record | {"reason": get_quarantine_reason(record)}
        for record in clean_records(tables)
    ]


def quarantine_records(tables):
    return [record for record in screened(tables) if record["reason"]]


def get_valid_records(tables):
    return [record for record in screened(tables) if not record["reason"]]


def extract_device_value(entry, scalar_keys, nested_key=None, ratio=None):
    if isinstance(entry.get(nested_key), dict):
        return finite_or_none(number(entry[nested_key].get("conc")))
    for key in scalar_keys:
        if key in entry:
            return finite_or_none(number(entry[key]))
    total, count = (
        finite_or_none(number(entry.get(f"{ratio}_{suffix}")))
        for suffix in ("sum", "count")
    )
    return round_to_digits(total / count, 4) if total is not None and count else None


def device_entries(payload):
    history = as_dict(as_dict(parse_json_object(payload["body"])).get("historical"))
    return [
        (tier, entry_no, as_dict(entry))
        for tier in ("instant", "hourly")
        for entry_no, entry in enumerate(as_list(history.get(tier)), 1)
    ]


@cache
def flatten_device_history(tables):
    return [
        payload
        | {
            "tier": tier,
            "entry_no": entry_no,
            "ts": parse_time(entry.get("ts")),
            "pm2_5": extract_device_value(entry, ["p2"], "pm25", "p2"),
            "pm10": extract_device_value(entry, ["p1"], "pm10", "p1"),
            "pm1": extract_device_value(entry, ["pm1", "p01"], ratio="p01"),
            "co2": extract_device_value(entry, ["co2", "co"], ratio="co"),
            "pressure": extract_device_value(entry, ["pr"]),
            "temperature": extract_device_value(entry, ["tp"]),
            "humidity": extract_device_value(entry, ["hm"]),
        }
        for payload in tables.device_payloads
        for tier, entry_no, entry in device_entries(payload)
    ]


def deduplicate_entries(entries):
    return [
        min(
            duplicates,
            key=lambda row: (
                row["tier"] == "hourly",
                row["payload_id"],
                row["entry_no"],
            ),
        )
        | {"copies": len(duplicates)}
        for duplicates in group_by(entries, "device_key", "ts").values()
    ]


def dedup_device_history(tables):
    return deduplicate_entries(
        row
        for row in flatten_device_history(tables)
        if row["ts"] and row["window_start"] <= row["ts"] <= row["window_end"]
    )


def stream_device_dedup(tables):
    return deduplicate_entries(
        row
        for row in flatten_device_history(tables)
        if row["ts"] and ORIGIN <= row["ts"] <= row["fetched_at"]
    )


@cache
def scan_station_csv(tables):
    rows = []
    for payload in tables.station_payloads:
        lines = split_csv_lines(payload["body"])
        for line_no, line in enumerate(lines[1:], 1):
            record = parse_csv_record(lines[0], line)
            ts = parse_time(
                record.get("TIMESTAMP"), r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", LOCAL_TZ
            )
            if ts:
                values = {
                    metric: finite_or_none(number(record.get(name)))
                    for name, metric in STATION_HEADER_TO_METRIC.items()
                }
                rows.append(payload | values | {"line_no": line_no, "ts": ts})
    return rows


def isolate_bad_payloads(tables):
    def classify_payload(feed, payload):
        if payload["body"] is None:
            return "failed", 0
        if not payload["body"].strip(" \t\r\n"):
            return "empty", 0
        if feed == "device":
            entry_count = len(device_entries(payload))
            return (
                "corrupt"
                if parse_json_object(payload["body"]) is None
                else "ok" if entry_count else "empty"
            ), entry_count
        lines = split_csv_lines(payload["body"])
        if len(lines) < 2:
            return "empty", 0
        return (
            ("ok", len(lines) - 1)
            if "TIMESTAMP" in parse_csv_line(lines[0])
            else ("corrupt", 0)
        )

    return [
        payload
        | dict(
            zip(("status", "entry_count"), classify_payload(feed, payload)), feed=feed
        )
        for feed, payloads in (
            ("device", tables.device_payloads),
            ("station", tables.station_payloads),
        )
        for payload in payloads
    ]


def stream_payload_health(tables):
    rows = []
    for payloads in group_by(
        isolate_bad_payloads(tables), "feed", "device_key"
    ).values():
        payloads.sort(
            key=lambda row: (row["fetched_at"], row["payload_id"]), reverse=True
        )
        statuses = [row["status"] for row in payloads]
        rows.append(
            payloads[0]
            | {
                f"{status}_payloads": statuses.count(status)
                for status in ("ok", "empty", "corrupt", "failed")
            }
            | {
                "last_status": statuses[0],
                "bad_streak": [*statuses, "ok"].index("ok"),
                "last_ok_at": max(
                    (row["fetched_at"] for row in payloads if row["status"] == "ok"),
                    default=None,
                ),
            }
        )
    return rows


@cache
def unify_feeds(tables):
    registry_by_device = group_by(tables.sensor_registry, "feed", "device_key")
    return [
        dict.fromkeys(METADATA + EXTENDED_METRICS)
        | row
        | {
            "sensor": entry["sensor"],
            "location_id": entry["sensor"],
            "location_country": entry["country"],
        }
        for feed, rows in (
            ("device", dedup_device_history(tables)),
            ("station", scan_station_csv(tables)),
        )
        for row in rows
        for entry in registry_by_device[feed, row["device_key"]]
    ]


def page_chain_audit(tables):
    rows = []
    for pages in group_by(
        tables.record_pages, "fetch_id", "city", "window_start", "window_end"
    ).values():
        page_numbers = {page["page_no"] for page in pages}
        if any(page_results(page) is None for page in pages):
            status = "broken"
        elif page_numbers != set(range(1, max(page_numbers) + 1)):
            status = "missing_pages"
        elif any(
            parse_json_object(page["body"]).get("next") is not None
            for page in pages
            if page["page_no"] == max(page_numbers)
        ):
            status = "cut_short"
        else:
            status = "complete"
        rows.append(
            pages[0]
            | {
                "page_count": len(pages),
                "record_count": sum(len(page_results(page) or []) for page in pages),
                "status": status,
            }
        )
    return [
        fetch
        | {"needs_refetch": all(other["status"] != "complete" for other in fetches)}
        for fetches in group_by(rows, "city", "window_start", "window_end").values()
        for fetch in fetches
    ]


def refetch_ranges(tables):
    rows = []
    for payloads in group_by(
        isolate_bad_payloads(tables), "feed", "device_key"
    ).values():
        covered_windows = [
            (row["window_start"], row["window_end"])
            for row in payloads
            if row["status"] == "ok"
        ]
        boundaries = sorted(
            {
                row[column]
                for row in payloads
                for column in ("window_start", "window_end")
            }
        )
        for is_covered, start_index, length in run_length_encode(
            any(start <= boundary < end for start, end in covered_windows)
            for boundary in boundaries[:-1]
        ):
            start, end = boundaries[start_index], boundaries[start_index + length]
            if not is_covered:
                minutes = int((end - start).total_seconds() // 60)
                rows.append(
                    payloads[0]
                    | {
                        "missing_from": start,
                        "missing_to": end,
                        "missing_minutes": minutes,
                    }
                )
    return rows


def measurement_census(tables):
    entries = [
        {
            "name": value_type,
            "number": finite_or_none(number(value)),
            "sensor": record["sensor"],
            "record": record_index,
        }
        for record_index, record in enumerate(scan_record_pages(tables))
        for value_type, value in record["entries"]
        if value_type is not None
    ]
    rows = []
    for (value_type,), group in group_by(entries, "name").items():
        numeric_values = known(entry["number"] for entry in group)
        rows.append(
            {
                "value_type": value_type,
                "is_mapped": value_type in VALUE_TYPES,
                "entries": len(group),
                "numeric_entries": len(numeric_values),
                "sensors": len(known({entry["sensor"] for entry in group})),
                "repeating_records": sum(
                    len(record_entries) > 1
                    for record_entries in group_by(group, "record").values()
                ),
                "min_value": min(numeric_values, default=None),
                "max_value": max(numeric_values, default=None),
            }
        )
    return rows


def station_header_drift(tables):
    expected_columns = {"TIMESTAMP", *STATION_HEADER_TO_METRIC}
    non_empty_payloads = [
        payload
        for payload in tables.station_payloads
        if len(split_csv_lines(payload["body"])) > 1
    ]
    return [
        {
            "device_key": device_key,
            "header_line": header,
            "payloads": len(group),
            "first_fetched": min(row["fetched_at"] for row in group),
            "last_fetched": max(row["fetched_at"] for row in group),
            "missing_names": sorted(expected_columns - set(parse_csv_line(header))),
            "unknown_names": sorted(
                set(parse_csv_line(header)) - expected_columns - {""}
            ),
        }
        for (device_key, header), group in group_by(
            non_empty_payloads,
            "device_key",
            lambda row: split_csv_lines(row["body"])[0],
        ).items()
    ]


def cross_feed_agreement(tables):
    city_by_sensor = get_sensor_cities(tables)

    def compute_hourly_city_means(readings, metric):
        valid_readings = [
            row
            for row in readings
            if row["sensor"] in city_by_sensor and row[metric] is not None
        ]
        return {
            key: mean(
                mean(row[metric] for row in sensor_rows)
                for sensor_rows in group_by(group, "sensor").values()
            )
            for key, group in group_by(
                valid_readings,
                lambda row: city_by_sensor[row["sensor"]],
                lambda row: floor_to(row["ts"], HOUR),
            ).items()
        }

    rows = []
    for metric in CORE_METRICS:
        core_means, extended_means = compute_hourly_city_means(
            get_valid_records(tables), metric
        ), compute_hourly_city_means(unify_feeds(tables), metric)
        for (city,), shared_keys in group_by(
            core_means.keys() & extended_means.keys(), 0
        ).items():
            rows.append(
                {
                    "city": city,
                    "metric": metric,
                    "shared_hours": len(shared_keys),
                    "core_mean": mean(core_means[key] for key in shared_keys),
                    "extended_mean": mean(extended_means[key] for key in shared_keys),
                    "mean_abs_diff": mean(
                        abs(core_means[key] - extended_means[key])
                        for key in shared_keys
                    ),
                }
            )
    return rows


def wind_direction_means(tables):
    wind_readings = [
        row for row in scan_station_csv(tables) if row["wind_direction"] is not None
    ]
    rows = []
    for (device_key, hour_start), group in group_by(
        wind_readings, "device_key", lambda row: floor_to(row["ts"], HOUR)
    ).items():
        directions = [row["wind_direction"] for row in group]
        mean_sin, mean_cos = (
            mean(trig_fn(math.radians(direction)) for direction in directions)
            for trig_fn in (math.sin, math.cos)
        )
        steadiness = round_to_digits(math.hypot(mean_sin, mean_cos), 4)
        rows.append(
            {
                "device_key": device_key,
                "hour_start": hour_start,
                "reading_count": len(group),
                "plain_mean": mean(directions),
                "steadiness": steadiness,
                "compass_mean": (
                    round_to_digits(
                        math.degrees(math.atan2(mean_sin, mean_cos)) % 360, 2
                    )
                    % 360
                    if steadiness
                    else None
                ),
            }
        )
    return rows
