"""Reference implementations of the ingest, archive and delivery jobs."""

import re
from bisect import bisect_left
from copy import copy
from functools import cache

from tests.brute_force.basics import (
    CORE_METRICS,
    EXTENDED_METRICS,
    LOCAL_TZ,
    ORIGIN,
    SLOT,
    WINDOW,
    batch_name,
    get_sensor_cities,
    finite_or_none,
    group_by,
    is_late,
    drop_null_keys,
    local_month,
    number,
    parse_time,
    whole,
    window_number,
)
from tests.brute_force.feeds import (
    get_valid_records,
    parse_csv_record,
    parse_csv_line,
    split_csv_lines,
    unify_feeds,
)
from tests.brute_force.filling import fill_readings, filled

BATCH_FILE_PREFIXES = {"core": "batch_", "extended": "new_source_batch_"}
DATA_SOURCE_BY_COUNT_COLUMN = {
    "raw_rows": "raw",
    "interpolated_rows": "interpolated",
    "spatial_rows": "spatial",
    "climatology_rows": "climatology",
    "down_rows": "sensor_down",
}


def fill_per_window(tables, readings, metrics):
    city_by_sensor = get_sensor_cities(tables)
    return [
        row | {"batch_number": batch_number, "city": city_by_sensor.get(row["sensor"])}
        for (batch_number,), window_readings in group_by(
            readings, lambda row: window_number(row["ts"])
        ).items()
        if batch_number >= 1
        for row in filled(window_readings, city_by_sensor, metrics)
    ]


@cache
def core_window_batches(tables):
    return fill_per_window(tables, get_valid_records(tables), CORE_METRICS)


@cache
def extended_window_batches(tables):
    return fill_per_window(tables, unify_feeds(tables), EXTENDED_METRICS)


def core_stream_ingest(tables):
    return core_window_batches(tables)


def extended_stream_ingest(tables):
    return extended_window_batches(tables)


@cache
def core_backfill(tables):
    return filled(
        get_valid_records(tables), get_sensor_cities(tables), skip_unmeasured=True
    )


def extended_backfill(tables):
    return filled(
        [row for row in unify_feeds(tables) if row["ts"] >= ORIGIN],
        get_sensor_cities(tables),
        EXTENDED_METRICS,
        skip_unmeasured=True,
    )


def window_vs_backfill(tables):
    windowed_by_key = {
        (row["sensor"], row["ts"]): row for row in core_window_batches(tables)
    }
    row_pairs = [
        (
            row,
            windowed_by_key.get((row["sensor"], row["ts"]), {"data_source": "absent"}),
        )
        for row in core_backfill(tables)
    ]
    rows = []
    for (backfill_label, window_label), group in group_by(
        row_pairs,
        lambda pair: pair[0]["data_source"],
        lambda pair: pair[1]["data_source"],
    ).items():
        value_pairs = [
            (new[metric], old.get(metric))
            for new, old in group
            for metric in CORE_METRICS
        ]
        rows.append(
            {
                "backfill_label": backfill_label,
                "window_label": window_label,
                "row_count": len(group),
                "gained_cells": sum(
                    new is not None and old is None for new, old in value_pairs
                ),
                "lost_cells": sum(
                    new is None and old is not None for new, old in value_pairs
                ),
                "changed_cells": sum(
                    None not in (new, old) and abs(new - old) > 0.001
                    for new, old in value_pairs
                ),
            }
        )
    return rows


def plan_ingest_windows(tables):
    rows = []
    for cursor in tables.ingest_cursors:
        timestamp_text = (cursor["last_timestamp"] or "").strip(" \t\r\n")
        start = parse_time(timestamp_text) if timestamp_text else ORIGIN
        window_no = 1
        while start and start < cursor["woke_at"]:
            end = min(start + WINDOW, cursor["woke_at"])
            rows.append(
                cursor
                | {
                    "window_no": window_no,
                    "window_start": start,
                    "window_end": end,
                    "local_start": f"{start.astimezone(LOCAL_TZ):%Y-%m-%d %H:%M:%S}",
                    "local_end": f"{end.astimezone(LOCAL_TZ):%Y-%m-%d %H:%M:%S}",
                }
            )
            start, window_no = end, window_no + 1
    return rows


def catch_up_from_cursor(tables):
    city_by_sensor = get_sensor_cities(tables)
    rows = []
    for profile, readings, metrics in (
        ("core", get_valid_records(tables), CORE_METRICS),
        ("extended", unify_feeds(tables), EXTENDED_METRICS),
    ):
        readings_by_city = group_by(
            readings, lambda row: city_by_sensor.get(row["sensor"])
        )
        for city, windows in group_by(plan_ingest_windows(tables), "city").items():
            batch_number = windows[0][f"{profile}_counter"]
            batch_number = 1 if batch_number is None else batch_number
            for window in windows:
                start, end = window["window_start"], window["window_end"]
                grid = filled(
                    [row for row in readings_by_city[city] if start <= row["ts"] < end],
                    city_by_sensor,
                    metrics,
                )
                if labels := [row["data_source"] for row in grid]:
                    rows.append(
                        window
                        | {
                            "profile": profile,
                            "batch_number": batch_number,
                            "file_name": batch_name(
                                BATCH_FILE_PREFIXES[profile], batch_number, start, end
                            ),
                            "row_count": len(labels),
                            "raw_rows": labels.count("raw"),
                            "down_rows": labels.count("sensor_down"),
                            "grid": grid,
                        }
                    )
                    batch_number += 1
    return rows


def dedup_archive(tables):
    return [
        max(rows, key=lambda row: row["line_id"]) | {"copies": len(rows)}
        for rows in group_by(tables.slot_archive, "sensor", "ts").values()
    ]


def stream_archive_upsert(tables):
    return dedup_archive(tables)


def merge_into_archive(tables, new_rows):
    archive = {
        (row["sensor"], row["ts"]): row | {"merge_action": "kept"}
        for row in dedup_archive(tables)
    }
    for row in new_rows:
        key = row["sensor"], row["ts"]
        archive[key] = row | {
            "merge_action": "updated" if key in archive else "inserted"
        }
    return list(archive.values())


def replay_range(tables, start, end):
    return merge_into_archive(
        tables,
        filled(
            [
                row
                for row in drop_null_keys(tables.readings)
                if start <= row["ts"] < end
            ],
            get_sensor_cities(tables),
        ),
    )


def merge_late_readings(tables):
    windows = group_by(
        drop_null_keys(tables.readings), "sensor", lambda row: window_number(row["ts"])
    ).values()
    return merge_into_archive(
        tables,
        [
            row
            for window in windows
            if any(map(is_late, window))
            for row in filled(window, {})
        ],
    )


def summarize_rows(rows):
    return {
        "row_count": len(rows),
        "sensors": len({row["sensor"] for row in rows}),
        "first_ts": min(row["ts"] for row in rows),
        "last_ts": max(row["ts"] for row in rows),
        "empty_cells": sum(
            finite_or_none(row[metric]) is None
            for row in rows
            for metric in CORE_METRICS
        ),
    }


def write_batches(tables):
    city_by_sensor = get_sensor_cities(tables)
    eligible_rows = [
        row
        for row in dedup_archive(tables)
        if row["ts"] >= ORIGIN and row["sensor"] in city_by_sensor
    ]
    return [
        {
            "city": city,
            "batch_number": batch_number,
            "file_name": batch_name(
                "batch_",
                batch_number,
                ORIGIN + (batch_number - 1) * WINDOW,
                ORIGIN + batch_number * WINDOW,
            ),
        }
        | summarize_rows(rows)
        for (city, batch_number), rows in group_by(
            eligible_rows,
            lambda row: city_by_sensor[row["sensor"]],
            lambda row: window_number(row["ts"]),
        ).items()
    ]


def write_sensor_months(tables):
    return [
        {"file_path": f"sensor_{sensor}/sensor_{sensor}_{month}.csv"}
        | summarize_rows(rows)
        for (sensor, month), rows in group_by(
            dedup_archive(tables), "sensor", local_month
        ).items()
    ]


def append_sensor_months(tables):
    existing_partitions = group_by(tables.slot_archive, "sensor", local_month)
    new_partitions = group_by(fill_readings(tables), "sensor", local_month)
    return [
        {
            "sensor": key[0],
            "local_month": key[1],
            "archive_name": f"sensor_{key[0]}_{key[1]}.csv",
            "rows_before": len(existing_partitions[key]),
            "rows_added": len(new_partitions[key]),
            "rows_after": len(existing_partitions[key]) + len(new_partitions[key]),
        }
        for key in existing_partitions.keys() | new_partitions.keys()
    ]


def sensor_month_counts(tables):
    def serialize_values(row):
        return repr([row[name] for name in ("data_source", *CORE_METRICS)])

    return [
        {
            "sensor": sensor,
            "local_month": month,
            "row_count": len(rows),
            "slots": len(group_by(rows, "ts")),
            "conflicting_slots": sum(
                len(set(map(serialize_values, slot_rows))) > 1
                for slot_rows in group_by(rows, "ts").values()
            ),
        }
        | {
            name: sum(row["data_source"] == label for row in rows)
            for name, label in DATA_SOURCE_BY_COUNT_COLUMN.items()
        }
        for (sensor, month), rows in group_by(
            tables.slot_archive, "sensor", local_month
        ).items()
    ]


def archive_holes(tables):
    readings_by_sensor = group_by(drop_null_keys(tables.readings), "sensor")
    rows = []
    for sensor_key, archived_rows in group_by(tables.slot_archive, "sensor").items():
        archive_times, reading_times = sorted(
            {row["ts"] for row in archived_rows}
        ), sorted(row["ts"] for row in readings_by_sensor[sensor_key])
        for start, end in zip((ts + SLOT for ts in archive_times), archive_times[1:]):
            if start < end:
                rows.append(
                    {
                        "sensor": sensor_key[0],
                        "hole_start": start,
                        "hole_end": end,
                        "missing_slots": -((start - end) // SLOT),
                        "reading_count": bisect_left(reading_times, end)
                        - bisect_left(reading_times, start),
                    }
                )
    return rows


def load_archive_files(tables):
    rows = []
    for file in tables.archive_files:
        lines = split_csv_lines(file["body"])
        for line_no, line in enumerate(lines[1:], 1):
            record = parse_csv_record(lines[0], line)
            row = {
                name: record.get(name) or None
                for name in (
                    "sampling_rate",
                    "software_version",
                    "location_country",
                    "data_source",
                    "timestamp_utc",
                )
            }
            row |= {
                name: whole(record.get(name))
                for name in ("id", "sensor", "location_id")
            }
            row |= {
                metric: finite_or_none(
                    number(
                        record.get(
                            metric.upper() if metric.startswith("pm") else metric
                        )
                    )
                )
                for metric in CORE_METRICS
            }
            row["ts"] = parse_time(
                record.get("timestamp"), r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d"
            )
            if (
                len(parse_csv_line(line)) == len(parse_csv_line(lines[0]))
                and None not in (row["ts"], row["sensor"])
                and row["data_source"] in DATA_SOURCE_BY_COUNT_COLUMN.values()
            ):
                rows.append(row | {"file_path": file["file_path"], "line_no": line_no})
    return rows


def pending_batches(tables):
    delivered_keys = {
        (line["city"], line["entry"].strip(" \t\r\n"))
        for line in tables.delivery_ledger
    }
    pending_files = []
    for file in sorted(tables.batch_manifest, key=lambda row: row["file_name"]):
        name = file["file_name"]
        for profile, prefix in BATCH_FILE_PREFIXES.items():
            if (
                name.startswith(prefix)
                and name.endswith(".csv")
                and (file["city"], name) not in delivered_keys
            ):
                batch_number_text = name.split("_")[prefix.count("_")]
                if re.fullmatch("[0-9]{1,18}", batch_number_text):
                    pending_files.append(
                        file
                        | {"profile": profile, "batch_number": int(batch_number_text)}
                    )
    return [
        file | {"queue_position": position}
        for queue in group_by(pending_files, "city", "profile").values()
        for position, file in enumerate(queue, 1)
    ]


def deliver_batches(tables):
    sorted_replies = sorted(
        tables.upload_replies, key=lambda row: (row["replied_at"], row["reply_id"])
    )
    latest_statuses = {
        (row["city"], row["file_name"]): row["http_status"] for row in sorted_replies
    }
    rows = []
    for (city, profile), queue in group_by(
        pending_batches(tables), "city", "profile"
    ).items():
        is_blocked = False
        for file in queue:
            status = (
                None if is_blocked else latest_statuses.get((city, file["file_name"]))
            )
            outcome = (
                "held"
                if is_blocked
                else "delivered" if status in (200, 201) else "failed"
            )
            is_blocked = profile == "extended" and outcome != "delivered"
            rows.append(file | {"outcome": outcome, "http_status": status})
    return rows


def batch_sequence_audit(tables):
    timestamp_pattern = r"(\d{4}-\d\d-\d\dT\d\d-\d\d-\d\dZ)"
    files = []
    rows = []
    for file in tables.batch_manifest:
        if match := re.fullmatch(
            rf"(new_source_)?batch_(\d{{1,18}})_{timestamp_pattern}_to_{timestamp_pattern}\.csv",
            file["file_name"],
            re.ASCII,
        ):
            start, end = (
                parse_time(text[:10] + text[10:].replace("-", ":"))
                for text in match.groups()[2:]
            )
            if start and end:
                files.append(
                    file
                    | {
                        "profile": "extended" if match[1] else "core",
                        "batch_number": int(match[2]),
                        "window_start": start,
                        "window_end": end,
                    }
                )
    for queue in group_by(
        sorted(files, key=lambda row: (row["window_start"], row["file_name"])),
        "city",
        "profile",
    ).values():
        for position, file in enumerate(queue):
            gap_seconds = (
                file["window_start"]
                - max(
                    (row["window_end"] for row in queue[:position]),
                    default=file["window_start"],
                )
            ).total_seconds()
            rows.append(
                file
                | {
                    "number_reused": sum(
                        row["batch_number"] == file["batch_number"] for row in queue
                    )
                    > 1,
                    "hole_seconds": int(max(gap_seconds, 0)),
                    "continuity": (
                        "first"
                        if position == 0
                        else (
                            "follows"
                            if gap_seconds == 0
                            else "overlaps" if gap_seconds < 0 else "after_hole"
                        )
                    ),
                }
            )
    return rows


def changed(tables, **rows):
    tables_copy = copy(tables)
    vars(tables_copy).update(rows)
    return tables_copy


def ingest_and_deliver(tables, until):
    ingest_tables = changed(
        tables,
        ingest_cursors=[
            cursor | {"woke_at": until} for cursor in tables.ingest_cursors
        ],
    )
    new_batches = {
        (batch["city"], batch["file_name"]): batch
        for batch in catch_up_from_cursor(ingest_tables)
    }
    existing_batches = {
        (file["city"], file["file_name"]): file | {"row_count": None}
        for file in tables.batch_manifest
    }
    replied_keys = {
        (reply["city"], reply["file_name"]) for reply in tables.upload_replies
    }
    success_replies = [
        new_batches[key] | {"reply_id": 0, "replied_at": until, "http_status": 200}
        for key in new_batches.keys() - replied_keys
    ]
    delivery_tables = changed(
        tables,
        batch_manifest=[*(existing_batches | new_batches).values()],
        upload_replies=tables.upload_replies + success_replies,
    )
    return [
        row | {"is_new": (row["city"], row["file_name"]) in new_batches}
        for row in deliver_batches(delivery_tables)
    ]


def recover_renamed_columns(tables, aliases):
    def remap_header(payload):
        header, *lines = split_csv_lines(payload["body"]) or [""]
        columns = parse_csv_line(header) if header else []
        mapped_columns = [
            aliases[name] if aliases.get(name, name) not in columns else name
            for name in columns
        ]
        return (
            payload | {"body": "\n".join([",".join(mapped_columns), *lines])}
            if mapped_columns != columns
            else None
        )

    def build_station_only_tables(payloads):
        return changed(tables, device_payloads=[], station_payloads=list(payloads))

    remapped_readings = unify_feeds(
        build_station_only_tables(
            filter(None, map(remap_header, tables.station_payloads))
        )
    )
    affected_windows = {
        (row["sensor"], window_number(row["ts"])) for row in remapped_readings
    }
    original_by_key = {
        (row["sensor"], row["ts"]): row for row in extended_window_batches(tables)
    }
    rows = []
    for row in extended_window_batches(
        build_station_only_tables(
            remap_header(payload) or payload for payload in tables.station_payloads
        )
    ):
        if (row["sensor"], row["batch_number"]) in affected_windows:
            original_row = original_by_key.get((row["sensor"], row["ts"]), {})
            rows.append(
                row
                | {
                    "gained_cells": sum(
                        row[metric] is not None and original_row.get(metric) is None
                        for metric in EXTENDED_METRICS
                    )
                }
            )
    return rows
