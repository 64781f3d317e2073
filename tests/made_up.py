"""Synthetic data for a small sensor fleet with data quality issues. All names, keys and corrupt bodies are fictional."""

import json
import math
import random
from datetime import datetime, timedelta

from tests.brute_force.basics import (
    CORE_METRICS,
    DAY,
    HOUR,
    LOCAL_TZ,
    METADATA,
    ORIGIN,
    SLOT,
    UTC,
    WINDOW,
    batch_name,
)

# A window boundary, one day before the end of the local month.
START = datetime(2025, 7, 30, 19, tzinfo=UTC)
SECOND, WEEK_SLOTS = timedelta(seconds=1), 2016
ALDER = "Alder"
BIRCH = "Birch's Ford/North é+%41"
MONTHLY_HEADER = (
    "timestamp,id,sampling_rate,sensor,software_version,location_id,location_country,"
    "humidity,temperature,PM1,PM10,PM2_5,data_source,timestamp_utc"
)


def generate_air_metrics(slot, phase, rng):
    """Generate five correlated metrics. Two sensors correlate by about the cosine of their phase difference."""
    wave = math.sin(slot / 9 + phase)
    pm2_5 = 20 + 10 * wave + rng.uniform(-1, 1)
    values = (
        60 - 15 * wave + rng.uniform(-1, 1),
        18 + 4 * wave + rng.uniform(-0.3, 0.3),
        0.6 * pm2_5,
        1.7 * pm2_5,
        pm2_5,
    )
    return {metric: round(value, 2) for metric, value in zip(CORE_METRICS, values)}


def reading(sensor, ts, **values):
    return dict.fromkeys(CORE_METRICS + METADATA) | {
        "id": 1,
        "sensor": sensor,
        "ts": ts,
        "received_at": ts,
        **values,
    }


def sensor_registry():
    def make_entry(
        sensor, feed, city, device_key=None, is_public=True, country="Norland, Upper"
    ):
        return {
            "sensor": sensor,
            "feed": feed,
            "city": city,
            "device_key": device_key,
            "is_public": is_public,
            "country": country,
        }

    return [
        *(make_entry(sensor, "flat", ALDER) for sensor in (1, 2, 3, 4, 5, 6)),
        make_entry(7, "flat", BIRCH, is_public=None),
        make_entry(8, "flat", BIRCH, country=None),
        make_entry(9, "flat", None),
        make_entry(-11, "flat", "alder"),
        make_entry(12, "flat", ALDER),
        make_entry(21, "record", ALDER),
        make_entry(22, "record", ALDER),
        make_entry(23, "record", BIRCH),
        make_entry(24, "record", ALDER, is_public=False),
        make_entry(25, "record", None),
        make_entry(31, "device", ALDER, "dev-a"),
        make_entry(32, "device", None, "dev-a"),
        make_entry(33, "device", BIRCH, "both"),
        make_entry(41, "station", ALDER, "st-a"),
        make_entry(42, "station", ALDER, "both", country=None),
    ]


def readings():
    rng, rows = random.Random(1), []
    blackout_slots = range(330, 640)
    # Per sensor: (phase, active slots, slots with no reading).
    sensor_specs = {
        1: (
            0.0,
            [*range(700), *range(WEEK_SLOTS, WEEK_SLOTS + 120)],
            [*range(20, 33), *range(60, 100), *range(315, 330)],
        ),
        2: (
            0.6,
            [*range(700), *range(WEEK_SLOTS + 30, WEEK_SLOTS + 200)],
            [*range(55, 105), *range(200, 219)],
        ),
        3: (1.2, range(700), [*range(50, 110), *range(150, 240)]),
        4: (1.8, range(15, 690), [*range(250, 256), *range(270, 277)]),
        5: (0.1, range(40, 320, 2), [*range(56, 104), *range(120, 160)]),
        6: (3.1, range(300), range(110, 140)),
        7: (0.0, range(420), [*range(100, 140), *range(300, 307)]),
        8: (0.2, range(420), [*range(118, 135), *range(300, 307)]),
        9: (0.1, range(250), range(100, 140)),
        10: (0.3, range(250), range(10, 50)),
        -11: (0.0, [5], []),
    }
    for sensor, (phase, active_slots, missing_slots) in sensor_specs.items():
        for slot in active_slots:
            if slot in missing_slots or (0 < sensor < 7 and slot in blackout_slots):
                continue
            values = generate_air_metrics(slot, phase, rng)
            if sensor == 6:
                values |= {
                    "pm2_5": 7.1,
                    "humidity": (
                        99.9
                        if 20 <= slot < 93 or 150 <= slot < 222
                        else values["humidity"]
                    ),
                }
            if sensor == 7:
                values |= {
                    "pm1": None,
                    "humidity": values["humidity"] if slot < 60 else None,
                }
            if sensor == 4 and not 35 <= slot < 670:
                values["temperature"] = None
            if rng.random() < 0.03:
                values[rng.choice(["pm10", "temperature"])] = rng.choice(
                    [None, math.nan, math.inf, -math.inf]
                )
            ts = START + slot * SLOT + rng.choice([0, 0.25, 61, 299.999999]) * SECOND
            rows.append(
                values
                | {
                    "id": 1000 + len(rows),
                    "sensor": sensor,
                    "ts": ts,
                    "received_at": ts
                    + (
                        2 * DAY
                        if rng.random() < 0.005
                        else -1.5 * SECOND if sensor == -11 else SECOND
                    ),
                    "sampling_rate": "60" if sensor % 2 and slot > 30 else None,
                    "software_version": (
                        None
                        if rng.random() < 0.1
                        else ["v1", "", 'v2, "β"', "v1"][slot // 90 % 4]
                    ),
                    "location_id": None if slot < 3 else sensor * 10 + (slot > 130),
                    "location_country": "Norland",
                }
            )
    first_row = rows[0]
    return (
        rows
        + rows[5:9]
        + [
            first_row | {"software_version": "a0", "pm2_5": 1.015},
            first_row | {"id": 1, "location_country": "Zed"},
            first_row | {"sensor": None},
            first_row | {"ts": None},
            first_row
            | dict.fromkeys(CORE_METRICS)
            | {"sensor": 9, "ts": START + 290 * SLOT},
            first_row
            | dict.fromkeys(CORE_METRICS)
            | {"sensor": 13, "ts": ORIGIN - SECOND},
            first_row
            | {"sensor": 14, "ts": datetime(1969, 12, 31, 23, 50, 1, tzinfo=UTC)},
            first_row
            | {
                "sensor": 14,
                "ts": datetime(1970, 1, 1, 2, 0, tzinfo=UTC),
                "pm2_5": -0.001,
            },
        ]
    )


def record_pages():
    rng, pages = random.Random(2), []

    def make_record(sensor, slot):
        values = generate_air_metrics(slot, 0.1 * sensor, rng)
        metric_map = {
            "P1": "pm10",
            "P2": "pm2_5",
            "humidity": "humidity",
            "temperature": "temperature",
        }
        return {
            "id": 2**53 + sensor * 1000 + slot,
            "sensor": sensor,
            "sampling_rate": None,
            "software_version": 'node 1,\n"b"',
            "timestamp": f"{START + slot * SLOT + 40 * SECOND * (slot % 7):%Y-%m-%dT%H:%M:%SZ}",
            "location": {"id": sensor, "country": "Zéphyr"},
            "sensordatavalues": [
                {"value": str(values[metric]), "value_type": name}
                for name, metric in metric_map.items()
            ],
        }

    def add_page(fetch_id, page_no, body, window=0):
        start = START + window * WINDOW
        pages.append(
            {
                "page_id": len(pages) * 700,
                "fetch_id": fetch_id,
                "page_no": page_no,
                "city": ALDER,
                "window_start": start,
                "window_end": start + WINDOW,
                "fetched_at": start + 6 * HOUR,
                "body": json.dumps(body) if isinstance(body, dict) else body,
            }
        )

    for window in range(6):
        slots = range(window * 60, window * 60 + 61)
        records = [
            make_record(sensor, slot)
            for sensor in (21, 22, 23)
            for slot in slots
            if window != 3 and not (sensor != 21 and 70 < slot < 110)
        ]
        add_page(window, 1, {"next": "?page=2", "results": records[:90]}, window)
        add_page(window, 2, {"next": None, "results": records[90:]}, window)
    base_record = make_record(21, 3)
    values = [" 1.5 ", 2, 2.25, "1e1", "-.5", "1,5", "1d", "inf", "", None, True, [1]]
    overrides = [
        *(
            {"sensor": sensor}
            for sensor in (
                "22",
                21.0,
                "21.0",
                21.5,
                "unknown",
                None,
                [21],
                24,
                25,
                99,
                2**70,
            )
        ),
        *(
            {"timestamp": raw_ts}
            for raw_ts in (
                "2025-07-30 19:16:00",
                "2025-07-30T22:16:00.123456789+03:00",
                "2025-07-30T19:16",
                "2025-07-30T17:16:00-0200",
                "2025-02-30T00:00:00Z",
                "2025-07-30",
                "1970-01-01T00:00:07Z",
                "",
                None,
                17,
            )
        ),
        *(
            {"location": location}
            for location in (7, "roof", None, [], {"id": "x"}, {"ID": 4, "country": ""})
        ),
        *(
            {"sensordatavalues": entries}
            for entries in (
                None,
                "none",
                {"value": "1"},
                [],
                [3, None, {"value": "5"}],
                [{"value": value, "value_type": "P0"} for value in values],
                [
                    {"value": "NaN", "value_type": "P2"},
                    {"value": "4", "value_type": "P2"},
                    {"value": "1e999", "value_type": "P1"},
                ],
                [
                    {"value": "4", "value_type": name}
                    for name in ("p2", "P2 ", "Température", "p2", "p2")
                ],
                [
                    {"value": value, "value_type": "P2"}
                    for value in ("0.0001", "0.0002")
                ],
            )
        ),
    ]
    add_page(
        10,
        1,
        {"results": [*(base_record | override for override in overrides), None, 5, {}]},
    )
    valid_body = json.dumps({"next": None, "results": [base_record]})
    malformed_bodies = [
        None,
        "",
        " ",
        valid_body[:-9],
        f"{valid_body} x",
        valid_body * 2,
        f"[{valid_body}]",
        "<html>",
        '{"results": {}}',
        "{'results': []}",
        '{"Results": []}',
    ]
    for index, body in enumerate(malformed_bodies):
        add_page(20 + index, 1, body, window=7)
    add_page(40, 2, {"next": None, "results": []}, window=8)
    add_page(41, 1, {"next": "?page=2", "results": []}, window=9)
    add_page(41, 1, '{"next": 1, "next": null, "results": []}', window=9)
    return pages


def payload(payload_id, device_key, window, body):
    start = START + window * WINDOW
    return {
        "payload_id": payload_id,
        "device_key": device_key,
        "window_start": start,
        "window_end": start + WINDOW,
        "fetched_at": start + 6 * HOUR,
        "body": body,
    }


def device_payloads():
    rng, bodies = random.Random(3), []

    def make_entry(slot, schema_variant):
        values = generate_air_metrics(slot, 0, rng)
        fields = [
            {
                "pm25": {"conc": values["pm2_5"]},
                "pm10": {"conc": str(values["pm10"])},
                "pm1": values["pm1"],
                "co2": 410,
                "pr": 81000.5 + slot,
            },
            {
                "p2": values["pm2_5"],
                "p1": values["pm10"],
                "p01": values["pm1"],
                "co": 420,
            },
            {
                "p2_sum": values["pm2_5"] * 3.1,
                "p2_count": 3,
                "p1_sum": 4,
                "p1_count": 0,
                "p01_sum": None,
                "p01_count": 2,
                "co_sum": "9",
                "co_count": "7",
            },
        ]
        return {
            "ts": f"{START + slot * SLOT:%Y-%m-%dT%H:%M:%S.000Z}",
            "tp": values["temperature"],
            "hm": values["humidity"],
            **fields[schema_variant],
        }

    for window in range(6):
        slots = [
            slot
            for slot in range(window * 60 - 24, window * 60 + 80, 3)
            if not 130 < slot < 170
        ]
        hourly = [make_entry(slot, 2) for slot in slots if slot % 12 == 0]
        bodies.append(("dev-a", window, {"historical": {"hourly": hourly}}))
        bodies.append(
            (
                "dev-a",
                window,
                {
                    "historical": {
                        "instant": [make_entry(slot, 0) for slot in slots],
                        "hourly": None,
                    }
                },
            )
        )
        bodies.append(
            (
                "both",
                window,
                {
                    "historical": {
                        "instant": [make_entry(slot, 1) for slot in slots[::5]],
                        "hourly": hourly,
                    }
                },
            )
        )
    dirty_entries = [
        make_entry(1, 2) | {"p2": None},
        make_entry(2, 1) | {"pm25": 44, "pm10": {"unit": "µg"}},
        make_entry(2, 0),
        make_entry(4, 1) | {"pm1": "n/a", "co2": True},
        make_entry(5, 0) | {"ts": "no clock"},
        make_entry(5, 0) | {"ts": "2070-01-01T00:00:00Z"},
        make_entry(5, 0) | {"ts": "1999-01-01T00:00:00Z"},
        None,
        7,
    ]
    bodies += [
        ("both", 0, {"historical": {"instant": dirty_entries}}),
        ("DEV-A", 0, {"historical": {"instant": dirty_entries[:1]}}),
    ]
    bodies += [
        ("both", window, body)
        for window, body in enumerate(
            [
                None,
                " \t\r\n",
                "[]",
                '{"historical": {"inst',
                {"historical": 3},
                {"historical": {"instant": "x"}},
                "<html>",
            ]
        )
    ]
    bodies.append(("never-ok", 1, None))
    return [
        payload(
            payload_id,
            device_key,
            window,
            json.dumps(body) if isinstance(body, dict) else body,
        )
        for payload_id, (device_key, window, body) in enumerate(bodies)
    ]


def station_payloads():
    rng, bodies = random.Random(4), []

    def make_line(slot, columns):
        values = generate_air_metrics(slot, 0.1, rng)
        cells = {
            "TIMESTAMP": f"{(START + slot * SLOT).astimezone(LOCAL_TZ):%Y-%m-%d %H:%M:%S}",
            "PM2_5": values["pm2_5"],
            "PM10": f'"{values["pm10"]}"',
            "TEMPERATURE": f" {values['temperature']} ",
            "NO2": rng.choice([9, "--", "NaN", ""]),
            "CO": 0.4,
            "WINDDIRECTION": [350, 10, 370][slot % 3],
            "REMARK": '"zero check, ""B"""',
        }
        return ",".join(str(cells.get(column, 1)) for column in columns)

    for window in range(6):
        slots = range(window * 60, window * 60 + 61)
        header, alt_header = [
            "TIMESTAMP",
            "PM2_5",
            "PM10",
            "TEMPERATURE",
            "NO2",
            "CO",
            "WINDDIRECTION",
        ], [
            "REMARK",
            "PM10",
            "TIMESTAMP",
            "PM2_5",
            "",
            "PM2.5",
        ]
        bodies.append(
            (
                "st-a",
                window,
                "\n".join(
                    [
                        ",".join(header),
                        *(
                            make_line(slot, header)
                            for slot in slots
                            if not 200 < slot < 235
                        ),
                    ]
                ),
            )
        )
        bodies.append(
            (
                "both",
                window,
                "﻿"
                + "\r\n".join(
                    [
                        ",".join(alt_header),
                        " ",
                        *(make_line(slot, alt_header) for slot in slots[::-2]),
                        "",
                    ]
                ),
            )
        )
    bodies += [
        ("odd", window, body)
        for window, body in enumerate(
            [
                '\n"TIMESTAMP",PM10,PM10,WINDDIRECTION\n2025-07-31 03:00:00,1,2,0,surplus\n'
                "no clock,1\n2025-07-31 03:01:00,,,180\n2025-07-31 04:02:00\n"
                '2025-07-31T03:03:00,1\n2025-07-31 24:00:00,1\n"2025-07-31 05:00:00","1e1",x,"359.999\n',
                None,
                "",
                "﻿",
                "TIMESTAMP,PM10\r\n",
                "Timestamp,PM10\n2025-07-31 03:00:00,1",
                "<html>\n</html>",
            ]
        )
    ]
    bodies.append(("st-a", 0, "TIMESTAMP,PM10\n2000-01-01 00:00:00,5"))
    return [payload(payload_id, *body) for payload_id, body in enumerate(bodies)]


def slot_archive():
    rng, rows = random.Random(5), []
    for sensor in (1, 7, 9, 50):
        for slot in [*range(280, 330), *range(300, 310), 330.5, 332, 400, 400]:
            ts = START + slot * SLOT
            rows.append(
                generate_air_metrics(
                    slot, 0, random.Random(slot) if sensor == 7 else rng
                )
                | {
                    "line_id": len(rows) - 3,
                    "sensor": sensor,
                    "ts": ts,
                    "id": 5,
                    "software_version": ["v1", "", 'a,"b"\r\nç ', None][len(rows) % 4],
                    "data_source": (
                        "raw"
                        if sensor == 7
                        else rng.choice(
                            [
                                "raw",
                                "interpolated",
                                "spatial",
                                "climatology",
                                "sensor_down",
                                "RAW",
                            ]
                        )
                    ),
                    "timestamp_utc": f"{ts:%Y-%m-%dT%H:%M:%SZ}",
                    **(
                        {"pm1": math.nan, "pm10": None, "pm2_5": math.inf}
                        if slot % 5 == 0
                        else {}
                    ),
                }
            )
    return rows + [rows[0] | {"line_id": 9000, "ts": ORIGIN - SLOT}]


def make_monthly_csv_line(sensor, slot, values, missing_metrics=()):
    """Build a CSV line in the legacy format, where metrics missing from the batch become trailing empty fields."""
    ts = START + slot * SLOT
    present_values = [
        values[metric] for metric in CORE_METRICS if metric not in missing_metrics
    ]
    cells = [
        ts.astimezone(LOCAL_TZ),
        5,
        "",
        sensor,
        '"v1, ""b"""',
        7,
        "Norland",
        *present_values,
        "raw",
        f"{ts:%Y-%m-%dT%H:%M:%SZ}",
    ]
    return ",".join(map(str, cells)) + "," * len(missing_metrics)


def archive_files():
    rng = random.Random(6)
    lines = [
        make_monthly_csv_line(
            21,
            slot,
            generate_air_metrics(slot, 0, rng),
            ["pm1"] if 240 <= slot < 250 else [],
        )
        for slot in range(200, 320)
    ]
    lines += [
        lines[0][:30] + lines[1],
        lines[2].replace(",21,", ",21.0,"),
        lines[3].replace(",21,", ",x,"),
        lines[4].replace("+03:00", ""),
        lines[5] + ",",
    ]
    bodies = [
        "\r\n".join([MONTHLY_HEADER, "", *lines]),
        "sensor,data_source,timestamp,PM10\n22,spatial,2025-07-31 03:00:00+00:00,inf\n",
        "",
    ]
    return [
        {"file_path": f"sensor_2{n}/sensor_2{n}_2025-07.csv", "body": body}
        for n, body in enumerate(bodies, 1)
    ]


def ingest_cursors():
    cursors = [
        (ALDER, " 2025-07-30T23:02:30.5+03:00\n", 99_999, None),
        (BIRCH, None, None, 7),
        ("Blank", "\t", 1, 1),
        ("Unreadable", "last week", 3, 4),
        ("Ahead", "2026-01-01 00:00:00", 1, 1),
        ("Even", "2025-07-31T11:07:00Z", 1, 1),
    ]
    columns = ("city", "last_timestamp", "core_counter", "extended_counter")
    return [
        dict(zip(columns, cursor), woke_at=START + 26 * HOUR + 420 * SECOND)
        for cursor in cursors
    ]


def make_delivery_tables():
    windows = [
        (1, 0, 1),
        (2, 1, 2),
        (2, 2, 6),
        (3, 3, 4),
        (100_000, 6, 7),
        (20_000, 9, 10),
        (5, 9, 10),
    ]
    names = [
        batch_name(prefix, batch_number, ORIGIN + start * WINDOW, ORIGIN + end * WINDOW)
        for prefix in ("batch_", "new_source_batch_")
        for batch_number, start, end in windows
    ]
    malformed_names = [
        "batch_7.csv",
        "batch_x_1.csv",
        "batch_٣_.csv",
        f"batch_{'9' * 19}_.csv",
        "batch_8_é.csv",
        "new_source_batch_.csv",
        "notes.txt",
        names[0].upper(),
        f"{names[0]}.tmp",
        names[1].replace("07-01T05", "13-01T05"),
    ]
    replies = [
        (name, 200 + index % 2, 1)
        for index, name in enumerate(names + malformed_names)
        if index != 3
    ]
    replies += [(names[2], None, 2), (names[10], 500, 1), (names[8], 500, 0)]
    return {
        "batch_manifest": [
            {"city": city, "file_name": name, "size_bytes": 0, "modified_at": START}
            for city in (ALDER, BIRCH)
            for name in names + malformed_names
        ],
        "delivery_ledger": [
            {"city": ALDER, "entry": entry}
            for entry in (
                f" {names[0]}\r",
                f"\t{names[7]}",
                "",
                "",
                names[1].upper(),
                "gone.csv",
            )
        ],
        "upload_replies": [
            {
                "reply_id": reply_id,
                "city": ALDER,
                "file_name": name,
                "http_status": status,
                "replied_at": START + hours * HOUR,
            }
            for reply_id, (name, status, hours) in enumerate(replies)
        ],
    }


def tables():
    builders = (
        sensor_registry,
        readings,
        record_pages,
        device_payloads,
        station_payloads,
        slot_archive,
        archive_files,
        ingest_cursors,
    )
    return {
        builder.__name__: builder() for builder in builders
    } | make_delivery_tables()
