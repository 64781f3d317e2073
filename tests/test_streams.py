"""Tests that streaming results match batch results regardless of input order, micro-batch boundaries or restarts."""

import json
import math
import random
from collections import Counter
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from sensorgrid.sinks.keyed_table import KeyedTable
from sensorgrid.streaming.correlation import stream_donor_correlation
from sensorgrid.streaming.ingest import core_stream_ingest
from sensorgrid.streaming.means import stream_finalized_slots, stream_slot_means
from sensorgrid.streaming.monitors import stream_outage_alerts
from sensorgrid.streaming.provisional import stream_provisional_fill
from sensorgrid.streaming.resample import stream_resample
from sensorgrid.streaming.runner import TriggerSettings
from tests.brute_force import donors, filling
from tests.brute_force.basics import DAY, HOUR, SLOT, is_late, drop_null_keys
from tests.made_up import START, generate_air_metrics, reading
from tests.support import (
    Tables,
    assert_rows_equal,
    collect,
    read_files,
    append_table_file,
    write_tables,
)
from tests.test_jobs import REFERENCE_IMPLEMENTATIONS

STREAMING_JOBS = sorted(name for name in REFERENCE_IMPLEMENTATIONS if "stream" in name)
STREAMED_TABLES = (
    "readings",
    "record_pages",
    "device_payloads",
    "station_payloads",
    "slot_archive",
)


def test_late_rows_are_counted_per_micro_batch(spark, odd, tmp_path):
    for part in range(3):
        append_table_file(tmp_path / "tables", "readings", odd.readings[part::3])
    stream_slot_means(
        spark,
        str(tmp_path / "tables"),
        str(tmp_path / "output"),
        pace=TriggerSettings(files_per_batch=1),
    )
    reports = [
        json.loads(text) for text in read_files(tmp_path / "output/reports").values()
    ]
    assert len(reports) == 3
    assert (
        sum(report["late_readings"] for report in reports)
        == sum(map(is_late, drop_null_keys(odd.readings)))
        > 0
    )


def test_slot_is_finalized_after_watermark_passes(spark, tmp_path):
    def append_and_run(*readings):
        append_table_file(tmp_path, "readings", readings)
        return stream_finalized_slots(spark, str(tmp_path), str(tmp_path / "output"))

    early = [
        reading(1, START, pm1=1.0),
        reading(1, START + SLOT / 2, pm1=2.0, pm10=math.nan),
        reading(None, START),
    ]
    recent = [
        reading(1, START + 6 * HOUR, pm1=3.0),
        reading(1, START + 6 * HOUR, pm1=5.0),
    ]
    future_dated = reading(2, START + 400 * DAY, pm1=9.0) | {"received_at": START}
    assert_rows_equal(
        append_and_run(*early, recent[0], future_dated),
        filling.compute_slot_means(early),
    )
    too_late = reading(1, START, pm1=100.0)
    next_day = reading(1, START + DAY)
    assert_rows_equal(
        append_and_run(recent[1], too_late, next_day),
        filling.compute_slot_means(early + recent),
    )
    reports = [
        json.loads(text)["dropped"]
        for _, text in sorted(read_files(tmp_path / "output/reports").items())
    ]
    assert reports == [{"future": 1, "no_sensor": 1}, {"late": 1}]
    dropped_df = spark.read.parquet(str(tmp_path / "output/dropped")).drop(
        "micro_batch", "reason"
    )
    assert_rows_equal(dropped_df, [early[-1], future_dated, too_late])


def test_watermarks_are_tracked_per_sensor_and_survive_a_crash(
    spark, tmp_path, monkeypatch
):
    def make_readings(sensor, slots):
        return [reading(sensor, START + slot * SLOT, pm1=float(slot)) for slot in slots]

    def replace_then_fail(table, *args):
        original_replace(table, *args)
        raise RuntimeError("the power went out")

    original_replace = KeyedTable.replace
    output = str(tmp_path / "output")
    append_table_file(tmp_path, "readings", make_readings(1, range(500)))
    stream_finalized_slots(spark, str(tmp_path), output)
    append_table_file(
        tmp_path,
        "readings",
        make_readings(2, range(500)) + make_readings(1, range(499, 600)),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the power went out"
    ):
        patch.setattr(KeyedTable, "replace", replace_then_fail)
        stream_finalized_slots(spark, str(tmp_path), output)
    append_table_file(tmp_path, "readings", make_readings(1, [700]))
    expected = make_readings(1, [*range(600), 499]) + make_readings(2, range(499 - 66))
    assert_rows_equal(
        stream_finalized_slots(spark, str(tmp_path), output),
        filling.compute_slot_means(expected),
    )
    assert spark.read.parquet(f"{output}/dropped").count() == 0


def test_correlation_spans_months_and_applies_late_updates_to_first_month(
    spark, tmp_path
):
    rng = random.Random(9)
    append_table_file(
        tmp_path,
        "sensor_registry",
        [{"sensor": sensor, "feed": "flat", "city": "Alder"} for sensor in (1, 2, 700)],
    )
    for days in ((0, 1, 45), (1, 90)):
        slots = [288 * day + slot for day in days for slot in range(40)]
        readings = [
            reading(
                sensor, START + slot * SLOT, **generate_air_metrics(slot, sensor, rng)
            )
            for sensor in (1, 2, 700)
            for slot in slots
        ]
        append_table_file(tmp_path, "readings", readings)
        pairs_df = stream_donor_correlation(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        assert_rows_equal(pairs_df, donors.stream_donor_correlation(Tables(tmp_path)))
    assert [row["shared_slots"] for row in collect(pairs_df)] == [160] * 3


def test_late_page_rewrites_only_affected_batches(spark, odd, tmp_path):
    tables_dir = tmp_path / "tables"
    batches_dir = tmp_path / "output/core/batches"
    write_tables(
        tables_dir,
        sensor_registry=odd.sensor_registry,
        record_pages=odd.record_pages[1:],
    )
    core_stream_ingest(spark, str(tables_dir), str(tmp_path / "output"))
    mtimes = {path: path.stat().st_mtime_ns for path in batches_dir.rglob("*.csv")}
    append_table_file(tables_dir, "record_pages", odd.record_pages[:1])
    core_stream_ingest(spark, str(tables_dir), str(tmp_path / "output"))
    rewritten = sorted(
        (path.parent.name, path.name[:11])
        for path in mtimes
        if path.stat().st_mtime_ns != mtimes[path]
    )
    assert rewritten == [("city=Alder", "batch_00144"), ("city=Alder", "batch_00145")]


def test_new_reading_updates_interpolated_values_days_away(spark, tmp_path):
    daily_readings = [
        reading(1, START + day * DAY, humidity=50.0 + day) for day in range(9)
    ]
    chunks = [
        [
            *daily_readings,
            reading(1, START + DAY, pm10=10.0),
            reading(1, START + 7 * DAY, pm10=2000.0),
        ],
        [
            reading(1, START + 4 * DAY, pm10=-900.0),
            reading(1, START + 2 * DAY + 5 * HOUR, pm1=3.0),
        ],
        [reading(1, START - 3 * DAY), reading(1, START + 12 * DAY, humidity=0.0)],
    ]
    for chunk in chunks:
        append_table_file(tmp_path, "readings", chunk)
        assert_rows_equal(
            stream_resample(spark, str(tmp_path), str(tmp_path / "output")),
            filling.resample_grid(Tables(tmp_path)),
        )


def test_outage_alert_is_opened_closed_and_retracted(spark, tmp_path):
    def append_and_get_alerts(*events):
        append_table_file(
            tmp_path,
            "readings",
            [
                reading(sensor, START + hours * HOUR, pm1=1.0)
                for sensor, hours in events
            ],
        )
        alerts = collect(
            stream_outage_alerts(spark, str(tmp_path), str(tmp_path / "output"))
        )
        return [
            (row["sensor"], row["resumed_at"], row["silent_minutes"]) for row in alerts
        ]

    assert append_and_get_alerts((1, 0), (2, 25)) == [(1, None, 25 * 60)]
    assert append_and_get_alerts((1, 48)) == [(1, START + 48 * HOUR, 48 * 60)]
    assert append_and_get_alerts((1, 24)) == []


def test_provisional_fills_are_revised_as_gap_grows_and_closes(spark, tmp_path):
    rng = random.Random(8)
    append_table_file(
        tmp_path,
        "sensor_registry",
        [{"sensor": sensor, "feed": "flat", "city": "Alder"} for sensor in (1, 2)],
    )

    def append_and_run(start_slot, end_slot, sensors):
        append_table_file(
            tmp_path,
            "readings",
            [
                reading(
                    sensor, START + slot * SLOT, **generate_air_metrics(slot, 0, rng)
                )
                for sensor in sensors
                for slot in range(start_slot, end_slot)
            ],
        )
        rows = collect(
            stream_provisional_fill(spark, str(tmp_path), str(tmp_path / "output"))
        )
        target_row = next(
            row for row in rows if (row["sensor"], row["ts"]) == (1, START + 130 * SLOT)
        )
        return rows, (
            target_row["data_source"],
            target_row["is_open"],
            target_row["revision"],
        )

    append_table_file(
        tmp_path,
        "readings",
        [
            reading(1, START + slot * SLOT, **generate_air_metrics(slot, 0, rng))
            for slot in range(122)
        ],
    )
    assert append_and_run(0, 150, [2])[1] == ("spatial", True, 1)
    assert append_and_run(150, 250, [2])[1] == ("climatology", True, 2)
    assert append_and_run(250, 900, [2])[1] == ("sensor_down", True, 3)
    rows, target_state = append_and_run(900, 910, [1, 2])
    assert target_state == ("sensor_down", False, 4)
    assert not any(row.pop("is_open") or not row.pop("revision") for row in rows)
    assert_rows_equal(rows, filling.fill_readings(Tables(tmp_path)))


def make_five_week_dataset():
    """Generate five weeks of readings for five sensors.

    Sensor 1 stops reporting after a day, 2 stops reporting one metric, 3 and 4 have gaps that
    exercise donor and median fills, and 5 has no city.
    """
    rng, readings = random.Random(11), []
    for slot in range(0, 35 * 288, 3):
        offline = {
            1: slot > 288,
            3: 2000 < slot % 2016 + 1990 < 2050 or 9100 < slot < 9300,
            4: 6000 < slot < 6200,
        }
        for sensor in (
            sensor_id for sensor_id in range(1, 6) if not offline.get(sensor_id)
        ):
            null_metrics = (
                {"pm1": None}
                if sensor == 2 and slot > 60 or sensor == 5 and slot < 8000
                else {}
            )
            readings.append(
                reading(
                    sensor,
                    START + slot * SLOT,
                    **generate_air_metrics(slot, sensor / 10, rng) | null_metrics,
                )
            )
    return readings


def test_provisional_fills_are_independent_of_micro_batch_boundaries(spark, tmp_path):
    def run_in_chunks(name, *chunks):
        tables_dir = tmp_path / name
        append_table_file(
            tables_dir,
            "sensor_registry",
            [
                {"sensor": sensor, "feed": "flat", "city": "Alder"}
                for sensor in (1, 2, 3, 4)
            ],
        )
        for chunk in chunks:
            append_table_file(tables_dir, "readings", chunk)
            grid_df = stream_provisional_fill(
                spark, str(tables_dir), str(tables_dir / "output")
            )
        return collect(grid_df.drop("revision"))

    readings = make_five_week_dataset()
    future_dated = reading(4, START + 135 * DAY, pm1=1.0) | {
        "received_at": START + 35 * DAY
    }
    single_batch_rows = run_in_chunks("whole", [*readings, future_dated])
    assert Counter(row["sensor"] for row in single_batch_rows) == dict.fromkeys(
        range(1, 6), 35 * 288 - 2
    )
    label_counts = Counter(
        (row["sensor"], row["data_source"]) for row in single_batch_rows
    )
    assert (label_counts[1, "sensor_down"], label_counts[2, "sensor_down"]) == (
        35 * 288 - 2 - 295,
        35 * 288 - 2 - 67,
    )
    assert (
        label_counts[3, "spatial"]
        and label_counts[3, "climatology"]
        and label_counts[4, "climatology"]
    )
    report_path = tmp_path / "whole/output/reports/micro_batch_00000000.json"
    assert json.loads(report_path.read_text()) == {"dropped": {"future": 1}}
    late = readings[7000:7400]
    on_time = readings[:7000] + readings[7400:]
    assert_rows_equal(
        run_in_chunks("cut", on_time[:5000], on_time[5000:-300], late, on_time[-300:]),
        single_batch_rows,
    )
