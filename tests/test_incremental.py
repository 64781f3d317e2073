"""The cost of an incremental run must scale with the new data, not with the stored history."""

import json
import random
from functools import partial
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from sensorgrid import EXTENDED_METRICS, FillSettings
from sensorgrid.plans import ingest
from sensorgrid.plans.main_loop import ingest_and_deliver
from sensorgrid.plans.renamed_columns import recover_renamed_columns
from sensorgrid.sinks import keyed_table
from sensorgrid.sinks.archive import archive_table
from sensorgrid.sources import devices, records, stations
from tests.brute_force import jobs
from tests.brute_force.basics import DAY, HOUR, LOCAL_TZ, ORIGIN, SLOT, WINDOW
from tests.brute_force.feeds import scan_station_csv
from tests.made_up import START, generate_air_metrics, payload, reading
from tests.support import (
    Tables,
    assert_rows_equal,
    collect,
    read_files,
    append_table_file,
    write_tables,
)
from tests.test_jobs import JOB_ARGUMENTS, JOBS


@pytest.fixture
def parsed(monkeypatch):
    """Record the IDs of the responses passed to each parser, keyed by table."""
    ids_by_table = {}

    def spy_on_parser(module, parser_name, table, id_column):
        def record_and_parse(responses_df, *args, **kwargs):
            ids_by_table.setdefault(table, []).extend(
                row[0] for row in responses_df.select(id_column).collect()
            )
            return original_parser(responses_df, *args, **kwargs)

        original_parser = getattr(module, parser_name)
        monkeypatch.setattr(module, parser_name, record_and_parse)

    spy_on_parser(records, "with_document", "record_pages", "page_id")
    spy_on_parser(devices, "with_document", "device_payloads", "payload_id")
    spy_on_parser(stations, "split_bodies", "station_payloads", "payload_id")
    return ids_by_table


def page(page_id, window_start, *timestamps, sensor=21):
    values = [{"value": 7, "value_type": "P2"}]
    results = [
        {
            "id": 1,
            "sensor": sensor,
            "timestamp": ts.isoformat(),
            "sensordatavalues": values,
        }
        for ts in timestamps
    ]
    bounds = {"window_start": window_start, "window_end": window_start + WINDOW}
    return {"page_id": page_id, "body": json.dumps({"results": results}), **bounds}


def make_station_payload(payload_id, *timestamps):
    lines = (f"{ts.astimezone(LOCAL_TZ):%Y-%m-%d %H:%M:%S},7" for ts in timestamps)
    return payload(payload_id, "st-a", 0, "\n".join(["TIMESTAMP,PM10", *lines]))


def test_parses_only_new_pages_and_pages_with_records_in_window(
    spark, odd, tmp_path, parsed
):
    start = START + 4 * WINDOW
    output = str(tmp_path / "output")
    cross_window_page = page(-1, ORIGIN, ORIGIN, start + HOUR, sensor=22)
    new_page = page(-2, START, START)
    write_tables(
        tmp_path,
        sensor_registry=odd.sensor_registry,
        record_pages=[*odd.record_pages, cross_window_page],
    )
    ingest.core_window_batches(
        spark, str(tmp_path), output, start=START, end=START + HOUR
    )
    append_table_file(tmp_path, "record_pages", [new_page])
    for new_page_ids in ([-2], []):
        parsed.clear()
        result_df = ingest.core_window_batches(
            spark, str(tmp_path), output, start=start, end=start + WINDOW
        )
        assert sorted(parsed["record_pages"]) == [*new_page_ids, -1, 8 * 700, 9 * 700]
        assert_rows_equal(
            result_df,
            [
                row
                for row in jobs.core_window_batches(Tables(tmp_path))
                if row["batch_number"] == 148
            ],
        )


def test_payloads_are_parsed_once_and_then_only_for_their_window(
    spark, odd, tmp_path, parsed
):
    ingest.extended_window_batches(spark, odd.folder, str(tmp_path))
    for table in ("device_payloads", "station_payloads"):
        assert sorted(parsed.pop(table)) == sorted(
            row["payload_id"] for row in getattr(odd, table)
        )
    start = START + 4 * WINDOW
    result_df = ingest.extended_window_batches(
        spark, odd.folder, str(tmp_path), start=start, end=start + WINDOW
    )
    assert_rows_equal(
        result_df,
        [
            row
            for row in jobs.extended_window_batches(odd)
            if row["batch_number"] == 148
        ],
    )
    expected_ids = {
        row["payload_id"]
        for row in scan_station_csv(odd)
        if start <= row["ts"] < start + WINDOW
    }
    assert sorted(parsed["station_payloads"]) == sorted(expected_ids)


def test_new_timestamp_alias_applies_to_already_indexed_payloads(spark, odd, tmp_path):
    renamed_payload = make_station_payload(1, START + HOUR)
    renamed_payload["body"] = renamed_payload["body"].replace("TIMESTAMP", "Time")
    tables = write_tables(
        tmp_path,
        sensor_registry=odd.sensor_registry,
        station_payloads=[renamed_payload],
    )
    run_job = partial(
        ingest.extended_window_batches,
        spark,
        tables.folder,
        str(tmp_path / "output"),
        start=START,
    )
    assert [
        run_job(aliases=aliases).count() for aliases in (None, {"Time": "TIMESTAMP"})
    ] == [0, 1]


def test_rerun_skips_parsing_and_writing_and_retries_undelivered_files(
    spark, odd, tmp_path, parsed
):
    def run_job():
        files_df = ingest_and_deliver(
            spark, odd.folder, str(tmp_path), **JOB_ARGUMENTS["ingest_and_deliver"]
        )
        return collect(files_df.drop("queue_position"))

    first_run = run_job()
    written_files = [read_files(tmp_path / profile) for profile in ("core", "extended")]
    outcomes = {(row["is_new"], row["outcome"]) for row in first_run}
    assert outcomes >= {(True, "delivered"), (True, "held"), (False, "failed")}
    parsed.clear()
    undelivered = [
        row | {"is_new": False, "row_count": None}
        for row in first_run
        if row["outcome"] != "delivered"
    ]
    assert_rows_equal(run_job(), undelivered)
    assert not parsed and written_files == [
        read_files(tmp_path / profile) for profile in ("core", "extended")
    ]
    delivered = [
        {"city": row["city"], "entry": row["file_name"]}
        for row in first_run
        if row["outcome"] == "delivered"
    ]
    assert_rows_equal(Tables(tmp_path).delivery_ledger, odd.delivery_ledger + delivered)


def test_recovered_windows_replace_only_their_own_rows(spark, odd, tmp_path):
    aliases = {"PM2.5": "NO2"}
    original_rows = collect(
        ingest.extended_window_batches(spark, odd.folder, str(tmp_path))
    )
    assert recover_renamed_columns(
        spark, odd.folder, str(tmp_path), aliases={}
    ).isEmpty()
    recovered_rows = collect(
        recover_renamed_columns(spark, odd.folder, str(tmp_path), aliases=aliases)
    )
    assert {
        (row["sensor"], row["no2"], row["gained_cells"]) for row in recovered_rows
    } == {(42, 1, 1)}
    archive_df = archive_table(
        spark, str(tmp_path / "extended/archive"), FillSettings(EXTENDED_METRICS)
    ).read()
    assert_rows_equal(
        archive_df,
        recovered_rows + [row for row in original_rows if row["sensor"] != 42],
    )
    assert_rows_equal(
        archive_df,
        collect(ingest.extended_window_batches(spark, odd.folder, aliases=aliases)),
    )


def make_hourly_rows(table, start, num_hours, sensors):
    """Build rows for a streaming source table with one reading per sensor per hour, beginning at ``start``."""
    timestamps = [start + hour * HOUR for hour in range(num_hours)]
    rng = random.Random(num_hours)
    base_id = (start - ORIGIN) // SLOT
    if table == "record_pages":
        return [
            page(100 * base_id + sensor, start, *timestamps, sensor=sensor)
            for sensor in sensors
        ]
    if table == "station_payloads":
        return [make_station_payload(base_id, *timestamps)]
    if table == "device_payloads":
        body = json.dumps(
            {
                "historical": {
                    "instant": [{"ts": ts.isoformat(), "p2": 7} for ts in timestamps]
                }
            }
        )
        return [
            payload(base_id, f"dev-{sensor}", 0, body) | {"fetched_at": timestamps[-1]}
            for sensor in sensors
        ]
    rows = [
        reading(sensor, ts, **generate_air_metrics(hour, 0, rng))
        for sensor in sensors
        for hour, ts in enumerate(timestamps)
    ]
    return [row | {"line_id": base_id, "data_source": "raw"} for row in rows]


@pytest.mark.parametrize(
    "job, table",
    [
        ("core_stream_ingest", "record_pages"),
        ("extended_stream_ingest", "station_payloads"),
        ("stream_archive_upsert", "slot_archive"),
        ("stream_donor_correlation", "readings"),
        ("stream_device_dedup", "device_payloads"),
    ],
)
def test_micro_batch_io_does_not_grow_with_history(
    spark, odd, tmp_path, monkeypatch, job, table
):
    now = ORIGIN + 29 * DAY + 2 * HOUR
    existing_paths = keyed_table.existing_paths
    read_row_counts = []

    def track_reads(names, root):
        paths = existing_paths(names, root)
        read_row_counts.extend(
            pq.read_metadata(urlparse(path).path).num_rows for path in paths
        )
        return paths

    def measure_batch_io(history_days):
        input_dir = tmp_path / f"tables-{history_days}"
        output_dir = tmp_path / f"output-{history_days}"
        history = make_hourly_rows(
            table, now - history_days * DAY, 24 * history_days, (21, 22)
        )
        write_tables(input_dir, sensor_registry=odd.sensor_registry, **{table: history})
        JOBS[job](spark, str(input_dir), str(output_dir))
        old_mtimes = {
            path: path.stat().st_mtime_ns for path in output_dir.rglob("*.parquet")
        }
        append_table_file(input_dir, table, make_hourly_rows(table, now, 1, [21]))
        read_row_counts.clear()
        JOBS[job](spark, str(input_dir), str(output_dir))
        written_paths = [
            path
            for path in output_dir.rglob("*.parquet")
            if path.stat().st_mtime_ns != old_mtimes.get(path)
        ]
        assert not any("sensor=22" in path.parts for path in written_paths)
        return sum(read_row_counts), sum(
            pq.read_metadata(path).num_rows for path in written_paths
        )

    monkeypatch.setattr(keyed_table, "existing_paths", track_reads)
    assert measure_batch_io(28) == measure_batch_io(14) > (0, 0)
