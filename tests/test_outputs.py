"""Tests for job output files, idempotency and recovery from interrupted runs."""

import csv
import io
import json
import shutil
from collections import Counter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sensorgrid.plans import archive, delivery, feeds, ingest
from sensorgrid.plans.filling import fill_from_history
from sensorgrid.runtime import materialize, scratch_scope
from sensorgrid.sinks.archive import archive_table
from sensorgrid.sinks.file_tasks import commit_files, stage_files
from sensorgrid.sinks.keyed_table import KeyedTable, with_shard
from tests.brute_force import feeds as expected_feeds
from tests.brute_force import filling, jobs
from tests.brute_force.basics import (
    CORE_METRICS,
    DAY,
    HOUR,
    LOCAL_TZ,
    SLOT,
    finite_or_none,
    local_month,
)
from tests.made_up import ALDER, MONTHLY_HEADER, START, reading
from tests.support import (
    Tables,
    assert_rows_equal,
    collect,
    read_files,
    append_table_file,
    write_tables,
)


def parse_csv_rows(content):
    return list(csv.DictReader(io.StringIO(content.decode(), newline="")))


def parse_batch_path(batch_path):
    folder, name = batch_path.split("/")
    return unquote(folder.removeprefix("city=")), int(name.split("_")[1])


def read_report(path):
    return json.loads(path.read_text())


def reported(folder, column):
    return {
        json.loads(line)[column]
        for path in folder.glob("*.json")
        for line in path.read_text().splitlines()
    }


def test_window_job_writes_batches_archive_and_quarantine_idempotently(
    spark, odd, tmp_path
):
    ingest.core_window_batches(spark, odd.folder, str(tmp_path))
    first_run_files = read_files(tmp_path)
    expected = jobs.core_window_batches(odd)
    batches = read_files(tmp_path / "core/batches")
    row_counts = {
        parse_batch_path(path): len(parse_csv_rows(content))
        for path, content in batches.items()
    }
    assert row_counts == Counter((row["city"], row["batch_number"]) for row in expected)
    assert "core/archive/sensor=21/local_month=2025-08/rows.parquet" in first_run_files
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "core/archive")).drop("local_month"), expected
    )

    reasons = Counter(row["reason"] for row in expected_feeds.quarantine_records(odd))
    reasons["broken_page"] = sum(
        expected_feeds.page_results(page) is None for page in odd.record_pages
    )
    assert (
        Counter(
            row["reason"]
            for row in collect(spark.read.parquet(str(tmp_path / "core/quarantine")))
        )
        == reasons
    )
    assert read_report(tmp_path / "core/reports/window_batches.json")["input"] == {
        **reasons,
        "accepted": len(expected_feeds.get_valid_records(odd)),
    }

    ingest.core_window_batches(spark, odd.folder, str(tmp_path))
    assert read_files(tmp_path) == first_run_files


def test_window_job_processes_full_windows_for_one_city(spark, odd):
    result_df = ingest.core_window_batches(
        spark, odd.folder, start=START + 6 * HOUR, end=START + 11 * HOUR, city=ALDER
    )
    assert_rows_equal(
        result_df,
        [
            row
            for row in jobs.core_window_batches(odd)
            if row["city"] == ALDER and row["batch_number"] in (145, 146)
        ],
    )


def test_backfill_reports_cell_counts_per_tier(spark, odd, tmp_path):
    ingest.core_backfill(spark, odd.folder, str(tmp_path))
    cell_counts = read_report(tmp_path / "core/reports/backfill.json")["cells"]
    assert Counter(cell_counts) == Counter(
        row["outcome", metric]
        for row in jobs.core_backfill(odd)
        for metric in CORE_METRICS
    )
    assert_rows_equal(
        archive_table(spark, str(tmp_path / "core/archive")).read(),
        jobs.core_backfill(odd),
    )


def test_batch_files_have_header_are_sorted_and_round_trip(spark, odd, tmp_path):
    archive.write_batches(spark, odd.folder, str(tmp_path))
    archive_by_key = {
        (str(row["sensor"]), str(row["ts"].astimezone(LOCAL_TZ))): row
        for row in jobs.dedup_archive(odd)
    }
    for content in read_files(tmp_path).values():
        rows = parse_csv_rows(content)
        assert content.decode().startswith(f"{MONTHLY_HEADER}\n")
        assert [row["timestamp"] for row in rows] == sorted(
            row["timestamp"] for row in rows
        )
        for row in rows:
            source = archive_by_key[row["sensor"], row["timestamp"]]
            assert row["software_version"] == (source["software_version"] or "")
            assert (float(row["PM2_5"]) if row["PM2_5"] else None) == finite_or_none(
                source["pm2_5"]
            )


def test_delivery_rerun_retries_only_undelivered_batches(spark, odd, tmp_path):
    first_run = collect(delivery.deliver_batches(spark, odd.folder, str(tmp_path)))
    second_run_df = delivery.deliver_batches(spark, odd.folder, str(tmp_path))
    assert_rows_equal(
        second_run_df, [row for row in first_run if row["outcome"] != "delivered"]
    )
    delivered = [
        {"city": row["city"], "entry": row["file_name"]}
        for row in first_run
        if row["outcome"] == "delivered"
    ]
    assert_rows_equal(Tables(tmp_path).delivery_ledger, odd.delivery_ledger + delivered)
    assert "batch_7.csv" in reported(
        tmp_path / "reports/files_without_number", "file_name"
    )


def test_quarantine_rerun_overwrites_accepted_and_rejected_records(
    spark, odd, tmp_path
):
    unregistered = write_tables(
        tmp_path / "unregistered", record_pages=odd.record_pages
    )
    feeds.quarantine_records(spark, unregistered.folder, str(tmp_path))
    feeds.quarantine_records(spark, odd.folder, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "accepted")),
        expected_feeds.get_valid_records(odd),
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejected")),
        expected_feeds.quarantine_records(odd),
    )


def test_device_history_scan_preserves_full_entry_json(spark, odd):
    bodies = {payload["payload_id"]: payload["body"] for payload in odd.device_payloads}
    entries = collect(feeds.scan_device_history(spark, odd.folder))
    for row in entries:
        history = json.loads(bodies[row["payload_id"]])["historical"]
        assert (
            json.loads(row.pop("entry_json"))
            == history[row["tier"]][row["entry_no"] - 1]
        )
    assert_rows_equal(entries, expected_feeds.flatten_device_history(odd))


def test_bad_payloads_are_quarantined_with_their_bodies(spark, odd, tmp_path):
    feeds.isolate_bad_payloads(spark, odd.folder, str(tmp_path))
    bad_payloads = [
        row
        for row in expected_feeds.isolate_bad_payloads(odd)
        if row["status"] in ("failed", "corrupt")
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("payload_range"),
        bad_payloads,
    )


def test_merge_late_readings_is_idempotent(spark, odd, tmp_path):
    archive.merge_late_readings(spark, odd.folder, str(tmp_path))
    first_run_files = read_files(tmp_path)
    archive.merge_late_readings(spark, odd.folder, str(tmp_path))
    assert read_files(tmp_path) == first_run_files
    assert_rows_equal(
        archive_table(spark, str(tmp_path / "archive")).read(),
        jobs.merge_late_readings(odd),
    )


def test_dedup_preserves_merged_rows_unless_a_newer_line_was_appended(
    spark, odd, tmp_path
):
    tables = write_tables(
        tmp_path, readings=odd.readings, slot_archive=odd.slot_archive
    )
    output = str(tmp_path / "output")
    merged = collect(archive.merge_late_readings(spark, tables.folder, output))
    updated = next(row for row in merged if row["merge_action"] == "updated")
    newer = updated | {"line_id": 10_000, "pm1": 123.0}
    append_table_file(tmp_path, "slot_archive", [newer])
    archive.dedup_archive(spark, tables.folder, output)
    assert_rows_equal(
        archive_table(spark, f"{output}/archive").read(),
        [newer if row is updated else row for row in merged],
    )


def test_replay_rewrites_only_changed_month_partitions(spark, odd, tmp_path):
    readings = [row for row in odd.readings if row["sensor"] == 2]
    tables = write_tables(tmp_path, readings=readings, slot_archive=odd.slot_archive)
    output = tmp_path / "output"
    archive.dedup_archive(spark, tables.folder, str(output))
    mtimes_before = {
        path: path.stat().st_mtime_ns
        for path in (output / "archive").rglob("rows.parquet")
    }
    append_table_file(
        tmp_path,
        "slot_archive",
        [odd.slot_archive[0] | {"sensor": 1, "ts": START + 9 * DAY, "line_id": -5}],
    )

    merged_df = archive.replay_range(
        spark, tables.folder, str(output), start=START, end=START + HOUR
    )
    expected = jobs.replay_range(Tables(tmp_path), START, START + HOUR)
    assert_rows_equal(merged_df, expected)
    assert_rows_equal(archive_table(spark, str(output / "archive")).read(), expected)
    mtimes_after = {
        path: path.stat().st_mtime_ns
        for path in (output / "archive").rglob("rows.parquet")
    }
    rewritten = sorted(
        path.parts[-3:-1]
        for path in mtimes_after
        if mtimes_after[path] != mtimes_before.get(path)
    )
    assert rewritten == [
        ("sensor=1", "local_month=2025-08"),
        ("sensor=2", "local_month=2025-07"),
    ]
    assert len(mtimes_after) > len(rewritten)


def test_append_splits_large_partition_and_preserves_existing_files(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr("sensorgrid.sinks.archive.ROWS_PER_FILE", 100)
    duplicates = [
        odd.slot_archive[0] | {"sensor": 1, "ts": START, "line_id": line_id}
        for line_id in range(250)
    ]
    tables = write_tables(
        tmp_path,
        slot_archive=duplicates,
        readings=[odd.readings[0] | {"sensor": 1, "ts": START}],
    )
    output, old_files = tmp_path / "output", {}
    for run in (1, 2):
        (counts,) = collect(
            archive.append_sensor_months(spark, tables.folder, str(output))
        )
        assert (counts["rows_before"], counts["rows_added"], counts["rows_after"]) == (
            249 + run,
            1,
            250 + run,
        )
        files = read_files(output / "appended/sensor=1/local_month=2025-07")
        assert len(files) == 3 + run and old_files.items() <= files.items()
        old_files = files


def test_interrupted_initial_load_resumes_without_data_loss(spark, odd, tmp_path):
    tables = write_tables(tmp_path / "tables", slot_archive=odd.slot_archive)
    archive.append_sensor_months(spark, tables.folder, str(tmp_path / "whole"))
    sensor_partition = next((tmp_path / "whole/appended").glob("sensor=*"))
    shutil.copytree(
        sensor_partition, tmp_path / "stopped/appended" / sensor_partition.name
    )
    counts = collect(
        archive.append_sensor_months(spark, tables.folder, str(tmp_path / "stopped"))
    )
    assert sum(row["rows_after"] for row in counts) == len(odd.slot_archive)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "stopped/appended")).drop("local_month"),
        odd.slot_archive,
    )


def test_shard_count_scales_with_keys_and_assignments_are_stable(spark, tmp_path):
    def assign_shards(num_keys):
        keys_df = spark.range(num_keys).selectExpr("string(id) AS key")
        return dict(with_shard(keys_df, "key", str(tmp_path / "shards"), 100).collect())

    initial = assign_shards(60)
    expanded = assign_shards(2000)
    assert set(initial.values()) == {0} and initial.items() <= expanded.items()
    assert (
        len(Counter(expanded.values())) == 20
        and max(Counter(expanded.values()).values()) < 150
    )


def test_file_can_span_multiple_arrow_batches(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        {"id": "bigint"},
        ("id",),
        {"part": "id div 25000"},
    )
    table.replace(spark.range(60_000))
    for part, ids in enumerate(
        [range(25_000), range(25_000, 50_000), range(50_000, 60_000)]
    ):
        assert pq.read_table(tmp_path / f"table/part={part}/rows.parquet")[
            "id"
        ].to_pylist() == list(ids)


def test_failed_or_stale_task_does_not_overwrite_committed_file(tmp_path):
    def stage(text, should_fail=False):
        def generate_batches():
            file = {"path": "city/batch.csv", "full_name": None}
            yield pa.record_batch(
                {"_new_file": [file], "_is_row": [True], "line": [text]}
            )
            if should_fail:
                raise RuntimeError("the executor was lost")

        return list(stage_files(generate_batches(), tmp_path.as_uri(), "header\n"))

    def commit(staged):
        list(commit_files(staged, tmp_path.as_uri()))

    commit(first_attempt := stage("old\n"))
    with pytest.raises(RuntimeError, match="lost"):
        stage("half", should_fail=True)
    assert read_files(tmp_path) == {"city/batch.csv": b"header\nold\n"}
    commit(stage("new\n"))
    assert read_files(tmp_path) == {"city/batch.csv": b"header\nnew\n"}
    stage("old\n")
    commit(first_attempt)
    assert (tmp_path / "city/batch.csv").read_bytes() == b"header\nnew\n"


@pytest.mark.parametrize("slots, filled", [(60, 60), (73, 0)])
def test_history_fills_metric_missing_for_an_entire_short_run(
    spark, tmp_path, slots, filled
):
    """Both sensors report the slot index, so their correlation is 1 and the donor value is the expected fill."""
    readings = [
        reading(
            sensor,
            START + slot * SLOT,
            humidity=50.0,
            pm1=None if sensor == 1 and slot >= 120 else float(slot),
        )
        for sensor in (1, 2)
        for slot in range(120 + slots)
    ]
    registry = [{"sensor": sensor, "feed": "flat", "city": ALDER} for sensor in (1, 2)]
    tables = write_tables(tmp_path, readings=readings, sensor_registry=registry)
    split = START + 120 * SLOT
    rows = collect(fill_from_history(spark, tables.folder, split=split))
    assert sorted(
        row["pm1"] for row in rows if row["data_source"] == "spatial"
    ) == list(range(120, 120 + filled))
    assert_rows_equal(rows, filling.fill_from_history(tables, split))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    types = {"key": "bigint", "part": "string", "value": "string"}
    table = KeyedTable(
        spark,
        str(tmp_path / "odd name é"),
        types,
        key=("key",),
        folders={"folder": "part"},
    )
    old_rows = [
        (1, "a/b", "old"),
        (2, "a/b", "old"),
        (3, None, "old"),
        (4, "x" * 300, "old"),
    ]
    table.upsert(spark.createDataFrame(old_rows, table.schema))
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("rows.parquet")}
    table.upsert(
        spark.createDataFrame([(2, "a/b", None), (5, "..", "new")], table.schema)
    )
    assert [
        path.parent.name for path in mtimes if path.stat().st_mtime_ns != mtimes[path]
    ] == ["folder=a%2Fb"]
    values = {row["key"]: row["value"] for row in collect(table.read())}
    assert values == {1: "old", 2: None, 3: "old", 4: "old", 5: "new"}


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    outer_df = materialize(spark.range(3), "outside")
    files_before = set(read_files(checkpoint_dir))
    with scratch_scope(spark):
        assert all(
            checkpoint_dir in path
            for path in materialize(spark.range(3), "inside").inputFiles()
        )
    assert set(read_files(checkpoint_dir)) == files_before
    assert outer_df.count() == 3
