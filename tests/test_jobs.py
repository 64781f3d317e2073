"""Compare each job that has an exact expected result with its brute-force reference implementation on dirty data."""

from typing import NamedTuple

import pytest

from sensorgrid import FillSettings
from sensorgrid.catalog import all_jobs
from tests.brute_force import donors, feeds, filling, fleet, jobs
from tests.brute_force.basics import SLOT
from tests.made_up import START

JOBS = all_jobs()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (donors, feeds, filling, fleet, jobs)
    for name in JOBS
    if hasattr(module, name)
}
JOB_ARGUMENTS = {
    "extract_public_readings": {"start": START + 10 * SLOT, "end": START + 200 * SLOT},
    "replay_range": {"start": START + 5 * SLOT, "end": START + 305 * SLOT},
    "fill_from_history": {"split": START + 140 * SLOT},
    "silent_sensors": {"as_of": START + 620 * SLOT},
    "ingest_and_deliver": {"until": START + 200 * SLOT},
    "recover_renamed_columns": {
        "aliases": {"Timestamp": "TIMESTAMP", "PM2.5": "NO2", "REMARK": "PM10"}
    },
    "repair_monthly_files": {"movable": ["pressure", "co2"]},
    "learned_gap_model": {"split": START + 300 * SLOT},
    "next_hour_forecast": {"split": START + 300 * SLOT},
}
BATCH_JOBS = sorted(name for name in REFERENCE_IMPLEMENTATIONS if "stream" not in name)
INDIRECTLY_TESTED_JOBS = {"learn_history", "fill_with_history"}
PARTITIONED_JOBS = (
    "fill_readings",
    "sensor_correlation",
    "calibrated_spatial_fill",
    "tier_holdout_errors",
    "gap_runs",
    "metadata_history",
    "network_blackouts",
    "stuck_value_runs",
)
SMALL_PARTITION_SETTINGS = FillSettings(block_slots=17, panel_sensors=3, tile_slots=50)
COLUMN_COUNTS = {
    "fill_readings": 14,
    "core_backfill": 14,
    "extended_backfill": 25,
    "core_stream_ingest": 16,
    "write_batches": 8,
}


class JobCase(NamedTuple):
    job: str
    in_tiny_units: bool = False
    on_empty_tables: bool = False


def parametrize_jobs(job_names, **case_options):
    return pytest.mark.parametrize(
        "case",
        [JobCase(name, **case_options) for name in job_names],
        ids=list(job_names),
    )


def test_synthetic_tables_cover_all_cases(odd):
    assert len({row["outcome"] for row in filling.fill_summary(odd)}) == 6
    assert len({row["kind"] for row in filling.flag_outages(odd)}) == 3
    assert len({row["reason"] for row in feeds.quarantine_records(odd)}) == 6
    assert len({row["status"] for row in feeds.page_chain_audit(odd)}) == 4
    assert len({row["continuity"] for row in jobs.batch_sequence_audit(odd)}) == 4
    assert len({row["outcome"] for row in jobs.deliver_batches(odd)}) == 3
    assert {None, 1, 2, 3} <= {
        row["fill_round"] for row in donors.cascade_spatial_fill(odd)
    }
    assert max(row["hops"] for row in donors.donor_groups(odd)) >= 3
    for backfill in (jobs.core_backfill, jobs.extended_backfill):
        assert "spatial" in {row["data_source"] for row in backfill(odd)}
