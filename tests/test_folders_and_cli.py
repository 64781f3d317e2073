"""Tests for folder-backed tables and the CLI."""

from datetime import datetime

import pytest

from sensorgrid import FillSettings, IngestWindows, cli
from sensorgrid.catalog import all_jobs
from sensorgrid.plans.archive import write_batches, write_sensor_months
from tests.brute_force import fleet
from tests.brute_force.basics import UTC
from tests.support import assert_rows_equal


def test_parses_header_aliases_from_key_value_pairs():
    command = "recover_renamed_columns in --aliases PM2.5=PM2_5 T=TEMPERATURE"
    args = vars(cli.build_parser().parse_args(command.split()))
    assert args["aliases"] == {"PM2.5": "PM2_5", "T": "TEMPERATURE"}


def test_maps_cli_options_to_job_arguments_and_settings():
    command = (
        "core_backfill in --output out --city Alder --start 2025-07-01T03:00+03:00"
        " --donor-minutes 120 --whole-gaps-only --minutes 60"
    )
    args = vars(cli.build_parser().parse_args(command.split()))
    assert cli.build_job_kwargs(all_jobs()["core_backfill"], args) == {
        "output": "out",
        "city": "Alder",
        "start": datetime(2025, 7, 1, tzinfo=UTC),
        "settings": FillSettings(donor_minutes=120, whole_gaps_only=True),
        "windows": IngestWindows(minutes=60),
    }


def test_replay_range_requires_start_and_end(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["replay_range", "in"])
    assert "--start, --end" in capsys.readouterr().err
    assert "replay_range" in cli.build_parser().format_help()


def test_runs_job_from_cli(spark, odd, tmp_path, monkeypatch):
    captured_conf = {}
    monkeypatch.setattr(
        cli,
        "build_session",
        lambda name, options: captured_conf.update(options) or spark,
    )
    cli.main(
        [
            "ingest_summary",
            odd.folder,
            "--result",
            str(tmp_path / "result"),
            "--conf",
            "spark.app.note=a=b",
        ]
    )
    assert captured_conf == {"spark.app.note": "a=b"}
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")), fleet.ingest_summary(odd)
    )
