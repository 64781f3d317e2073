"""A backfill must write its archive without shuffling a row per slot, and still count every cell in its report."""

import json

from sensorgrid import FillSettings
from sensorgrid.operators.provenance import TALLY, count_outcomes, with_outcome_counts
from sensorgrid.plans.ingest import extended_backfill
from sensorgrid.settings import EXTENDED_METRICS
from sensorgrid.sinks.archive import archive_table
from tests.brute_force.basics import HOUR
from tests.made_up import START
from tests.support import assert_rows_equal, collect, noting_stages, write_tables


def test_backfill_avoids_per_slot_shuffle_and_reports_every_cell(spark, tmp_path):
    # Synthetic payload with hourly readings from one station.
    lines = [
        f"{START + hour * HOUR:%Y-%m-%d %H:%M:%S},{hour % 17}\n" for hour in range(251)
    ]
    timestamps = dict.fromkeys(["window_start", "window_end", "fetched_at"], START)
    tables = write_tables(
        tmp_path,
        sensor_registry=[
            {"sensor": 1, "feed": "station", "device_key": "a", "city": "Alder"}
        ],
        station_payloads=[
            {
                "payload_id": 1,
                "device_key": "a",
                "body": "".join(["TIMESTAMP,PM10\n", *lines]),
                **timestamps,
            }
        ],
    )
    with noting_stages(spark) as stages:
        rows = collect(extended_backfill(spark, tables.folder, str(tmp_path)))
    assert (
        len(rows) == 3001
        and max(stage.shuffleWriteRecords() for stage in stages) < len(rows) / 4
    )
    cell_counts = json.loads((tmp_path / "extended/reports/backfill.json").read_text())[
        "cells"
    ]
    assert cell_counts == dict.fromkeys(cell_counts, 0) | {
        "raw": 251,
        "interpolated": 2750,
        "unfilled": 15 * 3001,
    }
    archive = archive_table(
        spark,
        str(tmp_path / "extended/archive"),
        FillSettings(metrics=EXTENDED_METRICS),
    )
    assert_rows_equal(archive.read(), rows)


def test_tally_column_and_state_columns_give_same_outcome_counts(spark):
    state_exprs = (
        f"IF(id < 6, id, pmod(xxhash64(id, '{metric}'), 8) - 2) AS {metric}_state"
        for metric in EXTENDED_METRICS
    )
    grid_df = spark.range(100).selectExpr(*state_exprs)
    counts = count_outcomes(
        with_outcome_counts(grid_df, EXTENDED_METRICS).select(TALLY), EXTENDED_METRICS
    )
    assert (
        counts == count_outcomes(grid_df, EXTENDED_METRICS)
        and sum(counts.values()) == 1600
    )
