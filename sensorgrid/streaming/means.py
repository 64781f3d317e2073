"""Streaming slot means, either updated as late data arrives or emitted once after the watermark passes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.functions.times import bucket
from sensorgrid.operators.grid import (
    HAS_KEY,
    merge_slot_totals,
    totals_to_means,
    compute_slot_totals,
)
from sensorgrid.operators.shape import expand_metric_templates, slot_start
from sensorgrid.runtime import (
    materialize,
    resolve_output_folder,
    read_parquet_or_empty,
    run_concurrently,
    write_parquet_atomically,
)
from sensorgrid.settings import DEFAULTS, WINDOWS, FillSettings, IngestWindows
from sensorgrid.sinks.keyed_table import KeyedTable, sensor_shard
from sensorgrid.sinks.reports import report_stats
from sensorgrid.streaming.dropped import drop_reason, quarantine_dropped_readings
from sensorgrid.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream
from sensorgrid.streaming.slot_state import SlotState, filter_unmerged_rows


def stream_slot_means(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain slot means per sensor, excluding and counting readings that arrived behind the ingest cursor.

    Lateness is based on each row's ``received_at`` rather than a watermark, so the result is independent of
    micro-batch boundaries.
    """
    folder = resolve_output_folder(spark, output)
    state = SlotState(spark, f"{folder}/slots", settings.values_only())
    is_late = windows.is_late("ts", "received_at")

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        totals = compute_slot_totals(readings.where(f"NOT {is_late}"), state.settings)
        _, late_count = run_concurrently(
            spark, lambda: state.add(totals, batch_id), readings.where(is_late).count
        )
        report_stats(
            spark, folder, f"micro_batch_{batch_id:08d}", late_readings=late_count
        )

    stream = pace.read(spark, tables, "readings").where(HAS_KEY)
    run_stream(
        stream.select("sensor", "ts", "received_at", *settings.metrics),
        folder,
        process_batch,
        pace,
    )
    return state.table.read().select("sensor", "ts", "reading_count", *settings.metrics)


def stream_finalized_slots(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Append each slot's means exactly once, for consumers that cannot handle updates.

    Watermarks are tracked per sensor: a slot is finalized once the sensor's latest reading is one ingest window plus
    ``pause_minutes`` past the slot's end. Rows for that slot in later micro-batches are dropped as ``late``; use
    ``stream_slot_means`` to apply updates instead. Late rows are quarantined in ``dropped`` and counted in the
    micro-batch report. So are rows with a null sensor or timestamp, and rows timestamped more than ``pause_minutes``
    after their arrival, which would advance the watermark too far.
    """
    folder, settings = resolve_output_folder(spark, output), settings.values_only()
    delay_slots = math.ceil(
        (windows.minutes + windows.pause_minutes) / settings.slot_minutes
    )
    base_schema = dict.fromkeys(
        ["sensor", "slot", "reading_count", "batch_id"], "bigint"
    )
    state_schema = base_schema | expand_metric_templates(
        {"sum": "double", "count": "bigint"}, settings.metrics
    )
    pending_table = KeyedTable(
        spark,
        f"{folder}/unsettled",
        state_schema,
        ("sensor", "slot"),
        {"shard": sensor_shard()},
    )
    output_schema = {"sensor": "bigint", "ts": "timestamp", "reading_count": "bigint"}
    output_schema |= dict.fromkeys(settings.metrics, "double")

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        stored_totals = pending_table.read_beside(readings.where(HAS_KEY))
        watermarks = stored_totals.groupBy("sensor").agg(
            *aliased_columns(watermark=f"max(slot) - {delay_slots}")
        )
        reason = drop_reason(
            windows, late=f"{bucket('ts', settings.slot_seconds)} < watermark"
        )
        flagged_readings = readings.join(
            materialize(watermarks, "watermarks"), "sensor", "left"
        )
        flagged_readings = flagged_readings.select(
            *readings.columns, *aliased_columns(reason=reason)
        )
        new_totals = compute_slot_totals(
            flagged_readings.where("reason IS NULL"), settings
        ).select("*", *aliased_columns(batch_id=f"{batch_id}L"))
        totals = stored_totals.unionByName(
            filter_unmerged_rows(stored_totals, new_totals, ["sensor"], batch_id)
        )
        totals = materialize(
            merge_slot_totals(totals, settings, batch_id="max(batch_id)"), "totals"
        )
        updated_watermarks = totals.groupBy("sensor").agg(
            *aliased_columns(
                watermark=f"max(slot) - {delay_slots}", batch_id="max(batch_id)"
            )
        )
        totals = totals.drop("batch_id").join(updated_watermarks, "sensor")
        finalized_slots = totals_to_means(
            totals.where("slot < watermark"), settings
        ).select("*", *aliased_columns(ts=slot_start(settings)))
        # Write both outputs before updating the state, so a replayed micro-batch leaves them unchanged.
        run_concurrently(
            spark,
            lambda: write_parquet_atomically(
                finalized_slots.select(*output_schema),
                f"{folder}/settled/micro_batch={batch_id}",
            ),
            lambda: quarantine_dropped_readings(flagged_readings, folder, batch_id),
        )
        pending_table.replace(totals.where("slot >= watermark"))

    run_stream(pace.read(spark, tables, "readings"), folder, process_batch, pace)
    return read_parquet_or_empty(spark, f"{folder}/settled", output_schema)
