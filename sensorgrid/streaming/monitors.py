"""Streaming jobs that maintain small fleet monitoring tables: sensor status, outage alerts and payload health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.functions.times import bucket, micros_between
from sensorgrid.operators.grid import non_empty_reading_keys, clean_readings
from sensorgrid.operators.shape import expand_metric_templates, unpivot_metrics
from sensorgrid.runtime import (
    materialize,
    resolve_output_folder,
    repartition_small_scan,
)
from sensorgrid.settings import DEFAULTS, FillSettings
from sensorgrid.sinks.keyed_table import KeyedTable, sensor_shard, with_shard
from sensorgrid.sources import feeds
from sensorgrid.sources.payloads import PAYLOAD_STATUSES
from sensorgrid.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream
from sensorgrid.streaming.slot_state import filter_unmerged_rows

_DEVICE_TYPES = {"feed": "string", "device_key": "string", "shard": "bigint"}
_DEVICE_KEY = list(_DEVICE_TYPES)
_DEVICES_PER_SHARD = 16_384
_SENSOR_SHARD = {"shard": sensor_shard()}
_STATUS_COUNTS = {f"{status}_payloads": status for status in PAYLOAD_STATUSES}

_STATUS_TYPES = {
    "sensor": "bigint",
    "metric": "string",
    "value_count": "bigint",
    "first_ts": "timestamp",
    "last_ts": "timestamp",
    "latest_value": "double",
}
_SESSION_TYPES = {
    "sensor": "bigint",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
}
_ALERT_TYPES = {
    "sensor": "bigint",
    "last_seen": "timestamp",
    "resumed_at": "timestamp",
    "silent_minutes": "bigint",
}
_COUNT_TYPES = _DEVICE_TYPES | dict.fromkeys(_STATUS_COUNTS, "bigint")
_FETCH_TYPES = _COUNT_TYPES | {
    "place": "struct<fetched_at: timestamp, payload_id: bigint>",
    "status": "string",
    "batch_id": "bigint",
}
_HEALTH_TYPES = _COUNT_TYPES | {
    "last_status": "string",
    "bad_streak": "bigint",
    "last_ok_at": "timestamp",
}


def stream_sensor_status(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest value per sensor and metric. Late rows are counted but never overwrite a newer value.

    The state is bounded at one row per sensor, so it is kept in Spark's state store.
    """
    folder = resolve_output_folder(spark, output)
    status_table = KeyedTable(
        spark, f"{folder}/status", _STATUS_TYPES, ("sensor", "metric"), _SENSOR_SHARD
    )
    agg_templates = {
        "count": "count({m})",
        "first": "min(IF({m} IS NULL, NULL, ts))",
        "latest": "max(IF({m} IS NULL, NULL, struct(ts, id, {m} AS value)))",
    }
    output_templates = {
        "value_count": "{m}_count",
        "first_ts": "{m}_first",
        "last_ts": "{m}_latest.ts",
        "latest_value": "{m}_latest.value",
    }

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        status_table.upsert(
            unpivot_metrics(
                updates,
                settings.metrics,
                ["sensor"],
                where="{m}_count > 0",
                **output_templates,
            )
        )

    readings = clean_readings(pace.read(spark, tables, "readings"), settings)
    sensor_stats = readings.groupBy("sensor").agg(
        *aliased_columns(expand_metric_templates(agg_templates, settings.metrics))
    )
    run_stream(sensor_stats, folder, process_batch, pace, mode="update")
    return status_table.read()


def _merge_activity_sessions(sessions: DataFrame, max_gap_micros: str) -> DataFrame:
    """Merge each sensor's activity sessions that are at most ``max_gap_micros`` apart.

    A sensor has at most one stored session per day.
    """
    window_spec = "PARTITION BY sensor ORDER BY first_seen, last_seen"
    previous_end = f"max(last_seen) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.select(
            "*",
            *aliased_columns(
                after_outage=f"{micros_between(previous_end, 'first_seen')} > {max_gap_micros}"
            ),
        )
        .select(
            "*", *aliased_columns(spell=f"count_if(after_outage) OVER ({window_spec})")
        )
        .groupBy("sensor", "spell")
        .agg(*aliased_columns(first_seen="min(first_seen)", last_seen="max(last_seen)"))
    )


def _detect_outages(sessions: DataFrame, max_gap_micros: str) -> DataFrame:
    """Return the sessions followed by a gap longer than ``max_gap_micros``.

    A gap ends at the sensor's next session or, if there is none, at the latest activity across all sensors.
    """
    latest_event_micros = sessions.selectExpr(
        "coalesce(unix_micros(max(last_seen)), 0)"
    ).first()[0]
    gap_micros = f"(coalesce(unix_micros(resumed_at), {latest_event_micros}L) - unix_micros(last_seen))"
    return (
        sessions.select(
            "*",
            *aliased_columns(
                resumed_at="lead(first_seen) OVER (PARTITION BY sensor ORDER BY first_seen)"
            ),
        )
        .where(f"{gap_micros} > {max_gap_micros}")
        .select("*", *aliased_columns(silent_minutes=f"{gap_micros} div 60000000"))
    )


def stream_outage_alerts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an alert for every gap that is too long to fill. ``resumed_at`` is null while the outage is ongoing.

    Ongoing outages are measured against the latest event time across all sensors. Late rows can shorten or
    retract alerts.
    """
    folder = resolve_output_folder(spark, output)
    max_gap_micros = f"{settings.climatology_minutes * 60_000_000}L"
    sessions_table = KeyedTable(
        spark,
        f"{folder}/spells",
        _SESSION_TYPES,
        ("sensor", "first_seen"),
        _SENSOR_SHARD,
    )
    alerts_table = KeyedTable(
        spark, f"{folder}/alerts", _ALERT_TYPES, ("sensor", "last_seen"), _SENSOR_SHARD
    )

    def process_batch(reading_keys: DataFrame, batch_id: int) -> None:
        # A bucket as wide as the outage threshold cannot contain an outage, so its min and max timestamps suffice.
        buckets = reading_keys.groupBy(
            "sensor",
            *aliased_columns(bucket=bucket("ts", settings.climatology_minutes * 60)),
        )
        new_sessions = buckets.agg(
            *aliased_columns(first_seen="min(ts)", last_seen="max(ts)")
        )
        sessions_table.upsert(
            _merge_activity_sessions(new_sessions, max_gap_micros),
            lambda stored, new: _merge_activity_sessions(
                stored.unionByName(new), max_gap_micros
            ),
        )
        all_sessions = sessions_table.read()
        alerts_table.replace(
            _detect_outages(all_sessions, max_gap_micros), also_beside=all_sessions
        )

    run_stream(
        non_empty_reading_keys(pace.read(spark, tables, "readings"), settings),
        folder,
        process_batch,
        pace,
    )
    return alerts_table.read()


def _compact_fetch_log(fetches: DataFrame) -> DataFrame:
    """Compact each device's fetches, up to and including its last successful one, into a single row.

    Only later fetches can still be part of a failure streak.
    """
    last_ok = (
        fetches.where("status = 'ok'")
        .groupBy(*_DEVICE_KEY)
        .agg(*aliased_columns(last_ok="max(place)"))
    )
    return (
        fetches.join(last_ok, _DEVICE_KEY, "left")
        .groupBy(*_DEVICE_KEY, *aliased_columns(folded="greatest(place, last_ok)"))
        .agg(
            *aliased_columns(
                {name: f"sum({name})" for name in _STATUS_COUNTS},
                status="max_by(status, place)",
                batch_id="max(batch_id)",
            )
        )
        .withColumnRenamed("folded", "place")
    )


def _to_fetch_log(payloads: DataFrame, batch_id: int) -> DataFrame:
    """Convert each payload to a fetch log row with one-hot status counts."""
    return feeds.payload_status(*feeds.split_feeds(payloads)).select(
        "feed",
        "device_key",
        "status",
        *aliased_columns(
            {
                name: f"IF(status = '{status}', 1L, 0L)"
                for name, status in _STATUS_COUNTS.items()
            },
            place="struct(fetched_at, payload_id)",
            batch_id=f"{batch_id}L",
        ),
    )


def _aggregate_health(compacted_log: DataFrame) -> DataFrame:
    return compacted_log.groupBy(*_DEVICE_KEY).agg(
        *aliased_columns(
            {name: f"sum({name})" for name in _STATUS_COUNTS},
            last_status="max_by(status, place)",
            bad_streak="count_if(status != 'ok')",
            last_ok_at="max(IF(status = 'ok', place.fetched_at, NULL))",
        )
    )


def stream_payload_health(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain fetch counts by status and the current streak of fetches without data, per device and station.

    The tables hold roughly one row per device, and their file count scales with the fleet size.
    """
    folder = resolve_output_folder(spark, output)
    partition_exprs = {"shard": "shard"}
    log_table = KeyedTable(
        spark,
        f"{folder}/fetches",
        _FETCH_TYPES,
        (*_DEVICE_KEY, "place"),
        partition_exprs,
    )
    health_table = KeyedTable(
        spark, f"{folder}/health", _HEALTH_TYPES, tuple(_DEVICE_KEY), partition_exprs
    )

    def process_batch(payloads: DataFrame, batch_id: int) -> None:
        def merge_fetches(stored: DataFrame, new: DataFrame) -> DataFrame:
            return _compact_fetch_log(
                stored.unionByName(
                    filter_unmerged_rows(stored, new, _DEVICE_KEY, batch_id)
                )
            )

        fetches = materialize(
            _to_fetch_log(repartition_small_scan(payloads), batch_id), "fetches"
        )
        fetches = with_shard(
            fetches, "device_key", f"{folder}/shards", _DEVICES_PER_SHARD
        )
        log_table.upsert(_compact_fetch_log(fetches), merge_fetches)
        health_table.replace(_aggregate_health(log_table.read_beside(fetches)))

    stream = feeds.union_feeds(
        pace.read(spark, tables, "device_payloads"),
        pace.read(spark, tables, "station_payloads"),
    )
    run_stream(stream, folder, process_batch, pace)
    return health_table.read().drop("shard")
