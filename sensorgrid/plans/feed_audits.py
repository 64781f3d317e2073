"""Data quality checks for the feeds: completeness, timeliness, schema drift and cross-feed consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.csv_text import parse_csv_line
from sensorgrid.functions.numbers import finite, parse_finite_double, round_half_even
from sensorgrid.functions.sql import (
    coalesce_sql,
    case_when,
    aliased_columns,
    string_array,
)
from sensorgrid.functions.times import (
    HOUR_SECONDS,
    WEEK_SECONDS,
    bucket,
    bucket_start,
    micros_between,
)
from sensorgrid.operators.grid import HAS_KEY
from sensorgrid.operators.networks import sensor_cities
from sensorgrid.operators.ordered import with_window_columns, preceding_max
from sensorgrid.operators.shape import expand_metric_templates, unpivot_metrics
from sensorgrid.plans.feeds import scan_station_csv, unify_feeds
from sensorgrid.runtime import materialize
from sensorgrid.settings import (
    CORE_METRICS,
    DEFAULTS,
    WINDOWS,
    FillSettings,
    IngestWindows,
)
from sensorgrid.sources import records
from sensorgrid.sources.csv_bodies import split_bodies
from sensorgrid.sources.feeds import payload_status
from sensorgrid.sources.inputs import read_valid_records, read_payloads
from sensorgrid.sources.json_bodies import array_size_or_zero
from sensorgrid.sources.stations import STATION_HEADERS, TIME_HEADER
from sensorgrid.sources.tables import read_bodies, read_table


def page_chain_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check each paginated fetch of the record feed for completeness and flag windows that need a refetch."""
    request_key = ["city", "window_start", "window_end"]
    pages = (
        records.parse_pages(read_bodies(spark, tables, "record_pages"))
        .groupBy("fetch_id", *request_key, "page_no")
        .agg(
            *aliased_columns(
                copies="count(*)",
                records=f"sum({array_size_or_zero('document.results')})",
                broken="bool_or(document.results IS NULL)",
                goes_on="bool_or(document.next IS NOT NULL)",
            )
        )
    )
    status = case_when(
        {
            "broken": "bool_or(broken)",
            "missing_pages": "min(page_no) != 1 OR max(page_no) != count(*)",
            "cut_short": "max_by(goes_on, page_no)",
        },
        otherwise="complete",
    )
    fetches = pages.groupBy("fetch_id", *request_key).agg(
        *aliased_columns(
            page_count="sum(copies)", record_count="sum(records)", status=status
        )
    )
    fetches = materialize(fetches, "fetches")
    requests = fetches.groupBy(*request_key).agg(
        *aliased_columns(needs_refetch="bool_and(status != 'complete')")
    )
    return fetches.join(requests, request_key).select(*fetches.columns, "needs_refetch")


def refetch_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Return the time ranges with no valid payload between each device's or station's first and last request.

    The cursor advances even when a fetch fails, so these ranges need to be refetched.
    """
    key_columns = ["feed", "device_key"]
    statuses = payload_status(*read_payloads(spark, tables))
    requests = materialize(
        statuses.select(*key_columns, "window_start", "window_end", "status"),
        "requests",
    )
    # Add zero-length sentinel ranges at both ends of the requested period to detect leading and trailing failures.
    sentinels = (
        requests.groupBy(*key_columns)
        .agg(*aliased_columns(edges="array(min(window_start), max(window_end))"))
        .selectExpr(*key_columns, "explode(edges) AS window_start")
        .selectExpr("*", "window_start AS window_end")
    )
    covered_ranges = (
        sentinels.unionByName(
            requests.where("status = 'ok' AND window_start < window_end").drop("status")
        )
        .groupBy(*key_columns, "window_start")
        .agg(*aliased_columns(window_end="max(window_end)"))
    )
    week_bucket = bucket("window_start", WEEK_SECONDS)
    with_previous_end = with_window_columns(
        covered_ranges,
        key_columns,
        "window_start",
        week_bucket,
        missing_from=preceding_max("window_end"),
    )
    return with_previous_end.where("window_start > missing_from").select(
        *key_columns,
        "missing_from",
        *aliased_columns(
            missing_to="window_start",
            missing_minutes=f"{micros_between('missing_from', 'window_start')} div 60000000",
        ),
    )


def measurement_census(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the values of every measurement name in the record feed, including names not mapped to a metric."""
    scanned = records.scan_records(read_bodies(spark, tables, "record_pages"))
    sorted_measurements = "sort_array(transform(measurements, m -> struct(m.value_type AS value_type, m.value AS value)))"
    # Entries are sorted by name, so checking the previous two identifies a name's second occurrence in a record.
    matches_lag_1, matches_lag_2 = (
        f"get(sorted, at - {offset}).value_type <=> m.value_type" for offset in (1, 2)
    )
    flagged_measurements = f"transform(sorted, (m, at) -> struct(m AS entry, {matches_lag_1} AND NOT {matches_lag_2} AS is_second))"
    entries = (
        scanned.select("sensor", *aliased_columns(sorted=sorted_measurements))
        .selectExpr("sensor", f"inline({flagged_measurements})")
        .select(
            "sensor",
            "entry.value_type",
            "is_second",
            *aliased_columns(number=parse_finite_double("entry.value")),
        )
    )
    return (
        entries.where("value_type IS NOT NULL")
        .groupBy("value_type")
        .agg(
            *aliased_columns(
                is_mapped=f"array_contains({string_array(records.VALUE_TYPES.values())}, value_type)",
                entries="count(*)",
                numeric_entries="count(number)",
                sensors="count(DISTINCT sensor)",
                repeating_records="count_if(is_second)",
                min_value="min(number)",
                max_value="max(number)",
            )
        )
    )


def station_header_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Return each station's distinct CSV headers with their missing and unexpected columns."""
    expected_columns = string_array([TIME_HEADER, *STATION_HEADERS.values()])
    distinct_headers = (
        split_bodies(read_bodies(spark, tables, "station_payloads"))
        .where("array_size(data_lines) > 0")
        .groupBy("device_key", "header_line")
        .agg(
            *aliased_columns(
                payloads="count(*)",
                first_fetched="min(fetched_at)",
                last_fetched="max(fetched_at)",
            )
        )
    )
    actual_columns = parse_csv_line("header_line")
    return distinct_headers.select(
        "*",
        *aliased_columns(
            missing_names=f"sort_array(array_except({expected_columns}, {actual_columns}))",
            unknown_names=f"sort_array(array_except(array_remove({actual_columns}, ''), {expected_columns}))",
        ),
    )


def ingest_summary(
    spark: SparkSession, tables: str, *, windows: IngestWindows = WINDOWS
) -> DataFrame:
    """Count records, sensors and invalid rows per ingest window. Readings outside all windows get batch number 0."""
    summary = (
        read_table(spark, tables, "readings")
        .groupBy(*aliased_columns(batch_number=f"greatest({windows.number('ts')}, 0)"))
        .agg(
            *aliased_columns(
                records="count(*)",
                distinct_ids="count(DISTINCT id)",
                sensors="count(DISTINCT sensor)",
                no_sensor_rows="count_if(sensor IS NULL)",
                no_value_rows=f"count_if({coalesce_sql(map(finite, CORE_METRICS))} IS NULL)",
            )
        )
    )
    window_number = "nullif(batch_number, 0)"
    return summary.select(
        "batch_number",
        *aliased_columns(
            window_start=windows.start(window_number),
            window_end=windows.end(window_number),
        ),
        *summary.columns[1:],
    )


def late_arrival_loss(
    spark: SparkSession,
    tables: str,
    *,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
) -> DataFrame:
    """Summarize late data per sensor: readings that no fetch would read because the cursor had passed their window."""
    slots = (
        read_table(spark, tables, "readings")
        .where(HAS_KEY)
        .groupBy("sensor", *aliased_columns(slot=bucket("ts", settings.slot_seconds)))
        .agg(
            *aliased_columns(
                readings="count(*)",
                late=f"count_if({windows.is_late('ts', 'received_at')})",
                late_window=f"min(IF({windows.is_late('ts', 'received_at')}, {windows.number('ts')}, NULL))",
                delay=f"max({micros_between('ts', 'received_at')})",
            )
        )
    )
    return slots.groupBy("sensor").agg(
        *aliased_columns(
            reading_count="sum(readings)",
            late_readings="sum(late)",
            late_windows="count(DISTINCT late_window)",
            lost_slots="count_if(late = readings)",
            max_delay_seconds="(max(delay) - pmod(max(delay), 1000000)) div 1000000",
        )
    )


def cross_feed_agreement(
    spark: SparkSession, tables: str, *, windows: IngestWindows = WINDOWS
) -> DataFrame:
    """Compare the record feed's hourly means with those of the device and station feeds, per city and metric."""
    mean_exprs = {metric: f"avg({metric})" for metric in CORE_METRICS}

    def compute_hourly_means(readings: DataFrame, is_core: str) -> DataFrame:
        return readings.groupBy(
            "sensor", *aliased_columns(hour=bucket("ts", HOUR_SECONDS))
        ).agg(*aliased_columns(mean_exprs, is_core=is_core))

    sensor_hours = compute_hourly_means(
        read_valid_records(spark, tables, windows), "true"
    ).unionByName(compute_hourly_means(unify_feeds(spark, tables), "false"))
    feed_mean_templates = {
        "core": "avg(IF(is_core, {m}, NULL))",
        "extended": "avg(IF(is_core, NULL, {m}))",
    }
    city_hours = (
        sensor_hours.join(
            sensor_cities(read_table(spark, tables, "sensor_registry")), "sensor"
        )
        .groupBy("city", "hour")
        .agg(
            *aliased_columns(expand_metric_templates(feed_mean_templates, CORE_METRICS))
        )
    )
    shared_hours = unpivot_metrics(
        city_hours,
        CORE_METRICS,
        ["city"],
        where="{m}_core + {m}_extended IS NOT NULL",
        core="{m}_core",
        other="{m}_extended",
    )
    return shared_hours.groupBy("city", "metric").agg(
        *aliased_columns(
            shared_hours="count(*)",
            core_mean="avg(core)",
            extended_mean="avg(other)",
            mean_abs_diff="avg(abs(core - other))",
        )
    )


def wind_direction_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the hourly circular and arithmetic means of wind direction per station.

    The arithmetic mean ignores wraparound: 350 and 10 degrees average to 180.
    """
    hourly_stats = (
        scan_station_csv(spark, tables)
        .where("wind_direction IS NOT NULL")
        .groupBy(
            "device_key",
            *aliased_columns(
                hour_start=bucket_start(bucket("ts", HOUR_SECONDS), HOUR_SECONDS)
            ),
        )
        .agg(
            *aliased_columns(
                reading_count="count(*)",
                plain_mean="avg(wind_direction)",
                east="avg(sin(radians(wind_direction % 360)))",
                north="avg(cos(radians(wind_direction % 360)))",
            )
        )
        .select(
            "*", *aliased_columns(steadiness=round_half_even("hypot(east, north)", 4))
        )
    )
    bearing = round_half_even("pmod(degrees(atan2(east, north)), 360D)", 2)
    return hourly_stats.select(
        "device_key",
        "hour_start",
        "reading_count",
        "plain_mean",
        *aliased_columns(compass_mean=f"IF(steadiness > 0, {bearing} % 360, NULL)"),
        "steadiness",
    )
