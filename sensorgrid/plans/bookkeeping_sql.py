"""DuckDB reference queries for the archive, delivery and ingest reports under the default settings.

The queries read the input tables as views and favour readability over speed. Tests compare job output against them.
"""

_ORIGIN = "epoch(TIMESTAMP '2025-07-01')"
_WINDOW = f"(floor((epoch(ts) - {_ORIGIN}) / 18000)::BIGINT + 1)"
_WHITESPACE_CHARS = "' ' || chr(9) || chr(10) || chr(13)"

LATEST_ARCHIVE_ROWS = """
SELECT ts, id, sampling_rate, sensor, software_version, location_id, location_country,
       humidity, temperature, pm1, pm10, pm2_5, data_source, timestamp_utc, line_id,
       count(*) OVER (PARTITION BY sensor, ts) AS copies
FROM slot_archive QUALIFY line_id = max(line_id) OVER (PARTITION BY sensor, ts)"""

ARCHIVE_GAPS = """
WITH steps AS (
    SELECT sensor, ts + INTERVAL 5 MINUTE AS hole_start, lead(ts) OVER (PARTITION BY sensor ORDER BY ts) AS hole_end
    FROM (SELECT DISTINCT sensor, ts FROM slot_archive)
)
SELECT sensor, hole_start, hole_end, ceil((epoch_us(hole_end) - epoch_us(hole_start)) / 300e6)::BIGINT AS missing_slots,
       (SELECT count(*) FROM readings r
        WHERE r.sensor = steps.sensor AND r.ts >= hole_start AND r.ts < hole_end) AS reading_count
FROM steps WHERE hole_start < hole_end"""

READINGS_PER_WINDOW = f"""
WITH numbered AS (SELECT *, greatest({_WINDOW}, 0) AS batch_number FROM readings)
SELECT batch_number,
       to_timestamp({_ORIGIN} + (nullif(batch_number, 0) - 1) * 18000) AS window_start,
       to_timestamp({_ORIGIN} + nullif(batch_number, 0) * 18000) AS window_end,
       count(*) AS records, count(DISTINCT id) AS distinct_ids, count(DISTINCT sensor) AS sensors,
       count(*) FILTER (sensor IS NULL) AS no_sensor_rows,
       count(*) FILTER ((isfinite(humidity) OR isfinite(temperature) OR isfinite(pm1) OR isfinite(pm10)
                         OR isfinite(pm2_5)) IS NOT TRUE) AS no_value_rows
FROM numbered GROUP BY batch_number"""

LATE_READINGS_PER_SENSOR = f"""
WITH judged AS (
    SELECT sensor, floor(epoch_us(ts) / 300e6) AS slot, {_WINDOW} AS batch_number,
           epoch_us(received_at) - epoch_us(ts) AS delay,
           epoch(received_at) > {_ORIGIN} + batch_number * 18000 + 1800 AS late
    FROM readings WHERE sensor IS NOT NULL AND ts IS NOT NULL
)
SELECT sensor, count(*) AS reading_count, count(*) FILTER (late) AS late_readings,
       count(DISTINCT batch_number) FILTER (late) AS late_windows,
       count(DISTINCT slot) - count(DISTINCT slot) FILTER (NOT late) AS lost_slots,
       floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
FROM judged GROUP BY sensor"""

PENDING_FILES = f"""
WITH files AS (
    SELECT city, file_name,
           CASE WHEN starts_with(file_name, 'batch_') THEN 'core'
                WHEN starts_with(file_name, 'new_source_batch_') THEN 'extended' END AS profile,
           split_part(file_name, '_', CASE profile WHEN 'core' THEN 2 ELSE 4 END) AS field
    FROM batch_manifest m
    WHERE ends_with(file_name, '.csv')
      AND NOT EXISTS (FROM delivery_ledger l WHERE l.city = m.city AND trim(l.entry, {_WHITESPACE_CHARS}) = m.file_name)
)
SELECT city, file_name, profile, try_cast(field AS BIGINT) AS batch_number,
       (row_number() OVER (PARTITION BY city, profile ORDER BY file_name))::INT AS queue_position
FROM files WHERE profile IS NOT NULL AND regexp_full_match(field, '[0-9]{{1,18}}')"""

DELIVERY_OUTCOMES = f"""
WITH latest AS (
    SELECT city, file_name, http_status AS status FROM upload_replies
    QUALIFY row_number() OVER (PARTITION BY city, file_name ORDER BY replied_at DESC, reply_id DESC) = 1
),
answered AS (
    SELECT *, coalesce(status IN (200, 201), false) AS accepted
    FROM ({PENDING_FILES}) LEFT JOIN latest USING (city, file_name)
),
walked AS (
    SELECT *, profile = 'extended' AND count(*) FILTER (NOT accepted) OVER (
        PARTITION BY city, profile ORDER BY queue_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) > 0 AS held
    FROM answered
)
SELECT city, file_name, profile, batch_number,
       CASE WHEN held THEN 'held' WHEN accepted THEN 'delivered' ELSE 'failed' END AS outcome,
       CASE WHEN NOT held THEN status END AS http_status
FROM walked"""
