"""DuckDB SQL reference implementations of the grid and gap-filling jobs under the default settings.

The queries read the input tables as views and favour readability over speed. Tests compare job output against them.
"""

_ROUND_TEMPLATE = "round_even(round(({value}) * 5e8) / 5e6, 0) / 100 + 0"

INTERPOLATION_CTES = f"""
timed AS (
    SELECT *, floor(epoch_us(ts) / 300e6)::BIGINT AS slot FROM readings WHERE sensor IS NOT NULL AND ts IS NOT NULL
),
metrics(metric, rank) AS (VALUES ('humidity', 1), ('temperature', 2), ('pm1', 3), ('pm10', 4), ('pm2_5', 5)),
means AS (
    SELECT sensor, slot, metric, avg(value) AS mean
    FROM timed UNPIVOT (value FOR metric IN (humidity, temperature, pm1, pm10, pm2_5))
    WHERE isfinite(value) GROUP BY ALL
),
grid AS (SELECT sensor, unnest(range(min(slot), max(slot) + 1)) AS slot FROM timed GROUP BY sensor),
neighbours AS (
    SELECT sensor, slot, metric, rank, mean,
           max(slot) FILTER (mean IS NOT NULL) OVER forward AS p, last_value(mean IGNORE NULLS) OVER forward AS vp,
           min(slot) FILTER (mean IS NOT NULL) OVER backward AS n, last_value(mean IGNORE NULLS) OVER backward AS vn
    FROM (SELECT * FROM grid, metrics) LEFT JOIN means USING (sensor, slot, metric)
    WINDOW forward AS (PARTITION BY sensor, metric ORDER BY slot),
           backward AS (PARTITION BY sensor, metric ORDER BY slot DESC)
),
interpolated AS MATERIALIZED (
    SELECT sensor, slot, metric, rank, mean IS NOT NULL AS observed,
           CASE WHEN slot - p <= 6 OR n - slot <= 6
                THEN {_ROUND_TEMPLATE.format(value="coalesce(mean, (vn - vp) / (n - p) * (slot - p) + vp, vp, vn)")}
           END AS value
    FROM neighbours
)"""

FILLING_CTES = f"""{INTERPOLATION_CTES},
known AS MATERIALIZED (
    SELECT city, metric, sensor, slot, value FROM interpolated JOIN sensor_registry USING (sensor)
    WHERE city IS NOT NULL AND value IS NOT NULL
),
donors AS (
    SELECT a.metric, a.sensor, b.sensor AS donor, corr(a.value, b.value) AS r
    FROM known a JOIN known b ON (a.city, a.metric, a.slot) = (b.city, b.metric, b.slot) AND a.sensor <> b.sensor
    GROUP BY a.metric, a.sensor, b.sensor
    HAVING count(*) >= 100 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value) AND r >= 0.7
),
on_axis AS (
    SELECT metric, sensor, slot, value, count(value) OVER (PARTITION BY metric, sensor ORDER BY slot) AS run
    FROM (SELECT DISTINCT city, metric, slot FROM known)
    JOIN (SELECT DISTINCT city, metric, sensor FROM known) USING (city, metric)
    LEFT JOIN known USING (city, metric, sensor, slot)
),
eligible AS (
    SELECT metric, sensor, slot FROM on_axis WHERE value IS NULL
    QUALIFY count(*) OVER (PARTITION BY metric, sensor, run) BETWEEN 7 AND 72
),
fills AS (
    SELECT e.metric, e.sensor, e.slot, {_ROUND_TEMPLATE.format(value="sum(r * k.value) / sum(r)")} AS fill
    FROM eligible e
    JOIN donors d ON d.metric = e.metric AND d.sensor = e.sensor
    JOIN known k ON k.metric = e.metric AND k.sensor = d.donor AND k.slot = e.slot
    GROUP BY ALL
),
after_donors AS (
    SELECT sensor, slot, metric, rank, observed, fill, coalesce(value, fill) AS settled,
           count(coalesce(value, fill)) OVER (PARTITION BY metric, sensor ORDER BY slot) AS run
    FROM interpolated LEFT JOIN fills USING (metric, sensor, slot)
),
measured AS (
    SELECT *, count(*) FILTER (settled IS NULL) OVER (PARTITION BY metric, sensor, run) AS run_slots,
           (quantile_disc(settled, 0.5) OVER same_hour - quantile_disc(-settled, 0.5) OVER same_hour) / 2 AS usual
    FROM after_donors WINDOW same_hour AS (PARTITION BY metric, sensor, (floor(slot / 12) % 168 + 168) % 168)
),
outcomes AS (
    SELECT sensor, slot, metric, rank, coalesce(settled, CASE WHEN run_slots <= 288 THEN usual END) AS value,
           CASE WHEN observed THEN 'raw' WHEN fill IS NOT NULL THEN 'spatial'
                WHEN settled IS NOT NULL THEN 'interpolated' WHEN run_slots > 288 THEN 'sensor_down'
                WHEN usual IS NOT NULL THEN 'climatology' ELSE 'unfilled' END AS outcome
    FROM measured
),
cells AS (
    SELECT *, replace(first_value(outcome) OVER (
        PARTITION BY sensor, slot
        ORDER BY coalesce(list_position(['unfilled', 'interpolated', 'raw', 'spatial'], outcome), 10 + rank) DESC
    ), 'unfilled', 'sensor_down') AS data_source
    FROM outcomes
)"""

_METRICS = ("humidity", "temperature", "pm1", "pm10", "pm2_5")
_METADATA = (
    "id",
    "sampling_rate",
    "software_version",
    "location_id",
    "location_country",
)
_PIVOTED_METRICS = ", ".join(
    f"max(value) FILTER (metric = '{name}') AS {name}" for name in _METRICS
)
_EARLIEST_METADATA = ", ".join(
    f"first({name} ORDER BY ts, id, {name}) FILTER ({name} IS NOT NULL) AS {name}"
    for name in _METADATA
)
_FILLED_METADATA = ", ".join(
    f"coalesce(last_value({name} IGNORE NULLS) OVER forward, last_value({name} IGNORE NULLS) OVER backward) AS {name}"
    for name in _METADATA
)

_OUTPUT_QUERY = f"""
earliest AS (SELECT sensor, slot, {_EARLIEST_METADATA} FROM timed GROUP BY sensor, slot),
carried AS (
    SELECT sensor, slot, {_FILLED_METADATA} FROM grid LEFT JOIN earliest USING (sensor, slot)
    WINDOW forward AS (PARTITION BY sensor ORDER BY slot), backward AS (PARTITION BY sensor ORDER BY slot DESC)
),
wide AS (SELECT sensor, slot, data_source, {_PIVOTED_METRICS} FROM cells GROUP BY sensor, slot, data_source)
SELECT to_timestamp(slot * 300) AS ts, id, sampling_rate, sensor, software_version, location_id, location_country,
       humidity, temperature, pm1, pm10, pm2_5, data_source,
       strftime(make_timestamp(slot * 300000000), '%Y-%m-%dT%H:%M:%SZ') AS timestamp_utc
FROM wide JOIN carried USING (sensor, slot)"""

INTERPOLATED_GRID = f"""WITH {INTERPOLATION_CTES},
cells AS (
    SELECT *, CASE WHEN bool_or(observed) OVER one_slot THEN 'raw' WHEN count(value) OVER one_slot > 0
                   THEN 'interpolated' ELSE 'sensor_down' END AS data_source
    FROM interpolated WINDOW one_slot AS (PARTITION BY sensor, slot)
), {_OUTPUT_QUERY}"""

FILLED_GRID = f"WITH {FILLING_CTES}, {_OUTPUT_QUERY}"

CELLS_PER_OUTCOME = f"""WITH {FILLING_CTES}
SELECT metric, outcome, count(*) AS cells, count(DISTINCT sensor) AS sensors,
       count(*) FILTER (data_source <> outcome) AS other_label_cells
FROM cells GROUP BY ALL"""

GAP_RUNS = f"""WITH {INTERPOLATION_CTES},
runs AS (SELECT *, count(value) OVER (PARTITION BY sensor, metric ORDER BY slot) AS run FROM interpolated)
SELECT sensor, metric, (row_number() OVER (PARTITION BY sensor, metric ORDER BY run))::INT AS gap_no,
       to_timestamp(min(slot) * 300) AS first_ts, to_timestamp(max(slot) * 300) AS last_ts, count(*) AS slots,
       slots BETWEEN 7 AND 72 AS spatial_eligible, slots <= 288 AS climatology_eligible, slots > 288 AS is_outage
FROM runs WHERE value IS NULL GROUP BY sensor, metric, run"""

SLOTS_PER_SENSOR = f"""WITH {INTERPOLATION_CTES},
slots AS (SELECT sensor, slot, bool_or(observed) AS raw, count(value) > 0 AS known FROM interpolated GROUP BY ALL)
SELECT sensor, to_timestamp(min(slot) * 300) AS first_ts, to_timestamp(max(slot) * 300) AS last_ts,
       count(*) AS total_slots, count(*) FILTER (raw) AS raw_slots,
       count(*) FILTER (known AND NOT raw) AS interpolated_slots, count(*) FILTER (NOT known) AS missing_slots
FROM slots GROUP BY sensor"""
