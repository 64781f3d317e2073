"""DuckDB reference queries for the data quality checks under the default settings.

The queries read the input tables as views. They favour readability over speed; tests compare job output against them.
"""

from sensorgrid.plans.grid_sql import FILLING_CTES, INTERPOLATION_CTES

# Local time is 36 slots ahead of UTC.
_LOCAL_DAY = "floor((slot + 36) / 288)::INT"

IMPLAUSIBLE_VALUES = """
WITH ranges(metric, lowest, highest) AS (
    VALUES ('humidity', 0, 100), ('temperature', -40, 60), ('pm1', 0, 1000), ('pm2_5', 0, 1000), ('pm10', 0, 2000)
),
cells AS (
    SELECT sensor, ts, metric, value, CASE metric WHEN 'pm1' THEN fine WHEN 'pm2_5' THEN coarse END AS coarser
    FROM (SELECT *, pm2_5 AS fine, pm10 AS coarse FROM readings WHERE sensor IS NOT NULL AND ts IS NOT NULL)
    UNPIVOT (value FOR metric IN (humidity, temperature, pm1, pm10, pm2_5))
)
SELECT sensor, metric,
       CASE WHEN NOT isfinite(value) THEN 'not_finite' WHEN value < lowest THEN 'too_low'
            WHEN value > highest THEN 'too_high' WHEN value > coarser AND coarser >= 0 THEN 'above_coarser_dust'
       END AS problem,
       count(*) AS reading_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM cells JOIN ranges USING (metric) WHERE problem IS NOT NULL GROUP BY sensor, metric, problem"""

SPIKES = f"""WITH {INTERPOLATION_CTES},
least_jumps(metric, least_jump) AS (
    VALUES ('humidity', 20), ('temperature', 8), ('pm1', 20), ('pm2_5', 30), ('pm10', 50)
),
flanked AS (
    SELECT *, lag(mean) OVER series AS a, lead(mean) OVER series AS b,
           least(slot - lag(slot) OVER series - 1, 12) + least(lead(slot) OVER series - slot - 1, 12) AS spoiled_cells
    FROM means WINDOW series AS (PARTITION BY sensor, metric ORDER BY slot)
)
SELECT sensor, to_timestamp(slot * 300) AS ts, metric, mean AS slot_mean,
       greatest(mean - greatest(a, b), least(a, b) - mean) AS jump, spoiled_cells
FROM flanked JOIN least_jumps USING (metric) WHERE jump > least_jump AND jump > 2 * abs(a - b)"""

OFFSETS_FROM_CITY = f"""WITH {INTERPOLATION_CTES},
daily AS (
    SELECT city, sensor, metric, {_LOCAL_DAY} AS day, median(mean) AS level
    FROM means LEFT JOIN sensor_registry USING (sensor) GROUP BY ALL
),
compared AS (
    SELECT own.city, own.sensor, own.metric, own.day, own.level - avg(other.level) AS difference
    FROM daily own LEFT JOIN daily other
      ON own.city = other.city AND own.metric = other.metric AND own.day = other.day AND own.sensor <> other.sensor
    GROUP BY own.city, own.sensor, own.metric, own.day, own.level
)
SELECT city, sensor, metric, count(difference) AS days, avg(difference) AS mean_offset,
       CASE WHEN count(difference) > 1 THEN regr_slope(difference, day) END AS drift_per_day
FROM compared GROUP BY city, sensor, metric"""

READING_INTERVALS = """
WITH instants AS (
    SELECT sensor, ts, max(try_cast(sampling_rate AS DOUBLE)) AS declared
    FROM readings WHERE sensor IS NOT NULL AND ts IS NOT NULL GROUP BY sensor, ts
),
steps AS (
    SELECT *, round((epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY sensor ORDER BY ts)) / 1e6)::BIGINT AS step
    FROM instants
)
SELECT sensor, count(step) AS intervals, quantile_disc(step, 0.5) AS median_seconds, max(step) AS longest_seconds,
       arg_max(declared, ts) AS declared_seconds
FROM steps GROUP BY sensor"""

DAYS_ABOVE_GUIDELINE = f"""WITH {FILLING_CTES},
daily AS (
    SELECT sensor, metric, DATE '1970-01-01' + {_LOCAL_DAY} AS day, if(metric = 'pm10', 45, 15) AS guideline,
           count(DISTINCT floor(slot / 12)) FILTER (outcome = 'raw') >= 18 AS observed,
           count(DISTINCT floor(slot / 12)) FILTER (value IS NOT NULL) >= 18 AS filled,
           round(avg(value) FILTER (outcome = 'raw'), 6) AS observed_mean, round(avg(value), 6) AS filled_mean
    FROM outcomes WHERE metric IN ('pm2_5', 'pm10') GROUP BY sensor, metric, day
)
SELECT sensor, metric, strftime(day, '%Y-%m') AS local_month, count(*) AS days,
       count(*) FILTER (observed) AS observed_days,
       count(*) FILTER (observed AND observed_mean > guideline) AS observed_exceedances,
       count(*) FILTER (filled) AS filled_days,
       count(*) FILTER (filled AND filled_mean > guideline) AS filled_exceedances
FROM daily GROUP BY sensor, metric, local_month"""
