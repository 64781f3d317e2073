"""Expected output schemas for the jobs: column names, order and types."""

METADATA_SCHEMA = (
    "ts timestamp, id bigint, sampling_rate string, sensor bigint, software_version string, location_id bigint, "
    "location_country string"
)
CORE_METRICS_SCHEMA = (
    "humidity double, temperature double, pm1 double, pm10 double, pm2_5 double"
)
CORE_GRID_SCHEMA = f"{METADATA_SCHEMA}, {CORE_METRICS_SCHEMA}, data_source string, timestamp_utc string"
EXTENDED_GRID_SCHEMA = (
    f"{METADATA_SCHEMA}, humidity double, temperature double, pm1 double, pm2_5 double, pm10 double, co2 double, pressure double, "
    "no2 double, o3 double, so2 double, co double, nox double, tsp double, voc double, wind_speed double, "
    "wind_direction double, data_source string, timestamp_utc string"
)


def get_schema_ddl(df):
    return ", ".join(map(" ".join, df.dtypes))
