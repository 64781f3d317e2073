"""Parse the device feed: one JSON document per fetch, with instant and hourly history in three formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorgrid.functions.numbers import finite, parse_finite_double, round_half_even
from sensorgrid.functions.sql import with_pushdown_barrier, case_when, aliased_columns
from sensorgrid.functions.text import is_blank
from sensorgrid.functions.times import parse_instant
from sensorgrid.operators.merge import deduplicate_by_rank
from sensorgrid.sources.json_bodies import array_size_or_zero, with_document
from sensorgrid.sources.payloads import STATUS_COLUMNS, without_good_bodies

# JSON keys for each metric, by format. Lookup order: an object with the value in ``conc``, the
# plain keys, then a ``<key>_sum`` and ``<key>_count`` pair. In this feed, ``co`` is carbon dioxide.
OBJECT_KEYS = {"pm2_5": "pm25", "pm10": "pm10"}
PLAIN_KEYS = {
    "pm2_5": ("p2",),
    "pm10": ("p1",),
    "pm1": ("pm1", "p01"),
    "co2": ("co2", "co"),
    "pressure": ("pr",),
    "temperature": ("tp",),
    "humidity": ("hm",),
}
RATIO_KEYS = {"pm2_5": "p2", "pm10": "p1", "pm1": "p01", "co2": "co"}

DEVICE_METRICS = tuple(PLAIN_KEYS)

# Deduplication rank for entries with the same device and timestamp. The lowest is kept.
PRECEDENCE = "struct(tier != 'instant', payload_id, entry_no)"
PRECEDENCE_TYPES = {"payload_id": "bigint", "tier": "string", "entry_no": "int"}

_PAYLOAD_COLUMNS = (
    "payload_id",
    "device_key",
    "window_start",
    "window_end",
    "fetched_at",
)
_IN_WINDOW = "ts >= window_start AND ts <= window_end"

# Plain keys are read as variants because an explicit JSON null must still take precedence over fallback keys.
_ENTRY = ", ".join(
    [
        "ts: string",
        *(f"{key}: struct<conc: string>" for key in OBJECT_KEYS.values()),
        *(f"{key}: variant" for keys in PLAIN_KEYS.values() for key in keys),
        *(f"{key}_sum: string, {key}_count: string" for key in RATIO_KEYS.values()),
    ]
)
ENTRY_SCHEMA = f"struct<{_ENTRY}>"


def _parse_history(payloads: DataFrame, entry_type: str) -> DataFrame:
    array_type = f"array<{entry_type}>"
    return with_document(
        payloads,
        f"struct<historical: struct<instant: {array_type}, hourly: {array_type}>>",
    )


def _explode_entries(
    histories: DataFrame,
    ts_expr: str,
    generator: str = "posexplode",
    keep: Sequence[str] = (),
) -> DataFrame:
    passthrough_columns = (*_PAYLOAD_COLUMNS, *keep)
    tiers = histories.selectExpr(
        *passthrough_columns,
        "stack(2, 'instant', document.historical.instant, 'hourly', document.historical.hourly) AS (tier, entries)",
    )
    entries = tiers.selectExpr(
        *passthrough_columns, "tier", f"{generator}(entries) AS (position, entry)"
    )
    entry_columns = aliased_columns(
        entry_no="position + 1", ts=with_pushdown_barrier(parse_instant(ts_expr))
    )
    return entries.select(*passthrough_columns, "tier", "entry", *entry_columns)


def scan_history(payloads: DataFrame, as_variant: bool = False) -> DataFrame:
    """Explode each parseable payload into one row per ``entry``, with its ``tier``, ``entry_no`` and ``ts``."""
    ts_expr = "try_variant_get(entry, '$.ts', 'string')" if as_variant else "entry.ts"
    return _explode_entries(
        _parse_history(payloads, "variant" if as_variant else ENTRY_SCHEMA), ts_expr
    )


def _with_metrics(entries: DataFrame) -> DataFrame:
    """Replace ``entry`` with seven metric columns. Each uses the first key present, even if its value is null."""
    raw_exprs, metric_exprs = {}, {}
    for metric in DEVICE_METRICS:
        candidates = {
            f"entry.{key}": f"try_cast(entry.{key} AS string)"
            for key in PLAIN_KEYS[metric]
        }
        if metric in OBJECT_KEYS:
            candidates = {
                f"entry.{OBJECT_KEYS[metric]}": f"entry.{OBJECT_KEYS[metric]}.conc",
                **candidates,
            }
        when_clauses = " ".join(
            f"WHEN {key} IS NOT NULL THEN {expr}" for key, expr in candidates.items()
        )
        raw_exprs[f"{metric}_text"] = f"CASE {when_clauses} END"
        metric_exprs[metric] = parse_finite_double(f"{metric}_text")
        if metric in RATIO_KEYS:
            total, count = (
                parse_finite_double(f"entry.{RATIO_KEYS[metric]}_{suffix}")
                for suffix in ("sum", "count")
            )
            all_keys_missing = " AND ".join(f"{key} IS NULL" for key in candidates)
            raw_exprs[f"{metric}_ratio"] = (
                f"IF({all_keys_missing}, try_divide({total}, {count}), NULL)"
            )
            metric_exprs[metric] = (
                f"coalesce({metric_exprs[metric]}, {round_half_even(finite(f'{metric}_ratio'), 4)})"
            )
    passthrough_columns = [name for name in entries.columns if name != "entry"]
    return entries.select("*", *aliased_columns(raw_exprs)).select(
        *passthrough_columns, *aliased_columns(metric_exprs)
    )


def flatten_history(payloads: DataFrame) -> DataFrame:
    """Return one row per history entry, with its seven metric columns."""
    return _with_metrics(scan_history(payloads))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Extract payload statuses and entries within the fetch window in a single pass; see ``sources.payloads``."""
    classified = without_good_bodies(
        _with_status(_parse_history(payloads, ENTRY_SCHEMA))
    )
    entries = _explode_entries(
        classified, "entry.ts", "posexplode_outer", STATUS_COLUMNS
    )
    flagged = entries.select(
        "*", *aliased_columns(is_first="tier = 'instant' AND coalesce(entry_no, 1) = 1")
    )
    return _with_metrics(flagged.where(f"is_first OR {_IN_WINDOW}"))


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep one whole entry per device and timestamp, preferring instant over hourly, and count its ``copies``."""
    candidates = entries.select(
        "device_key", "ts", "payload_id", "tier", "entry_no", *DEVICE_METRICS
    )
    return deduplicate_by_rank(
        candidates, ["device_key", "ts"], lowest=PRECEDENCE, copies="count(*)"
    )


def entries_to_readings(entries: DataFrame) -> DataFrame:
    """Filter entries to their payload's fetch window and deduplicate by device and timestamp."""
    return deduplicate_entries(entries.where(_IN_WINDOW))


def device_readings(payloads: DataFrame) -> DataFrame:
    return entries_to_readings(flatten_history(payloads))


def _with_status(histories: DataFrame) -> DataFrame:
    entry_count = f"{array_size_or_zero('document.historical.instant')} + {array_size_or_zero('document.historical.hourly')}"
    status = case_when(
        {
            "failed": "body IS NULL",
            "ok": "entry_count > 0",
            "corrupt": f"document IS NULL AND NOT {is_blank('body')}",
        },
        otherwise="empty",
    )
    return histories.select("*", *aliased_columns(entry_count=entry_count)).select(
        "*", *aliased_columns(status=status)
    )


def device_status(payloads: DataFrame) -> DataFrame:
    """Add each payload's ``status`` (failed, empty, corrupt or ok) and ``entry_count``."""
    classified = _with_status(_parse_history(payloads, "struct<ts: string>"))
    return classified.select(*payloads.columns, "status", "entry_count")
