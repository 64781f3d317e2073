"""Deduplicate and upsert rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorgrid.functions.sql import case_when, aliased_columns

SLOT_KEY = ("sensor", "ts")


def deduplicate_by_rank(
    rows: DataFrame,
    key: Sequence[str],
    *,
    lowest: str | None = None,
    highest: str | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Keep the row with the ``lowest`` or ``highest`` rank per key, also computing any ``extra_aggs``.

    Uses an aggregate rather than a window so that duplicates are reduced before the shuffle.
    """
    if (lowest is None) == (highest is None):
        raise ValueError("give exactly one of lowest and highest")
    value_cols = [name for name in rows.columns if name not in key]
    best_row_expr = f"{'min_by' if lowest else 'max_by'}(struct({', '.join(value_cols)}), {lowest or highest})"
    return (
        rows.groupBy(*key)
        .agg(*aliased_columns(_best=best_row_expr, **extra_aggs))
        .select(
            *(name if name in key else f"_best.{name}" for name in rows.columns),
            *extra_aggs,
        )
    )


def get_latest_rows(archive: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return the most recently appended row per sensor and slot of an append-only archive."""
    return deduplicate_by_rank(archive, SLOT_KEY, highest="line_id", **extra_aggs)


def merge_archive(
    appended: DataFrame, stored: DataFrame, new_rows: DataFrame | None = None
) -> DataFrame:
    """Merge an append-only archive, previously merged rows and new rows into one row per sensor and slot.

    A new row replaces the existing row entirely. Otherwise the highest ``line_id`` takes precedence. A stored
    row records the highest ``line_id`` seen so far, so only a later append replaces it. Requires a single shuffle.

    Adds ``copies`` (the number of appended lines for the slot) and ``merge_action``.
    """
    candidates = appended.selectExpr(
        *stored.columns, "false AS is_stored", "false AS is_new"
    )
    candidates = candidates.unionByName(
        stored.selectExpr("*", "true AS is_stored", "false AS is_new")
    )
    if new_rows is not None:
        upserts = new_rows.selectExpr("*", "false AS is_stored", "true AS is_new")
        candidates = candidates.unionByName(upserts, allowMissingColumns=True)
    merged = deduplicate_by_rank(
        candidates,
        SLOT_KEY,
        highest="struct(is_new, line_id, is_stored)",
        newest_line="max(line_id)",
        copies="count_if(NOT is_new AND NOT is_stored)",
        merge_action=case_when(
            {"inserted": "bool_and(is_new)", "updated": "bool_or(is_new)"},
            otherwise="kept",
        ),
    )
    return merged.drop("is_new", "is_stored", "line_id").withColumnRenamed(
        "newest_line", "line_id"
    )
