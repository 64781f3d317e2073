"""Find gaps (runs of null cells) in a working grid and classify them by length into fill tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorgrid.functions.sql import any_of, aliased_columns
from sensorgrid.operators.provenance import gap_first, gap_length, encode_gap_state
from sensorgrid.operators.shape import unpivot_metrics
from sensorgrid.settings import FillSettings


def never_measured(metric: str) -> str:
    """Return a SQL predicate that is true if the metric is null over the sensor's whole span."""
    return f"({metric}_state = {encode_gap_state('first_slot', 'last_slot')})"


def has_hole(settings: FillSettings, include_unmeasured: bool = False) -> str:
    """Return a SQL predicate for rows with a null metric, by default ignoring metrics the sensor never measures."""
    return any_of(
        (
            f"{metric} IS NULL"
            if include_unmeasured
            else f"({metric} IS NULL AND NOT {never_measured(metric)})"
        )
        for metric in settings.metrics
    )


def measured_series(
    grid: DataFrame, settings: FillSettings, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sensor and ``metric`` with any non-null value, based on the sensor's first-row state."""
    return unpivot_metrics(
        grid.where("slot = first_slot"),
        settings.metrics,
        [*settings.series_key, *keep],
        where=f"NOT {never_measured('{m}')}",
    )


def list_gaps(
    grid: DataFrame, settings: FillSettings, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sensor, metric and gap, bounded by ``gap_first`` and ``gap_last``.

    ``known_before`` and ``known_after`` are the slots adjacent to the gap, or null at the edges of the span.
    """
    id_cols = [*settings.series_key, *keep]
    gap_starts = unpivot_metrics(
        grid,
        settings.metrics,
        [*id_cols, "slot", "first_slot", "last_slot"],
        where=f"{gap_first('{m}')} = slot",
        gap_state="{m}_state",
    )
    slot_after_gap = f"slot + {gap_length('gap')}"
    return gap_starts.select(
        *id_cols,
        "metric",
        *aliased_columns(
            gap_first="slot",
            gap_last=f"{slot_after_gap} - 1",
            known_before="IF(slot > first_slot, slot - 1, NULL)",
            known_after=f"IF({slot_after_gap} <= last_slot, {slot_after_gap}, NULL)",
        ),
    )


def donors_may_fill(length: str, settings: FillSettings) -> str:
    return f"({length} > {settings.interpolation_slots} AND {length} <= {settings.donor_slots})"


def medians_may_fill(length: str, settings: FillSettings) -> str:
    return f"({length} > 0 AND {length} <= {settings.climatology_slots})"


def is_outage(length: str, settings: FillSettings) -> str:
    return f"({length} > {settings.climatology_slots})"


def classify_gaps(df: DataFrame, length: str, settings: FillSettings) -> DataFrame:
    """Add an eligibility flag for each tier based on gap length."""
    return df.select(
        "*",
        *aliased_columns(
            spatial_eligible=donors_may_fill(length, settings),
            climatology_eligible=medians_may_fill(length, settings),
            is_outage=is_outage(length, settings),
        ),
    )
