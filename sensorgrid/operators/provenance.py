"""Track the provenance of each grid cell and derive a single source label per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorgrid.functions.sql import (
    count_true,
    coalesce_sql,
    aliased_columns,
    string_array,
)

# State codes for resolved cells. The first four are in ascending order of row label precedence.
UNFILLED, INTERPOLATED, RAW, SPATIAL, CLIMATOLOGY, SENSOR_DOWN = range(6)
OUTCOMES = ("unfilled", "interpolated", "raw", "spatial", "climatology", "sensor_down")

# The values of ``data_source``.
ROW_LABELS = ("raw", "interpolated", "spatial", "climatology", "sensor_down")

# The column holding a row's bit-packed cell counts per outcome, and the bit width of each count.
TALLY, _TALLY_BITS = "outcome_tally", 10


def state_columns(metrics: Sequence[str]) -> list[str]:
    return [f"{metric}_state" for metric in metrics]


def encode_gap_state(first: str, last: str) -> str:
    """Return a SQL expression for the state of a cell in the gap from slot ``first`` to slot ``last``.

    The state is negative and packs the gap's offset from ``first_slot`` with its length. Using one
    column instead of three halves the grid's width, and with it the storage and join cost.
    """
    return f"-(shiftleft({first} - first_slot, 32) + {last} - {first} + 1)"


def gap_first(metric: str) -> str:
    """Return a SQL expression for the first slot of the gap containing a cell (null for a resolved cell)."""
    return f"IF({metric}_state < 0, first_slot + shiftright(-{metric}_state, 32), NULL)"


def gap_length(metric: str) -> str:
    """Return a SQL expression for the length of the gap containing a cell (0 for a resolved cell)."""
    return f"IF({metric}_state < 0, -{metric}_state & {2**32 - 1}L, 0L)"


def outcome(metric: str) -> str:
    return f"int(greatest({metric}_state, {UNFILLED}))"


def outcome_name(code: str) -> str:
    return f"{string_array(OUTCOMES)}[{code}]"


def row_label(metrics: Sequence[str]) -> str:
    """Return a SQL expression for a row's ``data_source``.

    The last metric that was filled with a median or marked as down takes precedence. Otherwise the
    label is ``spatial`` if any cell is donor-filled, then ``raw`` if any is observed, then
    ``interpolated`` if any is interpolated. A row with no values is ``sensor_down``.
    """
    state_cols = state_columns(metrics)
    late_tier_states = [
        f"IF({state_col} >= {CLIMATOLOGY}, {state_col}, NULL)"
        for state_col in reversed(state_cols)
    ]
    label_code = coalesce_sql(
        [*late_tier_states, f"greatest({', '.join(state_cols)}, {UNFILLED})"]
    )
    return f"{string_array(('sensor_down', *OUTCOMES[1:]))}[int({label_code})]"


def with_outcome_counts(grid: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add the ``TALLY`` column for up to 1,023 metrics. It is far cheaper to store than one state per metric."""
    packed_counts = " + ".join(
        f"shiftleft(1L, {_TALLY_BITS} * {outcome(metric)})" for metric in metrics
    )
    return grid.select("*", *aliased_columns({TALLY: packed_counts}))


def count_outcomes(grid: DataFrame, metrics: Sequence[str]) -> dict[str, int]:
    """Count cells per outcome, using ``TALLY`` if present and the working grid's state columns otherwise."""

    def cell_count_expr(code: int) -> str:
        if TALLY in grid.columns:
            return f"shiftright({TALLY}, {_TALLY_BITS * code}) & {2**_TALLY_BITS - 1}"
        return count_true(f"{outcome(metric)} = {code}" for metric in metrics)

    counts = {
        name: f"coalesce(sum({cell_count_expr(code)}), 0)"
        for code, name in enumerate(OUTCOMES)
    }
    return grid.agg(*aliased_columns(counts)).first().asDict()
