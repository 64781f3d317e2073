"""Evaluate window functions over an ordered series without sending the whole series to one task.

A plain window partitioned by key sends all of that key's rows to one task. This module splits each
series into blocks, aggregates each block to one summary row, and runs the same window function over
the summaries. The result is added to each block as two boundary rows, representing all preceding and
all following blocks. A window over a single block then gives the same result as one over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.runtime import materialize

_BEFORE, _AFTER = -1, 1
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_FIRST_NON_NULL = "min_by({column}, IF({column} IS NULL, NULL, {order}))"
_LAST_NON_NULL = "max_by({column}, IF({column} IS NULL, NULL, {order}))"


@dataclass(frozen=True)
class WindowFunction:
    """A window function over one column, paired with the aggregate that summarizes a block of rows."""

    column: str
    side: int
    summary: str
    function: str
    frame: str = ""

    def over(self, partition_cols: Sequence[str], order: str) -> str:
        call = self.function.format(column=self.column)
        return f"{call} OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order} {self.frame})"

    def within_block(self, name: str) -> WindowFunction:
        """Adapt this function to a block and its boundary rows. An unbounded frame only needs the boundary row."""
        return (
            replace(self, column=f"_{name}") if self.frame == _UNBOUNDED_FRAME else self
        )

    def between_blocks(self, summary_column: str) -> WindowFunction:
        """Adapt this function to block summaries, excluding the current block from a cumulative frame."""
        return replace(
            self,
            column=summary_column,
            frame=(
                _PRECEDING_ROWS_FRAME if self.frame == _CUMULATIVE_FRAME else self.frame
            ),
        )


def previous_non_null(column: str, inclusive: bool = False) -> WindowFunction:
    """Return a window function for the previous non-null value; ``inclusive`` includes the current row."""
    return WindowFunction(
        column,
        _BEFORE,
        _LAST_NON_NULL,
        "last({column}, true)",
        _CUMULATIVE_FRAME if inclusive else _PRECEDING_ROWS_FRAME,
    )


def next_non_null(column: str) -> WindowFunction:
    """Return a window function for the next non-null value."""
    return WindowFunction(
        column, _AFTER, _FIRST_NON_NULL, "lead({column}) IGNORE NULLS"
    )


def first_non_null(column: str) -> WindowFunction:
    """Return a window function for the first non-null value of the series."""
    return WindowFunction(
        column, _BEFORE, _FIRST_NON_NULL, "first({column}, true)", _UNBOUNDED_FRAME
    )


def last_non_null(column: str) -> WindowFunction:
    """Return a window function for the last non-null value of the series."""
    return WindowFunction(
        column, _AFTER, _LAST_NON_NULL, "last({column}, true)", _UNBOUNDED_FRAME
    )


def preceding_sum(column: str) -> WindowFunction:
    """Return a window function for the sum of all preceding rows (null for the first row)."""
    return WindowFunction(
        column, _BEFORE, "sum({column})", "sum({column})", _PRECEDING_ROWS_FRAME
    )


def preceding_max(column: str) -> WindowFunction:
    """Return a window function for the maximum of all preceding rows (null for the first row)."""
    return WindowFunction(
        column, _BEFORE, "max({column})", "max({column})", _PRECEDING_ROWS_FRAME
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block_expr: str | None,
    /,
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and ordered by ``order``.

    Args:
        keys: The columns that identify a series.
        order: The sort column, which must be unique within a series.
        block_expr: An expression that is non-decreasing in ``order`` and assigns a bounded
            number of rows to each block. Pass None if a whole series fits in one task.
        window_funcs: Window functions by output column name. At most one per direction and
            input column, not counting ``first_non_null`` and ``last_non_null``.

    With ``block_expr``, the input is read twice, so it is materialized first.
    """
    if block_expr is None:
        return rows.select(
            "*",
            *aliased_columns(
                {name: func.over(keys, order) for name, func in window_funcs.items()}
            ),
        )
    block_funcs = {name: func.within_block(name) for name, func in window_funcs.items()}
    if len({(func.column, func.side) for func in block_funcs.values()}) < len(
        window_funcs
    ):
        raise ValueError("two looks in one direction need a column each")
    block_rows = materialize(
        rows.selectExpr("*", f"{block_expr} AS _block"), "blocks"
    ).selectExpr("*", "0 AS _side")
    padded = block_rows.unionByName(
        _build_block_boundary_rows(block_rows, keys, order, window_funcs),
        allowMissingColumns=True,
    )
    window_exprs = {
        name: func.over([*keys, "_block"], f"_side, {order}")
        for name, func in block_funcs.items()
    }
    return (
        padded.select("*", *aliased_columns(window_exprs))
        .where("_side = 0")
        .select(*rows.columns, *window_funcs)
    )


def _build_block_boundary_rows(
    block_rows: DataFrame,
    keys: Sequence[str],
    order: str,
    window_funcs: dict[str, WindowFunction],
) -> DataFrame:
    """Build two boundary rows per block that summarize the rows before and after it for each window function."""
    summaries = block_rows.groupBy(*keys, "_block").agg(
        *aliased_columns(
            {
                name: func.summary.format(column=func.column, order=order)
                for name, func in window_funcs.items()
            }
        )
    )
    boundary_values = summaries.select(
        *keys,
        "_block",
        *aliased_columns(
            {
                f"_{name}": func.between_blocks(name).over(keys, "_block")
                for name, func in window_funcs.items()
            }
        ),
    )
    cases: dict[str, list[str]] = {}
    for name, func in window_funcs.items():
        cases.setdefault(func.within_block(name).column, []).append(
            f"WHEN {func.side} THEN _{name}"
        )
    return boundary_values.selectExpr(
        "*", f"explode(array({_BEFORE}, {_AFTER})) AS _side"
    ).select(
        *keys,
        "_block",
        "_side",
        *aliased_columns(
            {
                column: f"CASE _side {' '.join(clauses)} END"
                for column, clauses in cases.items()
            }
        ),
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block_expr: str | None,
    output_col: str,
    /,
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Apply :func:`with_window_columns` and add a 1-based row number per series as ``output_col``."""
    counted = with_window_columns(
        rows.selectExpr("*", "1L AS _one"),
        keys,
        order,
        block_expr,
        earlier_rows=preceding_sum("_one"),
        **window_funcs,
    )
    return counted.selectExpr(
        "* EXCEPT (_one, earlier_rows)",
        f"coalesce(earlier_rows, 0) + 1 AS {output_col}",
    )


def with_range_partition_id(rows: DataFrame, *order: str) -> DataFrame:
    """Add the range partition ID as ``range_no``, for sort keys with no natural blocks, such as file names.

    Spark samples the range boundaries, so blocks stay balanced even with skewed keys. Recomputing would sample
    different boundaries, so only pass the result to :func:`with_window_columns`, which materializes it.
    """
    return rows.repartitionByRange(*order).withColumn(
        "range_no", F.spark_partition_id()
    )


def explode_range(rows: DataFrame, first: str, last: str, output_col: str) -> DataFrame:
    """Explode each row into one per integer from ``first`` to ``last``, inclusive. Requires ``first <= last``."""
    return rows.selectExpr(
        "*", f"explode(sequence({first}, {last}, 1L)) AS {output_col}"
    )


def explode_range_in_chunks(
    rows: DataFrame,
    first: str,
    last: str,
    output_col: str,
    chunk_size: int,
    keys: Sequence[str],
) -> DataFrame:
    """Apply :func:`explode_range` to ranges of any length, repartitioning by key and chunk first."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence({first}, {last}, {chunk_size}L)) AS _stride"
    )
    # An explicit partition count stops AQE from coalescing partitions, which are tiny before the explode.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.repartition(
        num_partitions, *keys, F.expr(f"_stride div {chunk_size}")
    )
    return explode_range(
        repartitioned,
        "_stride",
        f"least(_stride + {chunk_size - 1}, {last})",
        output_col,
    ).drop("_stride")
