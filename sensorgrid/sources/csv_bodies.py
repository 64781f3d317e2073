"""Parse CSV payload bodies that each have their own header row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sensorgrid.functions.csv_text import parse_csv_line, split_csv_lines
from sensorgrid.functions.sql import (
    columns,
    with_pushdown_barrier,
    aliased_columns,
    quoted,
)

_HEADER_PREFIX_PATTERN = quoted(r"(?U)\A\uFEFF?\s*[^\n]*\n?")


def split_bodies(bodies: DataFrame) -> DataFrame:
    """Add ``header_line``, the parsed ``header`` names and ``data_lines``. All are null for a blank body."""
    lines = bodies.select("*", *aliased_columns(_lines=split_csv_lines("body")))
    line_columns = aliased_columns(
        header_line="get(_lines, 0)",
        data_lines="IF(array_size(_lines) > 0, slice(_lines, 2, size(_lines)), NULL)",
    )
    return lines.select(*bodies.columns, *line_columns).select(
        "*", *aliased_columns(header=parse_csv_line("header_line"))
    )


def split_headers(bodies: DataFrame) -> DataFrame:
    """Parse only the ``header``, as a cheaper alternative to :func:`split_bodies`."""
    return split_bodies(
        bodies.withColumns(
            columns(body=f"regexp_extract(body, {_HEADER_PREFIX_PATTERN}, 0)")
        )
    )


def resolve_header_aliases(
    split_df: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Replace each alias in ``header`` with its canonical name, unless that name is already present.

    The added ``aliased`` column lists the canonical names resolved from aliases.
    """
    when_clauses = " ".join(
        f"WHEN name = {quoted(alias)} AND NOT array_contains(header, {quoted(name)}) THEN {quoted(name)}"
        for alias, name in aliases.items()
    )
    header_expr = (
        f"transform(header, name -> CASE {when_clauses} ELSE name END)"
        if aliases
        else "header"
    )
    return split_df.withColumns(
        columns(header=header_expr, aliased=f"array_except({header_expr}, header)")
    )


def data_lines(
    split_df: DataFrame,
    keep: Sequence[str],
    headers: Mapping[str, str],
    outer: bool = False,
) -> DataFrame:
    """Explode split bodies into one row per data line: ``line_no``, ``line``, ``fits_header`` and the requested fields.

    ``headers`` maps output columns to header names. Positions are resolved once per body, not per
    line. A field is null if its header is missing or the line is too short. With ``outer``, a body
    with no data lines yields one row of nulls.
    """
    positions = {
        f"{column}_at": f"int(array_position(header, {quoted(name)})) - 1"
        for column, name in headers.items()
    }
    lines = (
        split_df.select(
            *keep, "data_lines", *aliased_columns(positions, width="size(header)")
        )
        .selectExpr(
            *keep,
            *positions,
            "width",
            "posexplode_outer(data_lines) AS (position, line)",
        )
        .where("true" if outer else "position IS NOT NULL")
    )
    parsed = lines.select(
        "*", *aliased_columns(cells=with_pushdown_barrier(parse_csv_line("line")))
    )
    field_exprs = {column: f"get(cells, {column}_at)" for column in headers}
    return parsed.select(
        *keep,
        "line",
        *aliased_columns(
            field_exprs, line_no="position + 1", fits_header="size(cells) = width"
        ),
    )
