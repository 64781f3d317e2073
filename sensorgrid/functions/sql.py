"""Helpers for composing SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **kwargs: str
) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` or ``agg`` from output names and SQL expressions."""
    return [
        F.expr(f"{expression} AS `{name}`")
        for name, expression in {**(expressions or {}), **kwargs}.items()
    ]


def columns(
    expressions: Mapping[str, str] | None = None, /, **kwargs: str
) -> dict[str, Column]:
    """Build the mapping for ``withColumns`` from output names and SQL expressions."""
    return {
        name: F.expr(expression)
        for name, expression in {**(expressions or {}), **kwargs}.items()
    }


def with_pushdown_barrier(expression: str) -> str:
    """Wrap an expensive expression in a single-row generator so that predicate pushdown does not duplicate it."""
    return f"explode(array({expression}))"


def any_of(conditions: Iterable[str]) -> str:
    return "(" + " OR ".join(conditions) + ")"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for each row."""
    return "(" + " + ".join(f"IF({condition}, 1, 0)" for condition in conditions) + ")"


def coalesce_sql(expressions: Iterable[str]) -> str:
    return f"coalesce({', '.join(expressions)})"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {quoted(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"


def string_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(quoted, values))})"
