"""Lenient number parsing and deterministic rounding. Invalid values become null."""

from __future__ import annotations

from sensorgrid.functions.sql import quoted

_DECIMAL = quoted(r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z")

# Quantize to steps of 2e-9 before rounding, so that any value within 1e-9 of a midpoint is treated as a tie.
_SNAP_STEPS = 500_000_000
_ROUNDING_LIMIT = "1e15D"


def finite(number: str) -> str:
    """Replace NaN and infinity with null."""
    return f"IF(abs({number}) < double('infinity'), {number}, NULL)"


def parse_double(text: str) -> str:
    """Parse a string such as ``' -1.5e3'`` as a double. Decimal commas, suffixes and words yield null."""
    return f"try_cast(IF({text} RLIKE {_DECIMAL}, {text}, NULL) AS double)"


def parse_finite_double(text: str) -> str:
    """Parse like :func:`parse_double`, but also return null if the value overflows a double."""
    return (
        f"nullif(nullif({parse_double(text)}, double('infinity')), double('-infinity'))"
    )


def parse_long(text: str) -> str:
    """Parse a string such as ``'12'`` or ``'12.0'`` as a 64-bit integer, without an intermediate cast to double."""
    # A failed cast throws and catches an exception, which is far too slow for input as common as empty strings.
    text = f"IF({text} = '', NULL, {text})"
    decimal = f"try_cast({text} AS decimal(38, 18))"
    return f"coalesce(try_cast({text} AS bigint), IF({decimal} = floor({decimal}), try_cast({decimal} AS bigint), NULL))"


def median_of_sorted(values: str) -> str:
    """Return the median of a sorted array (the mean of the middle two for even sizes), or null if it is empty."""
    return f"((get({values}, int((size({values}) - 1) div 2)) + get({values}, int(size({values}) div 2))) / 2)"


def round_half_even(number: str, digits: int) -> str:
    """Round half to even, treating any value within 1e-9 of a midpoint as a tie.

    The tolerance makes a rounded mean independent of summation order, and therefore
    of partitioning. For example, 1.015 and 1.025 both round to 1.02.
    """
    scale = 10**digits
    rounded = f"rint(rint(({number}) * {_SNAP_STEPS}D) / {_SNAP_STEPS // scale}D) / {scale}D + 0D"
    return f"IF(abs({number}) < {_ROUNDING_LIMIT}, {rounded}, {number})"
