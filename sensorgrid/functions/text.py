"""Whitespace handling for hand-edited state files and service responses."""

from __future__ import annotations

_PADDING = r"' \t\r\n'"


def strip_whitespace(text: str) -> str:
    """Trim leading and trailing spaces, tabs and line endings."""
    return f"btrim({text}, {_PADDING})"


def is_blank(text: str) -> str:
    """Check whether a string is empty or contains only spaces, tabs and line endings."""
    return rf"(NOT {text} RLIKE '[^ \t\r\n]')"
