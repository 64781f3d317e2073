"""Parsing and formatting of CSV stored in a string column.

Spark's CSV reader applies one header to all files and ``from_csv`` requires a fixed column count.
Each stored body has its own header and variable-length rows, so it is parsed here instead.
"""

from __future__ import annotations

from sensorgrid.functions.sql import any_of, quoted

_BYTE_ORDER_MARK = quoted("\ufeff")
_LINE_END = quoted(r"\r?\n")
_NOT_BLANK = quoted(r"(?U)\S")
_CELL_AND_COMMA = quoted(r'(?s)("(?:[^"]++|"")*+"[^,]*+|".*|[^,]*+),')
_QUOTED_CELL = quoted(r'(?s)\A"((?:[^"]++|"")*+)"?')
_SPECIAL_CHARACTERS = '",\r\n'


def split_csv_lines(body: str) -> str:
    """Split a CSV body into non-blank lines, removing the byte-order mark and line endings."""
    without_bom = (
        f"IF(startswith({body}, {_BYTE_ORDER_MARK}), substr({body}, 2), {body})"
    )
    return f"filter(split({without_bom}, {_LINE_END}), csv_line -> csv_line RLIKE {_NOT_BLANK})"


def parse_csv_line(line: str) -> str:
    """Split a CSV line into unquoted fields. Lines without double quotes use a plain split."""
    unquoted = f"""replace(regexp_replace(csv_cell, {_QUOTED_CELL}, '$1'), '""', '"')"""
    quote_aware_split = f"""transform(
        regexp_extract_all(concat({line}, ','), {_CELL_AND_COMMA}),
        csv_cell -> IF(startswith(csv_cell, '"'), {unquoted}, csv_cell))"""
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def format_csv_field(text: str) -> str:
    """Format a string as a CSV field. Null becomes an empty field and an empty string becomes a pair of quotes."""
    escaped = f"""concat('"', replace({text}, '"', '""'), '"')"""
    needs_quotes = any_of(
        [
            f"{text} = ''",
            *(f"contains({text}, {quoted(char)})" for char in _SPECIAL_CHARACTERS),
        ]
    )
    return f"CASE WHEN {text} IS NULL THEN '' WHEN {needs_quotes} THEN {escaped} ELSE {text} END"
