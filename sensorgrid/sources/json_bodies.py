"""Parse a JSON string column with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorgrid.functions.sql import aliased_columns, quoted


def with_document(payloads: DataFrame, schema: str) -> DataFrame:
    """Parse ``body`` into a ``document`` struct, which is null unless the body is exactly one valid JSON object.

    The text is parsed once, as a variant. Casting it to ``schema`` nulls only a mistyped field,
    whereas ``from_json`` would drop the entire enclosing array.
    """
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    sentinel = "string(hash(body))"
    parsed = payloads.select(
        "*",
        *aliased_columns(
            _parsed=f"try_parse_json(concat('[', body, ',', {sentinel}, ']'))"
        ),
    )
    is_fully_parsed = f"try_variant_get(_parsed, '$[1]', 'string') = {sentinel}"
    document = f"IF({is_fully_parsed}, try_variant_get(_parsed, '$[0]', {quoted(schema)}), NULL)"
    return parsed.select(*payloads.columns, *aliased_columns(document=document))


def array_size_or_zero(array: str) -> str:
    """Return SQL for the size of an array, treating null as empty."""
    return f"coalesce(array_size({array}), 0)"
