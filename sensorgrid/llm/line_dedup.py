"""Removing lines that many documents share, such as menus and licence notices. Built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.frames import (
    fingerprint,
    with_row_key,
    text_or_empty,
    row_key,
    stored,
    with_group_aggregates,
)


def dedup_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """``doc_id``, ``n_lines`` before, ``n_dropped`` and the remaining ``text`` for each row of ``docs``.

    Lines end at a line feed. They are compared without the ASCII white space around them, with A-Z in lower case.
    A line of at least ``min_length`` code points that is in at least ``min_documents`` documents is dropped
    everywhere, except from the document with the largest id.

    A null or empty text has one line and stays as it is; texts of any length are read whole. Rows that share an id
    count as one document, and each is returned. Rows without an id count as one document that ranks below all
    others. An empty table gives no rows, and other columns are ignored.
    """
    cleaned = _with_deduplicated_text(
        docs.select("doc_id", "text"), min_documents, min_length
    )
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", "text")


def remove_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """The rows of ``docs`` with all their columns, and the texts of :func:`dedup_lines`.

    A row that loses lines and is left with nothing but white space goes too. A column ``n_chars`` is kept true.
    """
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        shorter = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, shorter).otherwise(F.col("row.n_chars")),
        )
    is_emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    return (
        _with_deduplicated_text(docs, min_documents, min_length)
        .where(~is_emptied)
        .select(row.alias("row"))
        .select("row.*")
    )


def _split_lines(text: Column) -> Column:
    return F.split(text_or_empty(text), "\n")


def _find_dropped_lines(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """``row_key`` and the ``dropped`` line numbers of each row that loses any. Only hashes of lines are shuffled."""
    lines = docs.select(row_key(), "doc_id", "text")
    lines = lines.select(
        "row_key",
        "doc_id",
        F.posexplode(_split_lines(F.col("text"))).alias("position", "line"),
    )
    stripped = F.btrim("line", F.lit(string.whitespace))
    line_key = fingerprint(
        F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    )
    lines = (
        lines.where(F.length(stripped) >= min_length)
        .withColumn("line_key", line_key)
        .drop("line")
    )
    repeated = with_group_aggregates(
        stored(lines, "lines"),
        "line_key",
        having=F.col("documents") >= min_documents,
        documents=F.count_distinct("doc_id")
        + F.max(F.col("doc_id").isNull().cast("long")),
        keeper=F.max("doc_id"),
    )
    losing = repeated.where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return stored(
        losing.groupBy("row_key").agg(F.collect_set("position").alias("dropped")),
        "dropped-lines",
    )


def _with_deduplicated_text(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    rows = with_row_key(docs).join(
        _find_dropped_lines(docs, min_documents, min_length), "row_key", "left"
    )
    rows = rows.withColumn("lines", _split_lines(F.col("row.text")))
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    reassembled = F.array_join(
        F.transform(positions, lambda position: F.col("lines")[position]), "\n"
    )
    return rows.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("row.text"))
        .otherwise(reassembled)
        .alias("text"),
    )
