"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory that contains the labels
and the benchmark. Every stage except the last preserves the input columns, including any extra ones. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    queries,
    toxicity,
)
from sensorgrid.runtime import (
    new_scratch_path,
    scratch_scope,
    repartition_small_scan,
    store,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose full text has a toxicity score of 0.3 or more. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        repartition_small_scan(docs),
        queries.toxicity_model(spark, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by at least three documents, keeping them in the document with the largest id.

    Documents that lose all their text are dropped. Rows with the same id count as one document. Texts that were
    already null or empty are kept.
    """
    return line_dedup.remove_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows without words are always kept."""
    return near_dedup.drop_near_duplicates(repartition_small_scan(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows are checked independently; null texts are kept."""
    return decontamination.drop_contaminated(
        repartition_small_scan(docs),
        queries.read_corpus_table(spark, sf_dir, "benchmark"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into pieces packed into 1024-token sequences. Null or empty text yields only its end token."""
    return queries.piece_report(packing.pack_documents(repartition_small_scan(docs)))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, then its scratch tables are released.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        output_path = new_scratch_path(spark, stage_name)
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), output_path)
    return docs
