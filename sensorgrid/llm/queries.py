"""Queries that run each operator on a full table with production settings and return compact, verifiable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    token_counts,
    token_files,
    top_k,
    toxicity,
    warc,
)
from sensorgrid.llm.frames import text_or_empty
from sensorgrid.runtime import (
    resolve_output_folder,
    repartition_small_scan,
    apply_session_tuning,
)

TOKEN_LIMIT = 512
QUERY_EVERY = 20
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the ``tables`` directory."""
    return apply_session_tuning(spark).read.parquet(f"{tables}/{name}.parquet")


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, tables, "documents"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. A null id yields null and is in no fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def token_count_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return byte and token counts per document, flagging documents with more than 512 tokens."""
    counts = token_counts.count_tokens(read_documents(spark, tables))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 other embeddings by integer inner product for each embedding whose id is divisible by 20."""
    vectors = top_k.quantise(read_corpus_table(spark, tables, "embeddings"))
    return top_k.top_k_inner_product(
        vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked ``held_out`` are excluded from training."""
    docs = read_documents(spark, tables)
    is_held_out = in_fold(0, 5)
    predictions = language_id.identify_language(
        docs, language_id.fit_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_report(pieces: DataFrame) -> DataFrame:
    """Return packed pieces with their token ids replaced by a checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into 1024-token sequences matching the corpus source mixture and report each piece's position."""
    return piece_report(packing.pack_documents(read_documents(spark, tables)))


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on 75% of the labels, holding out the rest for evaluation."""
    train_labels = read_corpus_table(spark, tables, "labels").where(~in_fold(2, 4))
    return toxicity.fit_toxicity_model(
        read_corpus_table(spark, tables, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity. Labels of documents marked ``held_out`` are excluded from training."""
    scored = toxicity.score_toxicity(
        read_documents(spark, tables), toxicity_model(spark, tables)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and return each page's metadata."""
    output_dir = resolve_output_folder(spark, output)
    warc.write_warc(read_corpus_table(spark, tables, "pages"), output_dir)
    pages = warc.describe_pages(warc.read_warc(spark, output_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, with a count and hash of the matched items."""
    benchmark = read_corpus_table(spark, tables, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, tables), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_file_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the documents as compressed token files, then read them back and return their metadata and checksums."""
    output_dir = resolve_output_folder(spark, output)
    token_files.write_token_files(
        read_corpus_table(spark, tables, "documents"), output_dir
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group and whether its ``doc_id`` is the group's ``component_id``."""
    groups = near_dedup.find_near_duplicate_groups(read_documents(spark, tables)).drop(
        "row_key"
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a hash of the remaining text."""
    cleaned = line_dedup.dedup_lines(read_documents(spark, tables))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(F.col("text")), 256).alias("kept_sha256"),
    )
