"""Small corpora and helpers for testing the text operators. All texts are synthetic."""

import os
import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "row",
        "row_key",
        "found",
        "spans",
        "item_ids",
        "ids",
        "position",
        "start",
        "length",
        "offset",
    ),
    *(
        "n_tokens",
        "n_dropped",
        "n_shingles",
        "lines",
        "dropped",
        "kept",
        "repeat",
        "node",
        "size",
        "bucket",
    ),
    *(
        "queue",
        "draw",
        "payload",
        "digest",
        "vector",
        "query",
        "rank",
        "toxic",
        "answer",
        "turn",
        "tie",
    ),
)


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sa", "vo", "né", "dri", "pe", "ß", "hu"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return (id, text) pairs covering nulls, empty and very long texts, a duplicate row and two texts sharing an id."""
    return [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (2, generate_text(2, 30)),
        (2, generate_text(3, 40)),
        (3, None),
        (4, ""),
        (5, " \n\t "),
        (None, generate_text(4, 25)),
        (None, None),
        (-7, "one"),
        (2**62, "\n".join(generate_text(seed, 50) for seed in range(1000, 4000))),
        (8, "Ünï 日本語 🙂  x it's <|endoftext|> \x00 end"),
    ]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    records = [
        dict(
            zip(DOCUMENTS_SCHEMA.names, row),
            n_chars=None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return table(spark, records, DOCUMENTS_SCHEMA).repartition(partitions)


def table(spark, rows, schema):
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


@cache
def library_tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@cache
def library_ids(text):
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))


def collect_sorted_tuples(df, *columns):
    """Collect the selected columns as row tuples in a deterministic order."""
    return sort_rows(
        zip(*(column.to_pylist() for column in df.select(*columns).toArrow().columns))
    )


def sort_rows(rows):
    return sorted(rows, key=repr)
