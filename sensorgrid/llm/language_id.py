"""Language identification: logistic regression on TF-IDF character n-grams, with calibrated scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.llm.arrays import (
    RaggedArray,
    run_start_mask,
    slice_by_bytes,
    to_struct_array,
)
from sensorgrid.llm.frames import WorkerSingleton, text_or_empty, map_text_batches
from sensorgrid.llm.ftrl import FtrlOptimizer, fit_temperature, log_softmax
from sensorgrid.llm.words import lower_code_points

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
MAX_LANGUAGES = 256

_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 1 << 19
_CALIBRATE_EVERY = 5


def ngram_counts(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct hashed n-grams and their counts. Texts are lowercased and padded with spaces."""
    code_points = lower_code_points(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    key_type = np.uint32 if code_points.size < 1 << (32 - FEATURE_BITS) else np.uint64
    row_prefixes = code_points.owners(key_type) << FEATURE_BITS
    keys = []
    hashes = np.ones(len(row_prefixes) + 1, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points.values[shift:]) * _MULTIPLIER
        start_rows = row_prefixes[: len(hashes)]
        end_rows = row_prefixes[shift:]
        keys.append(
            (start_rows | hashes >> (32 - FEATURE_BITS))[start_rows == end_rows]
        )
    keys = np.concatenate(keys)
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct = keys[run_starts]
    offsets = np.searchsorted(
        distinct, np.arange(code_points.size + 1, dtype=key_type) << FEATURE_BITS
    )
    return RaggedArray((distinct & (FEATURES - 1)).astype(np.int32), offsets), np.diff(
        run_starts, append=len(keys)
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's feature indices and L2-normalized ``(1 + log(count)) * idf`` values."""
    features, counts = ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features.values]
    norms = np.sqrt(RaggedArray(values**2, features.offsets).sums())
    return features, values / np.repeat(norms, features.lengths)


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier indexed as ``weights[language, column[feature]]``. Unused features share all-zero column 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    column: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: RaggedArray, values: np.ndarray) -> np.ndarray:
        columns = self.column[features.values]
        scores = [
            RaggedArray(row[columns] * values, features.offsets).sums()
            for row in self.weights
        ]
        return np.stack(scores, axis=1).astype(np.float64)

    def predict(self, texts: pa.Array) -> pa.Array:
        probs = np.exp(
            log_softmax(self.logits(*tf_idf(texts, self.idf)) / self.temperature)
        )
        return to_struct_array(
            lang_pred=pa.array(self.languages).take(probs.argmax(axis=1)),
            score=probs.max(axis=1),
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 5000,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Train on the rows of ``docs`` with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Weights are fitted on at most ``max_examples`` full
    texts, sampled by hash with an equal quota per language; every fifth is held out for temperature calibration.
    Duplicate rows are counted separately. If no rows qualify, the model has no languages.
    """
    labeled_df = docs.where(F.col("lang").isNotNull() & _has_letter())
    labeled_df = labeled_df.select(
        "doc_id", F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    lang_counts = dict(
        labeled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"lang has more than {min(MAX_LANGUAGES, max_examples)} values"
        )
    if not lang_counts:
        return LanguageModel(
            (),
            np.ones(FEATURES, np.float32),
            np.zeros(FEATURES, np.int32),
            np.zeros((0, 1)),
        )
    idf = _inverse_document_frequencies(labeled_df, sum(lang_counts.values()))
    examples = _sample_examples(
        labeled_df, lang_counts, max_examples // len(lang_counts), idf
    )
    is_holdout = np.asarray(examples["turn"]) % _CALIBRATE_EVERY == 0

    features, values, labels = _unpack_examples(
        examples.filter(~is_holdout), list(lang_counts)
    )
    seen = np.flatnonzero(np.bincount(features.values, minlength=FEATURES))
    reindexed = RaggedArray(
        _build_feature_index(seen, 0)[features.values], features.offsets
    )
    weights = optimizer.fit(reindexed, values, labels, (len(seen), len(lang_counts)))
    nonzero = weights.any(axis=1)
    model = LanguageModel(
        tuple(lang_counts),
        idf,
        _build_feature_index(seen[nonzero], 1),
        np.pad(weights[nonzero].T, ((0, 0), (1, 0))),
    )

    features, values, labels = _unpack_examples(
        examples.filter(is_holdout), list(lang_counts)
    )
    return replace(
        model, temperature=fit_temperature(model.logits(features, values), labels)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its probability ``score`` for each row.

    Predictions depend only on the row's full text. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model has no languages. Ties go to the language that sorts first. Duplicate rows and
    null ids are preserved, empty input yields no rows, and other columns are ignored. No shuffle is required.
    """
    result = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model.languages:
        shared = WorkerSingleton(docs.sparkSession, lambda: model)
        prediction = map_text_batches(
            F.col("text"),
            lambda texts: shared.value.predict(texts),
            "lang_pred string, score double",
        )
        result = F.when(_has_letter(), prediction).otherwise(result)
    return docs.select("doc_id", result.alias("answer")).select("doc_id", "answer.*")


def _has_letter() -> Column:
    return text_or_empty(F.col("text")).rlike(r"\p{L}")


def _build_feature_index(features: np.ndarray, start: int) -> np.ndarray:
    index = np.zeros(FEATURES, np.int32)
    index[features] = start + np.arange(len(features))
    return index


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_counts = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _BATCH_BYTES):
            doc_counts += np.bincount(
                ngram_counts(batch["text"][chunk])[0].values, minlength=FEATURES
            )
    feature_ids = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {"feature": feature_ids, "documents": doc_counts[feature_ids]}
    )


def _inverse_document_frequencies(labeled_df: DataFrame, num_docs: int) -> np.ndarray:
    """Compute smoothed IDF. Each task emits one count per feature; the driver collects at most ``FEATURES`` rows."""
    counts = labeled_df.select("text").mapInArrow(
        _count_document_frequencies, "feature long, documents long"
    )
    counts = (
        counts.groupBy("feature").agg(F.sum("documents").alias("documents")).toArrow()
    )
    frequencies = np.zeros(FEATURES)
    frequencies[np.asarray(counts["feature"])] = np.asarray(counts["documents"])
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def _sample_examples(
    labeled_df: DataFrame, lang_counts: dict[str, int], quota: int, idf: np.ndarray
) -> pa.Table:
    """Return feature vectors for the ``quota`` lowest-hash rows of each language, interleaved by language."""
    # Pre-sample with a margin of six standard deviations to keep the remaining rows out of the shuffle.
    sample_size = quota + 6 * quota**0.5 + 20
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, count in lang_counts.items()
            for x in (lang, sample_size / count)
        )
    )
    sampled_df = labeled_df.withColumn(
        "draw", F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    )
    sampled_df = sampled_df.where(F.col("draw") <= fractions[F.col("lang")])
    sampled_df = sampled_df.withColumn(
        "turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )

    def vectorize(texts: pa.Array) -> pa.Array:
        features, values = tf_idf(texts, idf)
        return to_struct_array(
            features=features.to_lists(),
            values=RaggedArray(values, features.offsets).to_lists(),
        )

    vector = map_text_batches(
        F.col("text"), vectorize, "features array<int>, values array<float>"
    ).alias("vector")
    examples = (
        sampled_df.where(F.col("turn") <= quota)
        .select("turn", "lang", vector)
        .select("turn", "lang", "vector.*")
    )
    return examples.toArrow().sort_by([("turn", "ascending"), ("lang", "ascending")])


def _unpack_examples(
    examples: pa.Table, languages: list[str]
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    labels = np.asarray(pc.index_in(examples["lang"], pa.array(languages)))
    return (
        RaggedArray.from_lists(examples["features"]),
        RaggedArray.from_lists(examples["values"]).values,
        labels,
    )
