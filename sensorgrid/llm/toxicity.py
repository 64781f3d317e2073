"""Toxicity scoring with a learned lexicon that fuzzy-matches misspellings and down-weights quoted text.

Training selects candidate words and stems associated with toxic examples, weights them by evaluating their exact and
fuzzy matches on the same examples, and fits a logistic regression on each document's match scores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.llm.frames import (
    WorkerSingleton,
    text_or_empty,
    map_text_batches,
    stored,
    target_partition_count,
)
from sensorgrid.llm.fuzzy_lexicon import Lexicon
from sensorgrid.llm.term_context import TERM_MATCHES_SCHEMA, ContextWeights, TermFinder

STEM_LENGTHS = range(3, 9)
MAX_TERM_LENGTH = 40
# Logistic regression coefficients before training: intercept, then the weights of total match score and density.
PRIOR_COEFFICIENTS = (-4.0, 1.5, 4.0)

# Multiple-testing correction: a corpus has thousands of terms, so 50% confidence requires a likelihood ratio of e^9.
_CHANCE_LOG_ODDS = 9.0
_MIN_LOG_ODDS = 5.0
_MIN_PRECISION = 0.6
_MIN_FORMS = 3
_WEIGHT_DECAY_PER_EDIT = 0.7
_TERMS_AT_ONCE = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    curve: tuple[float, ...] = PRIOR_COEFFICIENTS
    context: ContextWeights = ContextWeights()


def build_lexicon(terms: Iterable[str]) -> dict[str, tuple[float, ...]]:
    """Build a lexicon in which exact matches have full weight and each edit reduces the weight.

    Words allow one edit at 4 or more characters and two at 8 or more. Stems allow one edit at 5 or more.
    """
    edits = {
        term.lower(): (
            int(len(term[:-1]) >= 5) if term.endswith("*") else min(2, len(term) // 4)
        )
        for term in terms
    }
    return {
        term: tuple(_WEIGHT_DECAY_PER_EDIT**n for n in range(max_edits + 1))
        for term, max_edits in edits.items()
    }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    context: ContextWeights = ContextWeights(),
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_examples`` documents, adding all predictive terms to ``known_terms``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1), and is sampled by hash. Label rows containing nulls are ignored.
    An id with multiple labels is toxic if any label is toxic, and an id with multiple texts yields one example.
    Unless both classes are present, the model has only the known terms and ``PRIOR_COEFFICIENTS``.
    """
    model = ToxicityModel(build_lexicon(known_terms), context=context)
    examples = _sample_examples(docs, labels, max_examples)
    base_rate = examples.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return model

    def count_matches(terms: Lexicon) -> list:
        return _count_occurrences(
            examples, replace(model, lexicon={**terms, **model.lexicon})
        )

    # Most candidates are rejected on exact matches alone, so prefilter with the much cheaper exact-match automaton.
    exact_lexicon = {}
    for batch in _lexicon_batches(
        _find_candidate_terms(_count_words(examples), base_rate)
    ):
        exact_lexicon |= _compute_term_weights(batch, count_matches(batch), base_rate)
    fuzzy_lexicon = build_lexicon(
        term for term, weights in exact_lexicon.items() if weights[0]
    )
    learned_lexicon = _compute_term_weights(
        fuzzy_lexicon, count_matches(fuzzy_lexicon), base_rate
    )
    model = replace(model, lexicon={**learned_lexicon, **model.lexicon})
    training_data = examples.select("toxic", _find_terms(examples.sparkSession, model))
    training_data = training_data.select("toxic", F.lit(1.0), *_features()).toArrow()
    targets, *features = (
        np.asarray(column, np.float64) for column in training_data.columns
    )
    return replace(
        model, curve=_fit_logistic_regression(np.stack(features, axis=1), targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the contributing ``matches`` for each document.

    Documents are scored independently on their full text, without a shuffle. Each match contains the word, its
    ``start`` in code points, the lexicon term, the edit distance, a quoted flag and its own score.
    Null or empty text gets the minimum score, like any text with no matches. Duplicate rows and null ids are
    preserved, empty input returns no rows, and other columns are ignored.
    """
    matches_df = docs.select("doc_id", _find_terms(docs.sparkSession, model))
    return matches_df.select("doc_id", _score(model).alias("score"), "found.matches")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows of ``docs`` whose :func:`score_toxicity` score is below ``threshold``, preserving all columns."""
    matches_df = docs.select(
        F.struct("*").alias("row"), _find_terms(docs.sparkSession, model)
    )
    return matches_df.where(_score(model) < threshold).select("row.*")


def _find_terms(spark: SparkSession, model: ToxicityModel) -> Column:
    finder = WorkerSingleton(spark, TermFinder, model.lexicon, model.context)
    return map_text_batches(
        F.col("text"), lambda texts: finder.value.find(texts), TERM_MATCHES_SCHEMA
    ).alias("found")


def _features() -> list[Column]:
    """Return the total match score and its density per 100 words (smoothed for short texts), both log-scaled."""
    total_score = F.aggregate(
        "found.matches.score", F.lit(0.0), lambda acc, score: acc + score
    )
    return [
        F.log1p(total_score),
        F.log1p(100 * total_score / (F.col("found.n_words") + 50)),
    ]


def _score(model: ToxicityModel) -> Column:
    intercept, *weights = model.curve
    return 1 / (
        1
        + F.exp(
            -sum(
                (weight * feature for weight, feature in zip(weights, _features())),
                intercept,
            )
        )
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labeled documents as ``doc_id``, ``toxic`` and ``text``.

    At most ``limit`` ids are broadcast, which avoids shuffling the corpus.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sample = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    texts = texts.repartition(
        min(target_partition_count(docs.sparkSession), 1 + limit // 100), "doc_id"
    )
    return stored(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")), "examples"
    )


def _stems(word: str) -> set[str]:
    return {f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)}


def _is_mostly_toxic(n_toxic, n_clean, base_rate: float):
    return n_toxic > max(_MIN_PRECISION, base_rate) * (n_toxic + n_clean)


def _log_odds(n_toxic, n_clean, base_rate: float, log=np.log):
    """Return the log-likelihood ratio of the observed toxic rate versus the base rate. Accepts numbers or Columns."""
    rate = (n_toxic + 1e-9) / (n_toxic + n_clean + 2e-9)
    return n_toxic * log(rate / base_rate) + n_clean * log((1 - rate) / (1 - base_rate))


def _deduplicate_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate occurrences by context, returning ``keys``, ``toxic`` and the minimum ``doc_id`` of each.

    Occurrences are distinct only if both their left and right contexts differ. Duplicate and near-duplicate texts
    therefore count about once, and cannot make their benign words look toxic.
    """
    min_doc_id = F.min("doc_id").alias("doc_id")
    occurrences = occurrences.groupBy(*keys, "toxic", "before").agg(
        F.min("after").alias("after"), min_doc_id
    )
    return occurrences.groupBy(*keys, "toxic", "after").agg(min_doc_id).drop("after")


def _count_words(examples: DataFrame) -> DataFrame:
    """Count deduplicated ``toxic`` and ``clean`` examples per ``word``, with the ``first`` and ``last`` toxic id."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    padding = F.array_repeat(F.lit(""), 2)
    padded = examples.select(
        "doc_id", "toxic", F.concat(padding, words, padding).alias("words")
    )
    ngram_cols = ("left2", "left1", "word", "right1", "right2")
    shifted = (
        F.slice("words", start, F.size("words") - 4).alias(name)
        for start, name in enumerate(ngram_cols, 1)
    )
    df = padded.select("doc_id", "toxic", F.inline(F.arrays_zip(*shifted))).where(
        F.length("word") <= MAX_TERM_LENGTH
    )
    context_hashes = {
        "before": F.xxhash64("left2", "left1"),
        "after": F.xxhash64("right1", "right2"),
    }
    # Every subsequent aggregation groups by word, so they all reuse this one shuffle.
    df = (
        df.withColumns(context_hashes)
        .select("doc_id", "toxic", "word", *context_hashes)
        .repartition("word")
    )
    label = F.col("toxic")
    toxic_id = F.when(label == 1, F.col("doc_id"))
    per_word = _deduplicate_occurrences(df, "word").distinct().groupBy("word")
    return per_word.agg(
        F.sum(label).alias("toxic"),
        F.sum(1 - label).alias("clean"),
        F.min(toxic_id).alias("first"),
        F.max(toxic_id).alias("last"),
    )


def _find_candidate_terms(words: DataFrame, base_rate: float) -> list[str]:
    """Return the words and stems that occur in multiple toxic examples and are significantly associated with toxicity.

    An example counts once per distinct word, so a stem's count is the sum over its inflected forms.
    """
    word = F.col("word")
    n_toxic = F.col("toxic")
    n_clean = F.col("clean")
    stems = (
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in STEM_LENGTHS
    )
    per_term = words.withColumn(
        "term", F.explode(F.array_compact(F.array(word, *stems)))
    ).groupBy("term")
    per_term = per_term.agg(
        F.sum(n_toxic).alias("toxic"),
        F.sum(n_clean).alias("clean"),
        (F.min("first") != F.max("last")).alias("recurs"),
    )
    candidates = per_term.where(
        F.col("recurs") & _is_mostly_toxic(n_toxic, n_clean, base_rate)
    )
    candidates = candidates.where(
        _log_odds(n_toxic, n_clean, base_rate, F.log) >= _MIN_LOG_ODDS
    )
    return [row.term for row in candidates.select("term").collect()]


def _lexicon_batches(terms: Iterable[str]) -> Iterator[Lexicon]:
    """Batch terms into exact-match lexicons. Terms sharing a stem are weighted together, so they stay in one batch."""
    batch = {}
    for _, prefix_group in groupby(
        sorted(terms), key=lambda term: term[: STEM_LENGTHS[0]]
    ):
        batch |= dict.fromkeys(prefix_group, (1.0,))
        if len(batch) >= _TERMS_AT_ONCE:
            yield batch
            batch = {}
    if batch:
        yield batch


def _count_occurrences(examples: DataFrame, model: ToxicityModel) -> list:
    """Count unquoted occurrences in toxic and clean examples per matched word, term and edit distance."""
    matches_df = examples.select(
        "doc_id", "toxic", _find_terms(examples.sparkSession, model)
    )
    occurrences = matches_df.select("doc_id", "toxic", F.inline("found.matches")).where(
        ~F.col("quoted")
    )
    group_keys = ["word", "term", "edits"]
    grouped = _deduplicate_occurrences(occurrences, *group_keys).groupBy(*group_keys)
    return grouped.agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    ).collect()


def _compute_term_weights(
    candidates: Lexicon, match_counts: list, base_rate: float
) -> Lexicon:
    """Give benign words zero weight, then compute a weight per term and edit distance from the remaining matches."""
    lexicon = {}
    term_counts = defaultdict(lambda: np.zeros((3, 2)))
    forms = defaultdict(set)
    for word, term, edits, n_toxic, n_clean in match_counts:
        if n_clean > 1 and not _is_mostly_toxic(n_toxic, n_clean, base_rate):
            lexicon[word] = (0.0,)
            # Still count one clean occurrence: a benign word this close to a term suggests unseen false positives.
            n_toxic, n_clean = 0, 1
        if edits or not term.endswith("*"):
            term_counts[term][edits] += n_toxic, n_clean
        for stem in _stems(word) & candidates.keys():
            term_counts[stem][0] += n_toxic, n_clean
            forms[stem].update([word] if n_toxic else [])

    # A stem must cover several word forms. Among stems covering the same forms, keep the longest to limit overmatching.
    stems = {
        frozenset(forms[stem]): stem
        for stem in sorted(forms, key=len)
        if len(forms[stem]) >= _MIN_FORMS
    }
    words = [
        term for term in candidates if not term.endswith("*") and term not in lexicon
    ]
    for term in [*stems.values(), *words]:
        n_toxic, n_clean = term_counts[term][: len(candidates[term])].T
        log_odds = _log_odds(n_toxic[0], n_clean[0], base_rate)
        if (
            _is_mostly_toxic(n_toxic[0], n_clean[0], base_rate)
            and log_odds >= _MIN_LOG_ODDS
        ):
            # Keep a term alongside its stems, as it may allow more edits. Its exact-match weight is at least theirs.
            stem_weight = max(
                (
                    lexicon[stem][0]
                    for stem in _stems(term.removesuffix("*")) & lexicon.keys()
                ),
                default=0,
            )
            confidence = max(stem_weight, 1 / (1 + np.exp(_CHANCE_LOG_ODDS - log_odds)))
            weights = (
                confidence * (n_toxic + candidates[term]) / (n_toxic + 2 * n_clean + 1)
            )
            weights[0] = max(stem_weight, weights[0])
            lexicon[term] = tuple(np.minimum.accumulate(weights).round(4).tolist())
    return lexicon


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with a unit normal prior centered on ``PRIOR_COEFFICIENTS``."""
    coefficients = np.array(PRIOR_COEFFICIENTS)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum() + (
            (weights - PRIOR_COEFFICIENTS) ** 2
        ).sum() / 2

    while True:
        probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian,
            features.T @ (probabilities - targets) + coefficients - PRIOR_COEFFICIENTS,
        )
        next_coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(next_coefficients) > loss(coefficients) - 1e-9:
            return tuple(next_coefficients.round(4).tolist())
        coefficients = next_coefficients
