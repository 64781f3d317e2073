"""Tests for toxicity scoring. All insults and example sentences are synthetic test data."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.llm import toxicity
from sensorgrid.llm.fuzzy_lexicon import LexiconAutomaton
from sensorgrid.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    build_lexicon,
    score_toxicity,
)
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

INSULTS = ("nitwit", "blockhead", "oaf", "dolt")
WORDS = st.text("abé", min_size=1, max_size=6)


def compute_prefix_edit_distances(term, word):
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(WORDS | WORDS.map("{}*".format), st.integers(0, 2), max_size=5),
    st.lists(st.text("abéx", min_size=1, max_size=8), min_size=1, max_size=12),
)
def test_automaton_finds_minimum_edit_distance(max_edits_by_term, words):
    automaton = LexiconAutomaton(
        {
            term: (3.0, 2.0, 1.0)[: max_edits + 1]
            for term, max_edits in max_edits_by_term.items()
        }
    )
    ends = np.cumsum([len(word) for word in words])
    matches = automaton.match(
        np.array([*map(ord, "".join(words))]),
        ends - [len(word) for word in words],
        ends,
    )
    expected = {}
    for word_index, word in enumerate(words):
        for term, max_edits in max_edits_by_term.items():
            distances = compute_prefix_edit_distances(term.rstrip("*"), word)
            edits = min(distances) if term.endswith("*") else distances[-1]
            if edits <= max_edits:
                expected[word_index] = min(edits, expected.get(word_index, edits))
    assert dict(zip(matches.words.tolist(), matches.edits.tolist())) == expected


def text_of(doc_id):
    """Generate text that is toxic for every eighth ID. Some clean texts contain "doll", one edit from an insult."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 30 + doc_id % 150).split()
    for word in (
        rng.choices(INSULTS, k=3) if doc_id % 8 == 0 else ["doll"] * (doc_id % 5 == 0)
    ):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where a third of the training examples are near-duplicates of one toxic text containing "zebra"."""
    duplicate_rows = [
        (i, f"{generate_text(i, 2)} {text_of(8)} my zebra ate {generate_text(7, 9)}")
        for i in range(1000, 1300)
    ]
    docs_df = documents(
        spark,
        [(i, text_of(i)) for i in range(10, 4000, 7)]
        + duplicate_rows
        + make_edge_case_rows(),
    )
    label_rows = [(i, int(i % 8 == 0 or 1000 <= i < 1300)) for i in range(10, 4000)] + [
        (None, 1),
        (3, None),
        (4, 0),
        (1, 0),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(docs_df), labels(spark, label_rows)
    )


def scores(spark, model, *texts):
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [row.score for row in scored_df.sort("doc_id").collect()]


def test_classifies_unseen_texts(spark, model):
    actual = scores(spark, model, *map(text_of, range(8000, 8200)))
    assert [score >= 0.3 for score in actual] == [i % 8 == 0 for i in range(8000, 8200)]


def test_flags_misspelled_insults_but_not_similar_or_cooccurring_words(spark, model):
    misspelled_score, masked_score, similar_score, cooccurring_score = scores(
        spark,
        model,
        "n1twit, such a blokhed and NITWITT",
        "bl*ckhead! nitw*t!",
        "doll, doll, doll",
        "zebra " * 5,
    )
    assert (
        min(misspelled_score, masked_score)
        >= 0.3
        > max(similar_score, cooccurring_score)
    )


def fit_model_on_examples(spark, examples):
    """Fit a toxicity model on (text, label) pairs."""
    texts, label_values = zip(*examples)
    return fit_toxicity_model(
        documents(spark, list(enumerate(texts))),
        labels(spark, list(enumerate(label_values))),
    )


@pytest.mark.parametrize("changed_words", [0, 5])
def test_learns_all_insults_despite_duplicates_of_long_toxic_text(spark, changed_words):
    def make_near_duplicate(seed):
        words = generate_text(
            0, 1500, [first + second for first in "cfgjqwxz" for second in "aeiouy"]
        ).split()
        for position in random.Random(seed).sample(range(1500), changed_words):
            words[position] = generate_text(seed + position, 1)
        return " ".join([*words, "nitwit"])

    model = fit_model_on_examples(
        spark,
        [(text_of(i), int(i % 8 == 0)) for i in range(400)]
        + [(make_near_duplicate(i), 1) for i in range(200)],
    )
    assert all(model.lexicon.get(insult, [0])[0] > 0.9 for insult in INSULTS)
    actual = scores(spark, model, *map(text_of, range(8000, 8200)))
    assert [score >= 0.3 for score in actual] == [i % 8 == 0 for i in range(8000, 8200)]


def test_learns_large_lexicon_regardless_of_batch_size(spark, monkeypatch):
    terms = [f"{number:03x}" for number in range(2100)]
    toxic_examples = [
        (" ".join(random.Random(i).sample(terms, len(terms))), 1) for i in range(8)
    ]
    examples = toxic_examples + [(generate_text(i, 500), 0) for i in range(300)]
    model = fit_model_on_examples(spark, examples)
    assert all(model.lexicon.get(term, [0])[0] > 0 for term in terms)
    monkeypatch.setattr(toxicity, "_TERMS_AT_ONCE", 1500)
    assert fit_model_on_examples(spark, examples).lexicon == model.lexicon


def test_flags_misspellings_within_learned_stems(spark):
    """Each form of the long stem is too rare to be learned on its own. The short stem itself allows no edits."""
    rare_forms = [
        f"dummkopf{first}{second}" for first in "aeiou" for second in "bcdfghjklm"
    ]
    common_forms = ("depp", "deppen", "deppin")
    toxic_examples = [
        (
            f"{generate_text(i, 9)} {form} {generate_text(i + 50, 9)} {common_forms[i % 3]} {i}",
            1,
        )
        for i, form in enumerate(rare_forms)
    ]
    model = fit_model_on_examples(
        spark, toxic_examples + [(generate_text(i, 40), 0) for i in range(400)]
    )
    assert {"dummkopf*", "depp*"} <= model.lexicon.keys()
    long_stem_score, short_stem_score, clean_score = scores(
        spark, model, "dunmkopfes dummk0pfin", "d3ppen dep*in", "depth deputy"
    )
    assert min(long_stem_score, short_stem_score) >= 0.3 > clean_score


def test_distinguishes_quoted_insults_from_direct_abuse(spark):
    model = ToxicityModel(build_lexicon(INSULTS))
    toxic_texts = [
        "You nitwit!",
        'He said "fine". And I think that you\'re a nitwit, a "blockhead".',
    ]
    quoted_texts = [
        'She wrote "you nitwit, you blockhead" on the wall.',
        "Le mot « nitwit » blesse.",
        "The word 'oaf'.",
    ]
    actual = scores(spark, model, *toxic_texts, *quoted_texts)
    assert [score >= 0.3 for score in actual] == [True, True, False, False, False]


def test_matches_include_offset_term_edits_and_quoted_flag(spark):
    docs_df = documents(
        spark, [(1, 'É "Nitwat" x'), (2, 'a "'), (3, 'oaf" b')], 1
    ).sortWithinPartitions("doc_id")
    matches_df = score_toxicity(
        docs_df, ToxicityModel(build_lexicon(INSULTS))
    ).selectExpr("doc_id", "inline(matches)")
    assert collect_sorted_tuples(
        matches_df, "doc_id", "start", "word", "term", "edits", "quoted"
    ) == [
        (1, 3, "nitwat", "nitwit", 1, True),
        (3, 0, "oaf", "oaf", 0, False),
    ]


def test_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                (30, generate_text(0, 40_000) + " nitwit oaf" * 400),
            ],
        )
    )
    clean_df = score_toxicity(docs_df, model).where("score > 0 AND score < 0.3")
    assert collect_sorted_tuples(clean_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _ in make_edge_case_rows()
    )
    assert collect_sorted_tuples(
        drop_toxic(docs_df, model), "*"
    ) == collect_sorted_tuples(docs_df.where("NOT doc_id <=> 30"), "*")


def test_empty_tables(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
    empty_model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert (
        empty_model == ToxicityModel({})
        and scores(spark, empty_model, "nitwit")[0] < 0.3
    )


def test_lexicon_is_empty_when_no_term_predicts_labels(spark):
    docs_df = documents(spark, [(1, "ka"), (2, "ka")])
    assert fit_toxicity_model(docs_df, labels(spark, [(1, 0), (2, 1)])).lexicon == {}
