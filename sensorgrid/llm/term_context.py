"""Match lexicon terms in a batch of texts and use the surrounding words to distinguish direct use from mention."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sensorgrid.llm.arrays import RaggedArray, to_list_array, to_struct_array
from sensorgrid.llm.fuzzy_lexicon import Lexicon, LexiconAutomaton
from sensorgrid.llm.words import Words, find_words, lower_code_points

# Words that report or discuss speech, in English, German, French and Spanish.
REPORTING_WORDS = (
    *(
        "said",
        "says",
        "wrote",
        "called",
        "calling",
        "quote",
        "quoted",
        "word",
        "term",
        "slur",
        "insult",
    ),
    *("sagte", "schrieb", "nannte", "zitat", "wort", "begriff"),
    *("écrit", "traité", "citation", "mot", "terme"),
    *("dijo", "escribió", "llamó", "palabra", "término"),
)
# Words that address the reader, in the same languages.
ADDRESSING_WORDS = (
    *("you", "your", "yourself"),
    *("bist", "dich", "dein", "seid"),
    *("toi", "vous", "espèce"),
    *("tú", "usted", "pedazo"),
)
QUOTATION_MARKS = "\"'“”„‘’«»"
# Characters that replace letters in obfuscated words.
MASK_CHARACTERS = "*@$"

TERM_MATCHES_SCHEMA = (
    "n_words long, matches array<struct<start: long, word: string, term: string, edits: int, quoted: boolean, "
    "score: double, before: string, after: string>>"
)


@dataclass(frozen=True)
class ContextWeights:
    """Context-dependent multipliers for a match's weight.

    ``quoted`` applies if quotation marks open and close within ``quote_window`` words of the match. ``reported`` and
    ``addressed`` apply if a corresponding cue word is within ``cue_window`` words, the latter only outside quotes.
    """

    quoted: float = 0.2
    reported: float = 0.5
    addressed: float = 2.0
    quote_window: int = 12
    cue_window: int = 4
    reporting_words: tuple[str, ...] = REPORTING_WORDS
    addressing_words: tuple[str, ...] = ADDRESSING_WORDS


def _is_any_of(code_points: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce(
        [code_points == ord(character) for character in characters]
    )


class TermFinder:
    def __init__(self, lexicon: Lexicon, context: ContextWeights):
        self._context = context
        self._lexicon = LexiconAutomaton(lexicon)
        self._terms = pa.array(self._lexicon.terms, pa.string())
        self._reporting = LexiconAutomaton(
            dict.fromkeys(context.reporting_words, (1.0,))
        )
        self._addressing = LexiconAutomaton(
            dict.fromkeys(context.addressing_words, (1.0,))
        )
        self._in_word = np.char.isalnum(np.arange(0x110000, dtype="<u4").view("<U1"))

    def _split(self, texts: RaggedArray) -> Words:
        """Split texts into alphanumeric words. A mask character between two alphanumerics is part of the word."""
        is_word_char = self._in_word.take(texts.values)
        is_word_char[1:-1] |= (
            _is_any_of(texts.values[1:-1], MASK_CHARACTERS)
            & is_word_char[:-2]
            & is_word_char[2:]
        )
        boundary_idx = np.concatenate([texts.offsets[:-1], texts.offsets[1:] - 1])[
            np.tile(texts.lengths > 0, 2)
        ]
        is_word_char[boundary_idx] = self._in_word[texts.values[boundary_idx]]
        return find_words(texts, is_word_char)

    def _near(
        self,
        cues: LexiconAutomaton,
        words: Words,
        match_idx: np.ndarray,
        text_idx: np.ndarray,
    ) -> np.ndarray:
        window_idx = match_idx[:, None] + np.arange(
            -self._context.cue_window, self._context.cue_window + 1
        )
        window_idx = np.clip(
            window_idx,
            words.offsets[text_idx, None],
            words.offsets[text_idx + 1, None] - 1,
        )
        cue_idx = cues.match(
            words.characters,
            words.starts[window_idx.ravel()],
            words.ends[window_idx.ravel()],
        ).words
        return np.bincount(cue_idx // window_idx.shape[1], minlength=len(match_idx)) > 0

    def _in_quotes(
        self,
        texts: RaggedArray,
        words: Words,
        match_idx: np.ndarray,
        text_idx: np.ndarray,
    ) -> np.ndarray:
        """Check whether the nearest quotation marks before and after each match are an opening and a closing quote."""
        code_points = texts.values
        quote_positions = np.flatnonzero(_is_any_of(code_points, QUOTATION_MARKS))
        prev_chars = np.where(
            np.isin(quote_positions, texts.offsets),
            ord(" "),
            code_points[quote_positions - 1],
        )
        next_chars = np.where(
            np.isin(quote_positions + 1, texts.offsets),
            ord(" "),
            code_points.take(quote_positions + 1, mode="clip"),
        )
        is_opening = _is_any_of(prev_chars, " \t\n([:") & (
            ~_is_any_of(next_chars, " \t\n.,;)")
            | (code_points[quote_positions] == ord("«"))
        )
        is_apostrophe = self._in_word[prev_chars] & self._in_word[next_chars]
        quote_positions = np.concatenate(
            [[-1], quote_positions[~is_apostrophe], [len(code_points)]]
        )
        is_opening = np.concatenate([[False], is_opening[~is_apostrophe], [True]])
        next_quote_idx = np.searchsorted(quote_positions, words.starts[match_idx])
        quote_starts = quote_positions[next_quote_idx - 1]
        quote_ends = quote_positions[next_quote_idx]
        words_before = match_idx - np.searchsorted(words.starts, quote_starts)
        words_after = np.searchsorted(words.starts, quote_ends) - match_idx - 1
        in_same_text = (quote_starts >= texts.offsets[text_idx]) & (
            quote_ends < texts.offsets[text_idx + 1]
        )
        in_window = np.maximum(words_before, words_after) <= self._context.quote_window
        return (
            is_opening[next_quote_idx - 1]
            & ~is_opening[next_quote_idx]
            & in_same_text
            & in_window
        )

    def find(self, batch: pa.Array) -> pa.Array:
        """Return a ``TERM_MATCHES_SCHEMA`` struct with the word count and scored matches for each text."""
        texts = lower_code_points(batch)
        context = self._context
        words = self._split(texts)
        match_idx, term_idx, edits, weights = self._lexicon.match(
            texts.values, words.starts, words.ends
        )
        text_idx = words.text_of(match_idx)
        is_quoted = self._in_quotes(texts, words, match_idx, text_idx)
        addressed_factor = np.where(
            self._near(self._addressing, words, match_idx, text_idx),
            context.addressed,
            1.0,
        )
        reported_factor = np.where(
            self._near(self._reporting, words, match_idx, text_idx),
            context.reported,
            1.0,
        )

        def extract_spans(
            first_word_idx: np.ndarray, last_word_idx: np.ndarray
        ) -> pa.Array:
            bounds = zip(
                words.starts[first_word_idx].tolist(),
                words.ends[last_word_idx].tolist(),
            )
            return pa.array(
                [
                    texts.values[start:end].tobytes().decode("utf-32-le")
                    for start, end in bounds
                ],
                pa.string(),
            )

        matches = to_struct_array(
            start=words.starts[match_idx] - texts.offsets[text_idx],
            word=extract_spans(match_idx, match_idx),
            term=self._terms.take(term_idx),
            edits=edits,
            quoted=is_quoted,
            score=weights
            * reported_factor
            * np.where(is_quoted, context.quoted, addressed_factor),
            before=extract_spans(
                np.maximum(match_idx - 2, words.offsets[text_idx]), match_idx
            ),
            after=extract_spans(
                match_idx, np.minimum(match_idx + 2, words.offsets[text_idx + 1] - 1)
            ),
        )
        return to_struct_array(
            n_words=words.counts,
            matches=to_list_array(matches, np.searchsorted(match_idx, words.offsets)),
        )
