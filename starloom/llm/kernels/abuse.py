"""Dense features for toxicity classification. For every feature, higher values suggest more toxic text."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.kernels.arrays import concat_ranges
from starloom.llm.kernels.text import (
    Characters,
    hash_spans,
    to_list_array,
    spans,
    to_struct_array,
)

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves u ur
    du dich dir dein deine deinem deinen deiner euch euer eure
    tu te toi ton ta tes vous votre vos
    tú ti tus tuyo tuya usted ustedes vosotros contigo
"""

# Leetspeak characters that replace letters in obfuscated words.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
    "*": "*",
}

# A lexicon term is either a whole word or a stem (word prefix). The lowest bit of its hash encodes the type.
WORD, STEM = 0, 1
STEM_LENGTH = 5
PROXIMITY_WINDOW_WORDS = 5

_LEXICON_FEATURES = (
    "hits",
    "density",
    "share_near_second_person",
    "closeness_to_second_person",
)
FEATURES = (
    *(
        f"{lexicon}_{name}"
        for lexicon in ("word", "stem")
        for name in _LEXICON_FEATURES
    ),
    "second_person_rate",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguise_rate",
    "stretch_rate",
)

_LETTER, _CAPITAL, _PUNCTUATION, _EXCLAMATION, _STAND_IN = (
    1 << bit for bit in range(21, 26)
)
_CODE_POINT_MASK = _LETTER - 1


@dataclass(frozen=True)
class Words:
    """The lowercased words of a batch of texts, with leetspeak ("id1ot") and elongation ("idiooot") normalized."""

    terms: tuple[np.ndarray, np.ndarray]
    bounds: np.ndarray
    style: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenize the texts and compute the style features, which need no lexicon."""
        raw_chars = Characters.of(texts)
        encoded = raw_chars.translate(_encode_character)
        in_word = encoded & _LETTER != 0
        starts, ends = spans(encoded & _STAND_IN != 0)
        is_leet = in_word[starts - 1] & in_word[ends]
        in_word[concat_ranges(starts[is_leet], (ends - starts)[is_leet])] = True
        leet_counts = raw_chars.count(starts[is_leet])

        letters = (encoded & _CODE_POINT_MASK) * in_word
        starts, ends = spans(in_word & (letters == np.roll(letters, 1)))
        is_elongated = ends - starts > 1
        normalized = Characters(letters, raw_chars.offsets).without(
            concat_ranges(starts[is_elongated], (ends - starts)[is_elongated])
        )
        elongation_counts = raw_chars.count(starts[is_elongated])

        starts, ends = spans(normalized.values != 0)
        word_hashes = hash_spans(normalized.values, starts, ends) << 1 | WORD
        stem_hashes = (
            hash_spans(
                normalized.values, starts, np.minimum(ends, starts + STEM_LENGTH)
            )
            << 1
            | STEM
        )
        flag_counts = [
            raw_chars.count(np.flatnonzero(encoded & flag != 0))
            for flag in (_CAPITAL, _PUNCTUATION, _EXCLAMATION)
        ]
        style = [
            *(flag_counts / np.diff(raw_chars.offsets)),
            *(
                [leet_counts, elongation_counts]
                / np.maximum(normalized.count(starts), 1)
            ),
        ]
        return cls(
            (word_hashes.view(np.int64), stem_hashes.view(np.int64)),
            starts.searchsorted(normalized.offsets),
            np.array(style),
        )

    def find(
        self, term_type: int, lexicon: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions and text indices of all lexicon matches for the given term type."""
        terms = self.terms[term_type]
        might_match = np.zeros(1 << 16, bool)
        might_match[lexicon >> 48] = True
        positions = np.flatnonzero(might_match[terms >> 48])
        positions = positions[np.isin(terms[positions], lexicon)]
        return positions, self.bounds.searchsorted(positions, "right") - 1


def build_lexicon(words: Sequence[str]) -> np.ndarray:
    """Build a lexicon of whole-word hashes from the given words."""
    return Words.of([" ".join(words)]).terms[WORD]


def counted_terms(texts: Sequence[str]) -> pa.Array:
    """Return each text's distinct words and stems as ``terms``, with their ``counts`` and the text's ``n_words``."""
    words = Words.of(texts)
    term_counts = [
        np.unique(
            np.concatenate([terms[start:stop] for terms in words.terms]),
            return_counts=True,
        )
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    terms, counts = (to_list_array([pair[i] for pair in term_counts]) for i in range(2))
    return to_struct_array(terms=terms, counts=counts, n_words=np.diff(words.bounds))


def features(lexicon: np.ndarray, texts: Sequence[str]) -> np.ndarray:
    """Compute the feature matrix, with one row per text and columns in ``FEATURES`` order."""
    words = Words.of(texts)
    n_words = np.maximum(np.diff(words.bounds), 1)
    pronoun_positions, pronoun_text_ids = words.find(
        WORD, build_lexicon(SECOND_PERSON_PRONOUNS.split())
    )
    padded_positions, padded_text_ids = (
        np.concatenate([[-1], values, [-1]])
        for values in (pronoun_positions, pronoun_text_ids)
    )
    columns = []
    for term_type in (WORD, STEM):
        hit_positions, hit_text_ids = words.find(term_type, lexicon)
        neighbors = pronoun_positions.searchsorted(hit_positions) + np.array([[0], [1]])
        distances = np.where(
            padded_text_ids[neighbors] == hit_text_ids,
            np.abs(padded_positions[neighbors] - hit_positions),
            np.inf,
        ).min(axis=0)
        n_hits = np.bincount(hit_text_ids, minlength=len(texts))
        n_near_pronoun = np.bincount(
            hit_text_ids, distances <= PROXIMITY_WINDOW_WORDS, len(texts)
        )
        proximity = np.zeros(len(texts))
        np.maximum.at(proximity, hit_text_ids, 1 / (1 + distances))
        columns += [
            n_hits,
            n_hits / n_words,
            n_near_pronoun / np.maximum(n_hits, 1),
            proximity,
        ]
    second_person_rate = np.bincount(pronoun_text_ids, minlength=len(texts)) / n_words
    return np.column_stack([*columns, second_person_rate, *words.style])


def feature_lists(lexicon: np.ndarray, texts: Sequence[str]) -> pa.Array:
    """Return :func:`features` as an Arrow list array."""
    return to_list_array(features(lexicon, texts))


def _encode_character(character: str) -> int:
    """Encode a character as its normalized code point, with character-class flags in the higher bits."""
    return (
        ord(LEET_SUBSTITUTIONS.get(character) or character.lower()[0])
        | _LETTER * (unicodedata.category(character)[0] in "LM")
        | _CAPITAL * character.isupper()
        | _PUNCTUATION * (unicodedata.category(character)[0] in "PS")
        | _EXCLAMATION * (character in "!?")
        | _STAND_IN * (character in LEET_SUBSTITUTIONS)
    )
