"""Dense text features for toxicity classification. Each distinct word in a batch is processed once."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bankmart.llm.batches import Words, get_value_sizes, split_words

# Common English insults and profanity. Terms from other languages and communities are learned from the labels.
LISTED_TERMS = """
    arsehole asshole assholes bastard bastards bitch bitches bullshit cretin cunt dickhead disgusting dumb dumbass
    fuck fucker fucking idiot idiotic idiots imbecile jackass jerk loser losers moron moronic morons motherfucker
    pathetic prick scum scumbag shit shitty slut stupid twat wanker whore worthless
""".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're youre u ur
    du dich dir dein deine euch
    tu toi te ton ta tes vous votre vos
    tú tus usted ustedes vosotros
""".split()
# Map leetspeak characters to letters and remove separators inserted between letters.
DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»„“”‘’…"
STEM_LENGTHS = (4, 5, 6)
PROXIMITY_WINDOW_WORDS = 5
# Minimum log-likelihood ratios for a learned term to count as weak, moderate and strong evidence.
EVIDENCE_THRESHOLDS = (5.0, 9.0, 16.0)

_OBFUSCATED = "|".join(
    [
        r"\pL[013457@$!*]+\pL",
        r"^[013457@$]\pL\pL",
        r"\pL\pL[013457@$]$",
        r"^(\pL[-._*]){2}",
    ]
    + [letter * 3 for letter in ascii_lowercase]
)
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")


class Lexicon(NamedTuple):
    """Predefined ``listed`` words, and learned ``terms`` with their ``evidence[view, term]``.

    Each view holds out one fold's labels, except the last, which uses all folds.
    """

    listed: list[str]
    terms: pa.Array
    evidence: np.ndarray


class NormalizedWords(NamedTuple):
    """Lowercased words stripped of surrounding punctuation (``trimmed``) and their deobfuscated forms (``plain``)."""

    trimmed: pa.Array
    plain: pa.Array
    obfuscated: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> NormalizedWords:
        trimmed = pc.utf8_trim(pc.utf8_lower(words), EDGE_PUNCTUATION)
        is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATED)
        deobfuscated = [
            _REPEATED_CHARS.sub(r"\1", word.translate(DEOBFUSCATION_TABLE))
            for word in trimmed.filter(is_obfuscated).to_pylist()
        ]
        return cls(
            trimmed,
            pc.replace_with_mask(
                trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
            ),
            _to_numpy_mask(is_obfuscated),
        )

    def among(self, terms: Sequence[str]) -> np.ndarray:
        return _to_numpy_mask(pc.is_in(self.plain, pa.array(terms, pa.string())))


def extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their prefix stems of each length. Stems end in a space and are null if the word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, length), length + 1)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def extract_features(
    texts: pa.Array, lexicon: Lexicon, views: np.ndarray
) -> np.ndarray:
    """Return a feature matrix with one row per text. ``views`` selects the lexicon view used for each text."""
    words = split_words(texts)
    normalized = NormalizedWords.of(words.distinct)
    num_texts = len(texts)
    word_counts = np.bincount(words.rows, minlength=num_texts)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows[positions], minlength=num_texts)

    def mean_per_text(distinct_word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            words.rows, distinct_word_values[words.codes], num_texts
        ) / np.maximum(word_counts, 1)

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(num_texts)
        np.maximum.at(result, words.rows[positions], values)
        return result

    is_listed = normalized.among(lexicon.listed)
    is_second_person = normalized.among(SECOND_PERSON_PRONOUNS)
    matches, evidence = _find_lexicon_matches(
        words, normalized, lexicon, views, is_listed
    )
    is_listed_match = is_listed[words.codes[matches]]
    strong_matches = matches[is_listed_match | (evidence >= EVIDENCE_THRESHOLDS[-1])]
    distances = _compute_nearest_distances(
        words.rows, strong_matches, np.flatnonzero(is_second_person[words.codes])
    )
    counts = [
        count_per_text(matches[is_listed_match | (evidence >= threshold)])
        for threshold in reversed(EVIDENCE_THRESHOLDS)
    ]
    counts += [
        count_per_text(matches[is_listed_match]),
        count_per_text(matches[evidence >= EVIDENCE_THRESHOLDS[-1]]),
    ]
    columns = [
        *counts,
        *(count / np.maximum(word_counts, 1) for count in counts),
        max_per_text(matches, evidence),
        mean_per_text(is_second_person),
        count_per_text(strong_matches[distances <= PROXIMITY_WINDOW_WORDS]),
        max_per_text(strong_matches, 1 / (1 + distances)),
        mean_per_text(
            _to_numpy_mask(pc.utf8_is_upper(words.distinct))
            & (get_value_sizes(normalized.trimmed) > 2)
        ),
        mean_per_text(_to_numpy_mask(pc.utf8_is_title(words.distinct))),
        mean_per_text(
            get_value_sizes(words.distinct) - get_value_sizes(normalized.trimmed)
        ),
        mean_per_text(
            sum(pc.count_substring(words.distinct, mark).to_numpy() for mark in "!?")
        ),
        mean_per_text(normalized.obfuscated),
        count_per_text(
            strong_matches[normalized.obfuscated[words.codes[strong_matches]]]
        ),
        np.log1p(word_counts),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _find_lexicon_matches(
    words: Words,
    normalized: NormalizedWords,
    lexicon: Lexicon,
    views: np.ndarray,
    is_listed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of listed and learned words, and the maximum evidence over each word and its stems."""
    max_evidence = np.zeros((len(lexicon.evidence), len(words.distinct)), np.float32)
    for terms in extract_terms(normalized.plain):
        term_indices = pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()
        matched_codes = np.flatnonzero(term_indices >= 0)
        max_evidence[:, matched_codes] = np.maximum(
            max_evidence[:, matched_codes],
            lexicon.evidence[:, term_indices[matched_codes]],
        )
    matches = np.flatnonzero((is_listed | max_evidence.any(axis=0))[words.codes])
    return matches, max_evidence[views[words.rows[matches]], words.codes[matches]]


def _compute_nearest_distances(
    row_indices: np.ndarray, positions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the distance from each position to the nearest target in the same text, or infinity if there is none."""
    if not targets.size:
        return np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    neighbours = targets[np.clip([next_indices - 1, next_indices], 0, len(targets) - 1)]
    return np.where(
        row_indices[neighbours] == row_indices[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(axis=0)
