"""Dense features for classifying abusive text."""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from queixario.llm.batches.arrays import count_per_row
from queixario.llm.batches.texts import Kind, Texts

# Seed vocabularies of English insults, profanity and threats. Other languages are learned from the labels.
SEED_WORDS = (
    """asshole bastard bitch clown coward cretin degenerate disgusting dumb dumbass filth fool freak idiot idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash ugly vermin worthless""",
    "bullshit crap damn fuck fucked fucker fucking goddamn piss shit shitty stfu wtf",
    "choke die exterminate hate kill lynch murder punch rot slaughter stab strangle",
)
# Second-person words in English, German, French, Spanish and Portuguese.
SECOND_PERSON = """you your yours yourself yourselves ur dich dir dein deine euch tu toi vous votre
    tú usted ustedes eres você vocês teu tua"""
# Digits and symbols substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "*": "u",
    "@": "a",
}

# Byte prefixes of each word serve as stems, so that unseen inflections still match.
_STEM_BYTES = range(4, 9)
_PROXIMITY_WORDS = 5
_PREFILTER_BITS = 18


@dataclass(frozen=True)
class Lexicon:
    """Word and stem hashes in ascending order, each with a positive strength."""

    terms: np.ndarray
    strengths: np.ndarray

    def strength_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the strength of each term, or 0 if it is not in the lexicon."""
        strengths = np.zeros(len(terms))
        candidates = np.flatnonzero(
            self._sieve[(terms >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        positions = np.searchsorted(self.terms[:-1], terms[candidates])
        strengths[candidates] = self.strengths[positions] * (
            self.terms[positions] == terms[candidates]
        )
        return strengths

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.terms >> (64 - _PREFILTER_BITS)] = True
        return prefilter


class Wording:
    """Texts tokenised into runs of letters, after lowercasing and leetspeak normalisation."""

    def __init__(self, column: pa.Array):
        texts = Texts.of(pc.utf8_lower(column))
        kinds = texts.kinds()
        is_letter = kinds <= Kind.UPPER
        after_letter = np.roll(is_letter, 1)
        before_letter = np.roll(is_letter, -1)
        candidates = np.flatnonzero(
            ((kinds > Kind.SPACE) & after_letter & before_letter)
            | ((kinds == Kind.DIGIT) & (after_letter | before_letter))
        )
        replacements = _build_leetspeak_table()[texts.data[candidates]]
        leet_positions = candidates[replacements > 0]
        data = texts.data.copy()
        data[leet_positions], is_letter[leet_positions] = (
            replacements[replacements > 0],
            True,
        )

        self.words = Texts(data, texts.bounds).runs(is_letter)
        self.hashes = self.words.hashes()
        self.stand_ins = np.diff(np.searchsorted(leet_positions, texts.bounds))
        is_triple_letter = (
            is_letter & (data == np.roll(data, 1)) & (data == np.roll(data, 2))
        )
        self.stretches = count_per_row(is_triple_letter, texts.bounds)

    @cached_property
    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words and their stems, and the word index for each hash."""
        hashes, word_indices = zip(
            (self.hashes, np.arange(len(self.words))),
            *map(self.words.stems, _STEM_BYTES)
        )
        return np.concatenate(hashes), np.concatenate(word_indices)


def extract_abuse_features(column: pa.Array, learned_lexicon: Lexicon) -> np.ndarray:
    """Return per-text features: lexicon densities, second-person proximity, casing, punctuation and obfuscation."""
    tokenised = Wording(column)
    words = tokenised.words

    def count_words(mask: np.ndarray) -> np.ndarray:
        return count_per_row(mask, words.bounds)

    def to_density(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(words.counts, 1)

    def scatter_max(size: int, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(size)
        positive = np.flatnonzero(values > 0)
        np.maximum.at(result, indices[positive], values[positive])
        return result

    terms, word_indices = tokenised.terms
    strength = scatter_max(len(words), word_indices, learned_lexicon.strength_of(terms))
    seed_masks = [
        _build_lexicon(vocabulary).strength_of(tokenised.hashes) > 0
        for vocabulary in SEED_WORDS
    ]
    is_second_person = _build_lexicon(SECOND_PERSON).strength_of(tokenised.hashes) > 0
    abusive_indices = np.flatnonzero(np.logical_or.reduce([strength > 0, *seed_masks]))
    distance = _distance_to_nearest(
        abusive_indices, np.flatnonzero(is_second_person), words.owners
    )
    total_strength = np.bincount(
        words.owners[abusive_indices], strength[abusive_indices], len(column)
    )

    features = [
        total_strength,
        to_density(total_strength),
        scatter_max(
            len(column), words.owners[abusive_indices], strength[abusive_indices]
        ),
        *(
            feature
            for mask in (strength > 0, *seed_masks)
            for feature in (count_words(mask), to_density(count_words(mask)))
        ),
        to_density(count_words(is_second_person)),
        np.bincount(
            words.owners[abusive_indices], distance <= _PROXIMITY_WORDS, len(column)
        ),
        scatter_max(len(column), words.owners[abusive_indices], 1 / (1 + distance)),
        *_extract_typography_features(Texts.of(column)),
        to_density(tokenised.stand_ins),
        to_density(tokenised.stretches),
        to_density(
            count_words(
                (words.lengths == 1)
                & np.roll(words.lengths == 1, 1)
                & (words.places > 0)
            )
        ),
        np.log1p(words.counts),
    ]
    return np.column_stack(features).astype(np.float32)


def _extract_typography_features(texts: Texts) -> list[np.ndarray]:
    """Return per-text ratios of uppercase, uppercase runs, `!`, `?`, repeated terminators, punctuation and symbols."""
    kinds = texts.kinds()
    is_upper = kinds == Kind.UPPER
    is_terminator = kinds == Kind.STOP
    masks = (
        is_upper,
        is_upper & np.roll(is_upper, 1) & np.roll(is_upper, 2),
        texts.data == ord("!"),
        texts.data == ord("?"),
        is_terminator & np.roll(is_terminator, 1),
        kinds == Kind.PUNCTUATION,
        kinds == Kind.SYMBOL,
    )
    return [count_per_row(mask, texts.bounds) / np.diff(texts.bounds) for mask in masks]


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return each position's distance in words to the nearest target in the same text, or infinity if none."""
    if len(targets) == 0:
        return np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    neighbours = targets[np.clip([next_indices - 1, next_indices], 0, len(targets) - 1)]
    return np.where(
        row_ids[neighbours] == row_ids[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(axis=0)


@cache
def _build_lexicon(vocabulary: str) -> Lexicon:
    terms = np.unique(Wording(pa.array([vocabulary])).hashes)
    return Lexicon(terms, np.ones(len(terms)))


@cache
def _build_leetspeak_table() -> np.ndarray:
    return np.array(
        [ord(LEETSPEAK_MAP.get(chr(byte), "\0")) for byte in range(256)], np.uint8
    )
