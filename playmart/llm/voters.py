"""Lexicon and regex labeling functions for toxicity. Each is a weak signal, never used alone."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    WordBatch,
    lowercase_texts,
    sanitize_texts,
)

# Common abusive English words by category, plus polite words that count against toxicity.
LEXICONS = {
    "insults": "buffoon clown cretin dumb fool idiot idiots imbecile jerk loser moron stupid",
    "degrading": "filth garbage parasite scum scumbag subhuman trash vermin worthless",
    "contempt": "despicable disgusting loathsome pathetic repulsive revolting ugly vile",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit",
    "courtesy": "appreciate grateful kindly please thank thanks welcome",
}

# Patterns associated with abusive text, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|just an?|a complete) ",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|destroy|hate) you|kill yourself|hope you die)\b",
    "masked_word": r"(?i)\b[abcdfs][a-z]?\*{1,3}[a-z]{1,4}\b",
    "shouting": r"(?:[A-Z]{3,}[ !,.]+){4}",
    "exclamations": r"[!?]!",
}

# Initial model parameters, in log-odds of toxicity: the prior and the weight of each vote.
PRIOR_LOG_ODDS = -3.0
STRONG_VOTE_WEIGHT = 5.0
OTHER_VOTE_WEIGHTS = {
    "courtesy": -1.0,
    "shouting": 0.5,
    "exclamations": 0.5,
    "masked_word": 1.0,
}

DENSITY_THRESHOLD = 0.005
NUM_MINED_LEXICONS = 3


def extract_normalized_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts into lowercase words, dropping punctuation and symbols."""
    normalized = pc.replace_substring_regex(
        lowercase_texts(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return WordBatch.of(normalized, WHITESPACE_AND_PUNCTUATION)


def hash_lexicon(words: str) -> np.ndarray:
    return extract_normalized_words(pa.array([words])).hashes


class Vocabulary:
    """A set of word hashes, indexed in ascending order."""

    def __init__(self, hash_arrays: Iterable[np.ndarray]):
        self.hashes = np.unique(np.concatenate([np.empty(0, np.uint64), *hash_arrays]))

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and vocabulary index of each match, using a bitmap prefilter."""
        bitmap = np.zeros(1 << 18, bool)
        bitmap[self.hashes >> 46] = True
        candidates = np.flatnonzero(bitmap[words.hashes >> 46])
        vocab_indices = np.searchsorted(self.hashes, words.hashes[candidates]) % max(
            len(self), 1
        )
        is_match = self.hashes[vocab_indices] == words.hashes[candidates]
        return words.owners[candidates[is_match]], vocab_indices[is_match]


@dataclass(frozen=True)
class Voters:
    """Labeling functions: one per lexicon and pattern, plus two for abusive word count and density.

    The ``mined`` words are split round-robin into several lexicons that can corroborate each other.
    """

    given: Mapping[str, np.ndarray]
    mined: np.ndarray
    patterns: Mapping[str, str]

    @cached_property
    def lexicons(self) -> dict[str, np.ndarray]:
        mined_lexicons = {
            f"mined_{i}": self.mined[i::NUM_MINED_LEXICONS]
            for i in range(NUM_MINED_LEXICONS)
        }
        return {**self.given, **mined_lexicons}

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, "several_words", "dense_words", *self.patterns]

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.lexicons.values())

    @cached_property
    def abusive(self) -> Vocabulary:
        """The combined vocabulary of the lexicons with a positive toxicity weight."""
        weights = {
            name: OTHER_VOTE_WEIGHTS.get(name, STRONG_VOTE_WEIGHT)
            for name in self.lexicons
        }
        return Vocabulary(
            words for name, words in self.lexicons.items() if weights[name] > 0
        )

    def votes(self, texts: pa.Array, words: WordBatch) -> np.ndarray:
        """Return the text-by-voter label matrix: 1 where a voter fires and 0 where it abstains."""
        text_indices, vocab_indices = self.vocabulary.find(words)

        def count_matches(lexicon: np.ndarray) -> np.ndarray:
            in_lexicon = np.isin(self.vocabulary.hashes[vocab_indices], lexicon)
            return np.bincount(text_indices[in_lexicon], minlength=len(texts))

        abusive_counts, texts = count_matches(self.abusive.hashes), sanitize_texts(
            texts
        )
        vote_columns = [
            count_matches(lexicon) > 0 for lexicon in self.lexicons.values()
        ]
        vote_columns += [
            abusive_counts > 1,
            abusive_counts > DENSITY_THRESHOLD * words.counts,
        ]
        vote_columns += [
            pc.match_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(vote_columns).astype(np.int8)

    def first_odds(self, votes: np.ndarray) -> np.ndarray:
        return PRIOR_LOG_ODDS + votes @ np.array(
            [OTHER_VOTE_WEIGHTS.get(n, STRONG_VOTE_WEIGHT) for n in self.names]
        )
