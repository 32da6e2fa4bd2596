"""Byte-trigram scoring to distinguish the languages seen in training from unknown ones.

A closed-set classifier is just as confident on text in none of its languages. Its prediction is therefore validated
by measuring how much better that language's trigram model predicts each byte than unigram frequency alone.
"""

from dataclasses import dataclass

import numpy as np

_BYTES = np.arange(257)
# Letters map to themselves. Digits, punctuation, whitespace and padding map to 0, the word separator.
_LETTER_LOOKUP = np.where(
    (_BYTES >= ord("a")) & (_BYTES <= ord("z")) | (_BYTES >> 7 == 1), _BYTES, 0
).astype(np.uint32)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Interpolate the trigram and unigram probabilities with 9:1 weights.
_CONTEXT_ODDS = 9
# Quantisation scale: the stored gain of an average byte.
_TYPICAL = 32
# Smoothing pseudo-count: add this many average bytes to every text, since a word or two is too little evidence.
_MAX_SCORED_BYTES = 12


def _encode_trigrams(symbols: np.ndarray) -> np.ndarray:
    letters = _LETTER_LOOKUP.take(symbols)
    return letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]


def _hash_trigrams(
    trigrams: np.ndarray, language_ids: np.ndarray, num_bits: int
) -> np.ndarray:
    return (
        trigrams.astype(np.uint32) ^ language_ids.astype(np.uint32) * _HASH_MULTIPLIER
    ) * _HASH_MULTIPLIER >> 32 - num_bits


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each element, the sum of ``counts`` over all elements with the same key."""
    inverse = np.unique(keys, return_inverse=True)[1]
    return np.bincount(inverse, counts)[inverse]


@dataclass(frozen=True)
class Spelling:
    """Hash table of log-likelihood gains per language and byte trigram. Unseen trigrams have zero gain."""

    gains: np.ndarray

    @staticmethod
    def learn(windows: np.ndarray, language_ids: np.ndarray) -> "Spelling":
        """Fit the model on lowercased windows of shape (time, batch), given the language id of each window."""
        keys = (_encode_trigrams(windows) | language_ids.astype(np.int64) << 24).ravel()
        keys, counts = np.unique(keys[keys & 0xFFFF > 0], return_counts=True)
        context_counts = _sum_by_key(keys >> 8, counts)
        key_languages = keys >> 24
        unigram_probs = _sum_by_key(keys & ~0xFFFF00, counts) / _sum_by_key(
            key_languages, counts
        )
        # Leave-one-out: excluding a byte's own occurrence estimates its gain on held-out text.
        held_out_gains = np.log1p(
            _CONTEXT_ODDS
            * (counts - 1)
            / np.maximum(context_counts - 1, 1)
            / unigram_probs
        )
        mean_gains = _sum_by_key(key_languages, counts * held_out_gains) / _sum_by_key(
            key_languages, counts
        )
        num_bits = (32 * len(keys) + 1).bit_length()
        gains = np.zeros(1 << num_bits, np.uint8)
        relative_gains = np.log1p(
            _CONTEXT_ODDS * counts / context_counts / unigram_probs
        ) / np.maximum(mean_gains, 0.1)
        gains[_hash_trigrams(keys & 0xFFFFFF, key_languages, num_bits)] = np.minimum(
            _TYPICAL * relative_gains, 255
        ).round()
        return Spelling(gains)

    def familiarity(
        self, data: np.ndarray, offsets: np.ndarray, language_ids: np.ndarray
    ) -> np.ndarray:
        """Score concatenated lowercased texts: about 1 if a text is typical of its language, near 0 if unfamiliar."""
        # Pad each text with two leading separators so that trigrams do not span adjacent texts.
        trigrams = _encode_trigrams(np.insert(data, np.repeat(offsets, 2), 0))
        starts = offsets + 2 * np.arange(len(offsets))
        buckets = _hash_trigrams(
            trigrams,
            np.repeat(language_ids, np.diff(starts)),
            len(self.gains).bit_length() - 1,
        )
        is_scored = trigrams & 0xFFFF > 0
        total_gains = (
            np.add.reduceat(
                self.gains.take(buckets) * is_scored, starts[:-1], dtype=np.int64
            )
            / _TYPICAL
        )
        return (total_gains + _MAX_SCORED_BYTES) / (
            np.add.reduceat(is_scored, starts[:-1], dtype=np.int64) + _MAX_SCORED_BYTES
        )
