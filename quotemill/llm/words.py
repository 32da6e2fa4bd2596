"""Word tokenisation for toxicity filtering and decontamination, ignoring case and punctuation."""

import re
from collections.abc import Iterable

import numpy as np

# Kana and Han are written without spaces, so each character is treated as a separate word.
_WORD_PATTERN = re.compile(r"[^\W぀-ヿ一-鿿]+|\w")
_BASE = 0xBF58476D1CE4E5B9
_MIXER = np.uint64(0x94D049BB133111EB)
_CHARACTERS_PER_CHUNK = 60_000
# Unicode has no letters or digits beyond its first four planes.
_CODE_POINTS = 4 << 16


def words_of(text: str | None) -> list[str]:
    return _WORD_PATTERN.findall(text.lower()) if text else []


class WordHasher:
    """Vectorised equivalent of :func:`words_of` that maps a batch of texts to 64-bit word hashes."""

    def __init__(self):
        # Classify each code point by its word count when doubled: 0 = separator, 1 = word character, 2 = standalone.
        self._kinds = np.array(
            [
                len(_WORD_PATTERN.findall(2 * chr(code_point)))
                for code_point in range(_CODE_POINTS)
            ],
            np.uint8,
        )
        self._powers = np.zeros((2, 0), np.uint64)

    def _hashed(self, padded_text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's polynomial hash and start offset. The text must be padded with a space at both ends."""
        code_points = np.frombuffer(
            padded_text.encode("utf-32-le", "surrogatepass"), "<u4"
        )
        if self._powers.shape[1] < len(code_points):
            factors = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
            self._powers = factors.repeat(len(code_points), axis=1).cumprod(axis=1)
        char_classes = self._kinds.take(code_points, mode="clip")
        boundaries = np.flatnonzero(char_classes[:-1] & char_classes[1:] != 1)
        starts = boundaries[char_classes.take(boundaries + 1) > 0]
        ends = boundaries[char_classes.take(boundaries) > 0]
        prefix_sums = np.cumsum(code_points * self._powers[0, : len(code_points)])
        hashes = (prefix_sums.take(ends) - prefix_sums.take(starts)) * self._powers[
            1
        ].take(starts)
        hashes = (hashes ^ hashes >> 31) * _MIXER
        return (hashes ^ hashes >> 29).view(np.int64), starts

    def __call__(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word hashes of all texts and the offsets that delimit each text's hashes."""
        lowercased = [f"{text or ''} ".lower() for text in texts]
        joined = "".join(lowercased) or " "
        start = 0
        chunks = []
        while start < len(joined):
            stop = joined.find(" ", start + _CHARACTERS_PER_CHUNK) + 1 or len(joined)
            hashes, word_offsets = self._hashed(" " + joined[start:stop])
            chunks.append((hashes, start + word_offsets))
            start = stop
        hashes, word_offsets = map(np.concatenate, zip(*chunks))
        return hashes, np.searchsorted(
            word_offsets, np.cumsum([0, *map(len, lowercased)])
        )
