"""Sets of word shingles, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hash a task remembers.
_REMEMBERED = 500_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Hashes runs of `width` words. A-Z count as a-z; words end at ASCII white space."""

    def __init__(self, width: int):
        self._width = width
        self._words = _Words()
        odd = [xxhash.xxh3_64_intdigest(b"%d" % i) | 1 for i in range(width)]
        self._factors = np.array(odd, dtype=np.uint64)

    def words(self, text: str | None) -> np.ndarray:
        """A hash of each word, in order."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        if len(self._words) > _REMEMBERED:
            self._words.clear()
        return np.fromiter(map(self._words.__getitem__, words), np.uint64, len(words))

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted distinct shingles. A shorter text is one shingle; without words there are none."""
        hashes = self.words(text)
        if not len(hashes):
            return hashes
        count = len(hashes) - self._width + 1
        if count < 1:
            return mixed(np.array([(hashes * self._factors[: len(hashes)]).sum()], np.uint64))
        total = np.zeros(count, np.uint64)
        for i, factor in enumerate(self._factors):
            total += hashes[i : i + count] * factor
        return np.unique(mixed(total))
