"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

from fuelscope.llm.common import LOWER, UPPER, WHITE_SPACE

WIDTH = 5
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODE = _RANDOM.integers(1, 2 ** 63, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FOLD = bytes.maketrans(UPPER.encode(), LOWER.encode())
_SPACE = np.isin(np.arange(256), [ord(c) for c in WHITE_SPACE])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(count - 1, 0), _STEP)]), dtype=np.uint64)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in UTF-8 ``data``."""
    filled = ~_SPACE[data]
    starts = np.flatnonzero(filled & ~np.concatenate([[False], filled[:-1]]))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    owner = np.cumsum(np.bincount(starts, minlength=len(data))) - 1
    place = np.arange(len(data)) - starts[np.maximum(owner, 0)]
    place[~filled] = 0
    codes = np.where(filled, _BYTE_CODE[data] * _powers(int(place.max()) + 1)[np.maximum(place, 0)], np.uint64(0))
    return starts, mixed(np.add.reduceat(codes, starts, dtype=np.uint64))


def shingle_sets(texts: list[str], width: int = WIDTH) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    Letters A-Z count as lower case. A text with fewer words is one shingle, one
    without words has none.
    """
    encoded = [t.encode("utf-8", "surrogatepass").translate(_FOLD) + b" " for t in texts]
    bounds = np.cumsum([0, *map(len, encoded)])
    starts, words = word_hashes(np.frombuffer(b"".join(encoded), np.uint8))
    first = np.searchsorted(starts, bounds)
    powers = _powers(width)
    runs = sum((words[i:len(words) - width + 1 + i] * powers[i] for i in range(width)), np.zeros(1, np.uint64)) \
        if len(words) >= width else np.zeros(0, np.uint64)
    runs = mixed(runs)
    sets = []
    for begin, end in zip(first, first[1:]):
        if end - begin >= width:
            sets.append(np.unique(runs[begin:end - width + 1]))
        elif end > begin:
            short = (words[begin:end] * powers[:end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            sets.append(mixed(np.array([short])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
