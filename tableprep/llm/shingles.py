"""Hashes of words and of runs of words, for a whole Arrow batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, A-Z in lower case, and the bounds of each text's words
    (one more than there are texts). A null text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] |= solid[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    lower = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    # Position within the word, from which each byte's factor follows; white space adds nothing.
    of_word = np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    place = np.arange(len(data)) - of_word
    power = np.cumprod(np.full(int(place.max()) + 1, _STEP), dtype=np.uint64)
    value = _BYTE[lower] * power[place]
    value[~solid] = 0
    return mix(np.add.reduceat(value, starts)), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``words`` words, sorted; a text with fewer
    words has its whole sequence as one, a text without words has none."""
    hashes, bounds = word_hashes(texts)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for j in range(words):
        runs = mix(runs * _STEP + hashes[j:j + len(runs)] + np.uint64(1))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            own = np.sort(runs[a:b - words + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            whole = np.zeros(min(1, b - a), np.uint64)
            for j in range(a, b):
                whole = mix(whole * _STEP + hashes[j] + np.uint64(1))
            sets.append(whole)
    return sets
