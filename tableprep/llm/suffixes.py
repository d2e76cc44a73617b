"""Deep-shallow sorting of many suffixes at once.

Multikey quicksort orders suffixes by a few bytes at a time, and only those
still tied go on to the next ones. Past a shallow depth few ties are left, and
those share long prefixes. They are put into blind tries: a group is compared
with one of its members, and the place and byte of the first difference says
where each of the others branches off, without comparing them byte by byte.
"""

from __future__ import annotations

import numpy as np

#: Bytes sorted by multikey quicksort before the tries take over.
SHALLOW = 32
#: Bytes compared at a time in the tries.
_CHUNK = 1 << 21


def _regroup(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the rows that share all keys with another one, and their new groups."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    group = np.cumsum(new) - 1
    tied = np.bincount(group, minlength=1)[group] > 1 if len(order) else new
    return order[tied], group[tied]


def repeated_suffixes(texts: np.ndarray, row: np.ndarray, start: np.ndarray, group: np.ndarray, depth: int) -> np.ndarray:
    """Which suffixes (texts[row, start:start + depth]) equal another one of their
    group. ``texts`` is a matrix of bytes with at least 8 to spare at the end."""
    repeated = np.zeros(len(row), bool)
    left = np.arange(len(row))
    for at in range(0, SHALLOW, 8):
        key = np.zeros(len(left), np.uint64)
        for j in range(8):
            key = key << np.uint64(8) | texts[row[left], start[left] + at + j]
        keep, group_ = _regroup(group[left], key)
        group = group.copy()
        left = left[keep]
        group[left] = group_
    own = group[left]
    while len(left):
        # Rows are in order of their group: its first member is the one compared with.
        first = np.append(True, own[1:] != own[:-1])
        lead = left[np.flatnonzero(first)[np.cumsum(first) - 1]]
        place, byte = np.full(len(left), depth), np.zeros(len(left), np.uint8)
        span = np.arange(SHALLOW, depth)
        for a in range(0, len(left), max(1, _CHUNK // depth)):
            part = slice(a, a + max(1, _CHUNK // depth))
            mine = texts[row[left[part], None], start[left[part], None] + span]
            other = mine != texts[row[lead[part], None], start[lead[part], None] + span]
            differs = other.any(1)
            where = other.argmax(1)
            place[part] = np.where(differs, where, depth)
            byte[part] = np.where(differs, mine[np.arange(len(mine)), where], 0)
        equal = place == depth
        many = np.bincount(own[equal], minlength=own[-1] + 1)[own] > 1
        repeated[left[equal & many]] = True
        keep, group_ = _regroup(own[~equal], place[~equal], byte[~equal])
        left, own = left[~equal][keep], group_
    return repeated
