"""Parity maps never make two sets look further apart than they are."""

import numpy as np
import pytest

from tableprep.llm.near_duplicates import _folded, _parity


@pytest.mark.parametrize("one, two, common", [(1, 1, 0), (40, 50, 30), (700, 3000, 500), (5000, 5200, 4900)])
def test_difference_is_a_lower_bound(one, two, common):
    members = np.random.default_rng(one).integers(0, 2**64, one + two - common, np.uint64)
    x, y = _parity(np.sort(members[:one])), _parity(np.sort(members[one - common:]))
    size = min(len(x), len(y))
    apart = int(np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum())
    assert apart <= one + two - 2 * common
    assert _folded(x, len(x)).tobytes() == x


def test_a_set_without_members_has_an_empty_map():
    assert not any(_parity(np.empty(0, np.uint64)))
