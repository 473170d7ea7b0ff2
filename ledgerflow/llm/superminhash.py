"""SuperMinHash signatures of many sets at once.

Every element carries a random permutation of the signature's places. In step
``j`` it offers the value ``j`` plus a random fraction to the ``j``-th place of
its permutation, and each place keeps the smallest offer. Offers of one
element never meet in one place, which lowers the variance against independent
hash functions. A set is finished as soon as all its places hold values that
the next step cannot undercut: large sets after a step or two.
"""

from __future__ import annotations

import numpy as np

from ledgerflow.llm.words import mix

PLACES = 64
_LOW = np.uint64(0xFFFFFFFF)
_SHIFT = np.uint64(32)


def signatures(elements: np.ndarray, set_of: np.ndarray, n_sets: int, places: int = PLACES) -> np.ndarray:
    """``n_sets`` rows of ``places`` values; two sets agree in a place with their Jaccard similarity's probability.

    ``elements`` are distinct hashes within each set; a set without elements keeps the largest value everywhere.
    """
    values = np.full(n_sets * places, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = set_of
    order: np.ndarray | None = None
    for step in range(places):
        drawn = mix(elements, step + 11)
        pick = step + ((drawn >> _SHIFT) * np.uint64(places - step) >> _SHIFT).astype(np.int64)
        if step == 0:
            place = pick
        else:
            rows = np.arange(len(elements))
            place = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        np.minimum.at(values, owner * places + place, (np.uint64(step) << _SHIFT) | (drawn & _LOW))
        full = values.reshape(n_sets, places).max(axis=1) < np.uint64(step + 1) << _SHIFT
        going = ~full[owner]
        if not going.any():
            break
        if step == 0:  # permutations are only kept for the sets that go on
            order = np.tile(np.arange(places, dtype=np.uint8), (int(going.sum()), 1))
            first = pick[going]
            order[np.arange(len(first)), first] = 0
        else:
            order = order[going]
        elements, owner = elements[going], owner[going]
    return values.reshape(n_sets, places)
