"""BagMinHash signatures: min-wise hashing of weighted sets, in numpy.

Each element of a multiset owns a stream of random points in time, drawn
from its hash alone.  An element of weight ``w`` shows the points that fall
on weights up to ``w``; a signature slot keeps the earliest point that any
element shows for it.  Two multisets then agree in a slot with probability
equal to their weighted Jaccard similarity, the sum of the smaller weights
over the sum of the larger ones.

Weights are whole numbers, split into the levels (0, 1], (1, 2], (2, 4],
(4, 8] and so on.  A level is one Poisson process whose rate is its width, so
a weight costs a logarithmic number of processes, and only points early
enough to matter are drawn.
"""

from __future__ import annotations

import numpy as np

from shoplens.llm.wordhash import scramble

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LEVEL = np.uint64(0xA0761D6478BD642F)


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1], one per seed."""
    return ((scramble(seeds) >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, owners: int, slots: int) -> np.ndarray:
    """Signature times, shape (owners, slots), of weighted sets.

    ``owner`` numbers the set of each element; an element stands at most once
    in a set, with a weight of 1 or more.  A set without elements keeps
    infinity in every slot.
    """
    out = np.full((owners, slots), np.inf)
    total = np.bincount(owner, weights=weights, minlength=owners)
    levels = 1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    which = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    lower = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(lower, 1)
    seeds = scramble(elements[which] ^ (level.astype(np.uint64) * _LEVEL))
    set_of, weight = owner[which], weights[which]
    reach = np.log(slots) + 3.0
    left = total > 0
    while left.any():
        # Points up to the horizon decide every slot that they fill.
        horizon = np.where(left, reach / np.maximum(total, 1), 0.0)
        alive = np.flatnonzero(left[set_of])
        at, seed = np.zeros(len(alive)), seeds[alive]
        while len(alive):
            seed = seed + _STEP
            at = at - np.log(_uniform(seed)) / (slots * width[alive])
            early = at <= horizon[set_of[alive]]
            alive, at, seed = alive[early], at[early], seed[early]
            place = scramble(seed ^ _LEVEL)
            slot = (place % np.uint64(slots)).astype(np.int64)
            unit = lower[alive] + 1 + ((place >> np.uint64(32)) % width[alive].astype(np.uint64)).astype(np.int64)
            shown = unit <= weight[alive]
            np.minimum.at(out.reshape(-1), set_of[alive][shown] * slots + slot[shown], at[shown])
        left &= np.isinf(out).any(axis=1)
        reach *= 2
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` slots; sets that agree in a whole band share its key."""
    bits = signature.view(np.uint64).reshape(len(signature), -1, rows)
    keys = np.broadcast_to(np.arange(bits.shape[1], dtype=np.uint64), bits.shape[:2])
    for slot in range(rows):
        keys = scramble(keys * _STEP + bits[:, :, slot])
    return keys


def count_equal(owner: np.ndarray, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turn lists of elements into weighted sets: owner, element and count of each distinct one."""
    order = np.lexsort((elements, owner))
    owner, elements = owner[order], elements[order]
    first = np.ones(len(owner), dtype=bool)
    first[1:] = (owner[1:] != owner[:-1]) | (elements[1:] != elements[:-1])
    starts = np.flatnonzero(first)
    return owner[starts], elements[starts], np.diff(np.append(starts, len(owner)))
