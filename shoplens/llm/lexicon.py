"""A minimal acyclic automaton that maps words to lists of numbers.

Words share their beginnings and endings, so a large lexicon stays small.
Each arc knows how many words sort before those behind it; adding these up
along a word gives the word's rank, which leads to its numbers.  The whole
automaton is one flat array, read from a file that is mapped into memory and
so shared by the processes of a machine.
"""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence

import numpy as np


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build the automaton of non-empty words; the result is an ``.npy`` file's content."""
    words = sorted(entries)
    known: dict[tuple, int] = {}
    sizes: list[int] = []  # words that end at or behind each state
    finals: list[int] = []
    arcs: list[tuple[int, int, int]] = []  # state and byte, target, words before
    path: list[tuple[list[tuple[int, int]], bool]] = [([], False)]

    def settle(state: tuple[list[tuple[int, int]], bool]) -> int:
        """Number of the finished state; equal ones are one."""
        outgoing, final = state
        key = (final, *outgoing)
        if key not in known:
            number = known[key] = len(sizes)
            before = int(final)
            for byte, target in outgoing:
                arcs.append((number << 8 | byte, target, before))
                before += sizes[target]
            sizes.append(before)
            finals.append(int(final))
        return known[key]

    last = b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            state = path.pop()
            path[-1][0].append((last[len(path) - 1], settle(state)))
        for _ in word[shared:]:
            path.append(([], False))
        if word:
            path[-1] = (path[-1][0], True)
        last = word
    root = settle(path[0])

    table = np.array(arcs, dtype=np.int64).reshape(-1, 3)
    ends = np.cumsum([0, *(len(entries[w]) for w in words)])
    numbers = np.array([n for w in words for n in entries[w]], dtype=np.int64)
    head = [root, len(table), len(finals), len(ends), len(numbers)]
    out = io.BytesIO()
    np.save(out, np.concatenate([head, table.T.reshape(-1), finals, ends, numbers]).astype(np.int32))
    return out.getvalue()


class Lexicon:
    """Looks words up in an automaton file, many at a time."""

    def __init__(self, path: str) -> None:
        flat = np.load(path, mmap_mode="r")
        self._root, n_arcs, n_states, n_ends, n_numbers = map(int, flat[:5])
        parts = np.split(flat[5:], np.cumsum([n_arcs, n_arcs, n_arcs, n_states, n_ends]))
        self._keys, self._targets, self._before, self._finals, self._ends, self._numbers = parts

    def find(self, words: list[bytes]) -> np.ndarray:
        """Rank of each word in the lexicon, or -1 for a word that it lacks."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        starts = np.cumsum(lengths) - lengths
        state = np.full(len(words), self._root, dtype=np.int64)
        rank = np.zeros(len(words), dtype=np.int64)
        alive = np.flatnonzero(lengths > 0) if len(self._keys) else np.zeros(0, dtype=np.int64)
        found = np.zeros(len(words), dtype=bool)
        depth = 0
        while len(alive):
            wanted = (state[alive] << 8 | data[starts[alive] + depth]).astype(np.int32)
            arc = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
            known = self._keys[arc] == wanted
            alive, arc = alive[known], arc[known]
            rank[alive] += self._before[arc]
            state[alive] = self._targets[arc]
            depth += 1
            done = lengths[alive] == depth
            found[alive[done]] = self._finals[state[alive[done]]] == 1
            alive = alive[~done]
        return np.where(found, rank, -1)

    def numbers(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All numbers of the ranked words in a row, and how many each word has."""
        sizes = (self._ends[ranks + 1] - self._ends[ranks]).astype(np.int64)
        at = np.repeat(self._ends[ranks] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return self._numbers[at], sizes
