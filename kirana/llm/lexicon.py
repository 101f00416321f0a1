"""A minimal acyclic transducer from words to token ids, kept in one flat array.

Words that end alike share their states. Every transition also stores how many
words sort before the ones it leads to, so the transitions of a word add up to
its rank, and the rank finds its ids. The array is written to a file that all
Python workers of a machine map into memory; they share its pages.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """One int64 array: sizes, transition keys, targets, skips, final states, id offsets, ids."""
    words = sorted(entries)
    register: dict[tuple, int] = {}
    size: list[int] = []
    arcs_of: list[tuple] = []

    def settled(node: list) -> int:
        """The state that stands for ``node`` and all nodes with the same continuations."""
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(size)
            size.append(node[0] + sum(size[t] for _, t in node[1]))
            arcs_of.append(key)
        return register[key]

    path: list[list] = [[0, []]]
    last = b""
    for word in words:
        shared = next((i for i, (x, y) in enumerate(zip(last, word)) if x != y), min(len(last), len(word)))
        while len(path) > shared + 1:
            state = settled(path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        path.extend([0, []] for _ in word[shared:])
        path[-1][0] = 1
        last = word
    while len(path) > 1:
        state = settled(path.pop())
        path[-1][1].append((last[len(path) - 1], state))
    root = settled(path[0])

    arcs = []
    for state, (final, out) in enumerate(arcs_of):
        before = final
        for byte, target in out:
            arcs.append((state * 256 + byte, target, before))
            before += size[target]
    keys, targets, skips = np.array(sorted(arcs), np.int64).reshape(-1, 3).T
    ids = [entries[w] for w in words]
    offsets = np.cumsum([0, *map(len, ids)])
    final = np.array([f for f, _ in arcs_of], np.int64)
    flat = np.fromiter((i for x in ids for i in x), np.int64)
    return np.concatenate([[root, len(keys), len(final), len(words)], keys, targets, skips, final, offsets, flat])


class Lexicon:
    """Looks many words up at once, one byte of all of them at a time."""

    def __init__(self, flat: np.ndarray):
        self.root, arcs, states, words = (int(x) for x in flat[:4])
        cuts = np.cumsum([4, arcs, arcs, arcs, states, words + 1])
        self.keys, self.targets, self.skips, self.final, self.offsets = (flat[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids = flat[cuts[-1]:]

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, or None for a word that is not in the lexicon."""
        if not words or not len(self.keys):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64)
        joined = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        starts = np.cumsum(lengths) - lengths
        state, rank = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        live = np.flatnonzero(lengths)
        depth = 0
        while len(live):
            wanted = state[live] * 256 + joined[starts[live] + depth]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[at] == wanted
            state[live[~known]] = -1
            live, at = live[known], at[known]
            state[live] = self.targets[at]
            rank[live] += self.skips[at]
            depth += 1
            live = live[lengths[live] > depth]
        accepted = (state >= 0) & (self.final[state] == 1)
        return [self.ids[self.offsets[r]: self.offsets[r + 1]] if ok else None for ok, r in zip(accepted, rank)]
