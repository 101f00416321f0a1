"""Exact BPE merges of many words at once.

A word's symbols are one row of a matrix. In each round every row merges its
pair of the best rank, the leftmost of equals, which is what merging word by
word does; rows without a pair that can merge are done.
"""

from __future__ import annotations

import json

import numpy as np
import regex

#: Parts in these letters have one normal form (normalising them is lower-casing at most) and hold no special token.
_PLAIN = r"!-;=-~¡-įı-ɏ"
_SIMPLE = regex.compile(rf"[{_PLAIN}](?:[{_PLAIN}\n]{{0,22}}[{_PLAIN}])?")
_NONE = np.int32(2**31 - 1)
#: Words whose ids a merger remembers: parts often differ only in the punctuation around a word.
REMEMBERED = 500_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Merger:
    """Merges parts of texts that follow a space, under a byte-level BPE definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.lower = bool(spec["normalizer"])
        self.merged: dict[str, bytes] = {}
        #: With a splitting pattern white space is dropped; else a space opens the word after it.
        split = (spec["pre_tokenizer"].get("pretokenizers") or [{}])[0].get("pattern")
        self.keeps_space = split is None
        self.pattern = regex.compile(
            split["Regex"] if split else r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
        symbols = _byte_symbols()
        self.inner = np.array([vocab[c] for c in symbols], np.int32)
        self.last = np.array([vocab[c + suffix] for c in symbols], np.int32)
        self.size = np.int64(len(vocab))
        pairs = sorted((vocab[a] * len(vocab) + vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"]))
        keys, ranks, made = np.array(pairs, np.int64).T
        self.keys, self.ranks, self.made = keys, ranks.astype(np.int32), made.astype(np.int32)
        self.made_by_rank = np.zeros(len(ranks), np.int32)
        self.made_by_rank[self.ranks] = self.made
        slots = 1 << 19
        self.mask = np.int64(slots - 1)
        self.may_merge = np.zeros(slots, bool)
        self.may_merge[self._slot(keys)] = True
        #: One pair of each slot; the few others are searched for.
        self.held = np.zeros(slots, np.int32)
        self.held[self._slot(keys)] = np.arange(len(keys))
        self.crowded = np.bincount(self._slot(keys), minlength=slots) > 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys ^ (keys >> 17)) & self.mask

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        out = np.full(keys.shape, _NONE, np.int32)
        at = np.flatnonzero(self.may_merge[self._slot(keys)] & (left >= 0) & (right >= 0))
        wanted = keys.ravel()[at] if keys.ndim > 1 else keys[at]
        slot = self._slot(wanted)
        found = self.held[slot]
        others = np.flatnonzero(self.crowded[slot])
        found[others] = np.minimum(np.searchsorted(self.keys, wanted[others]), len(self.keys) - 1)
        ok = self.keys[found] == wanted
        out.ravel()[at[ok]] = self.ranks[found[ok]]
        return out

    #: Whether a part can be merged here; others are left to the tokenizer.
    simple = staticmethod(_SIMPLE.fullmatch)

    def merge(self, parts: list[str]) -> list[bytes]:
        """Ids of each part as little-endian 32-bit integers; parts are simple and hold no space."""
        if not parts:
            return []
        joined = " " + " ".join(parts)
        if self.lower:
            joined = joined.lower()
        if self.keeps_space:
            words = self.pattern.findall(joined)
            opens = np.fromiter((w[0] == " " for w in words), bool, len(words))
            per_part = np.diff(np.append(np.flatnonzero(opens), len(words)))
        else:
            found = [self.pattern.findall(p) for p in joined[1:].split(" ")]
            per_part = np.fromiter(map(len, found), np.int64)
            words = [w for f in found for w in f]
        new = set(words).difference(self.merged)
        if len(self.merged) + len(new) > REMEMBERED:
            self.merged, new = {}, set(words)
        new = [*new]
        ids, counts = self._merge_words([w.encode() for w in new])
        flat, ends = ids.astype("<u4").tobytes(), [0, *(4 * np.cumsum(counts)).tolist()]
        self.merged.update(zip(new, [flat[a:b] for a, b in zip(ends, ends[1:])]))
        found, ends = [*map(self.merged.__getitem__, words)], [0, *np.cumsum(per_part).tolist()]
        return [b"".join(found[a:b]) for a, b in zip(ends, ends[1:])]

    def _merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(words), np.uint8)
        counts = np.zeros(len(words), np.int64)
        parts = []
        order = np.argsort(lengths, kind="stable")
        for rows in np.array_split(order, len(order) // 4096 + 1):
            if not len(rows):
                continue
            width = int(lengths[rows[-1]])
            at = starts[rows, None] + np.arange(width)
            inside = np.arange(width) < lengths[rows, None]
            symbols = np.where(inside, self.inner[data[np.minimum(at, len(data) - 1)]], -1).astype(np.int64)
            final = lengths[rows] - 1
            symbols[np.arange(len(rows)), final] = self.last[data[starts[rows] + final]]
            self._merge_rows(symbols)
            inside = symbols >= 0
            counts[rows] = inside.sum(1)
            parts.append((rows, symbols[inside]))
        out = np.zeros(int(counts.sum()), np.int64)
        begin = np.cumsum(counts) - counts
        for rows, flat in parts:
            n = counts[rows]
            out[np.repeat(begin[rows] - (np.cumsum(n) - n), n) + np.arange(len(flat))] = flat
        return out, counts

    def _merge_rows(self, symbols: np.ndarray) -> None:
        """Merge each row of ``symbols`` in place; rows are filled up with -1."""
        if symbols.shape[1] < 2:
            return
        live, now = np.arange(len(symbols)), symbols
        ranks = self._rank(now[:, :-1], now[:, 1:])
        while True:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(now)), at]
            going = best != _NONE
            if not going.all():
                symbols[live[~going], : now.shape[1]] = now[~going]
                live, now, ranks, at, best = live[going], now[going], ranks[going], at[going], best[going]
            if not len(live):
                return
            row, width = np.arange(len(now)), now.shape[1]
            pick = np.minimum(np.arange(width) + (np.arange(width) > at[:, None]), width - 1)
            ended = now[:, -1].copy()
            now = np.take_along_axis(now, pick, 1)
            now[:, -1] = np.where(at == width - 1, ended, -1)
            now[row, at] = self.made_by_rank[best]
            if width > 2:
                ranks = np.take_along_axis(ranks, np.minimum(pick[:, :-1], width - 2), 1)
            ranks[:, -1] = _NONE
            after = np.minimum(at + 1, width - 1)
            right = np.where(after > at, now[row, after], -1)
            inner = at < width - 1
            ranks[row[inner], at[inner]] = self._rank(now[row, at], right)[inner]
            before = at > 0
            ranks[row[before], at[before] - 1] = self._rank(now[row[before], at[before] - 1], now[row[before], at[before]])
