"""Splitting texts into pre-tokens as byte-level BPE vocabularies expect, for whole
slices at a time, and a per-process memory of what each distinct pre-token became.

The split rule, in the order in which it is tried at each place::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A token therefore starts where the kind of character changes, takes one space before it
along, and leaves the other white space before that as a token of its own.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import regex
from tokenizers import pre_tokenizers

from dugout.llm.spans import SpanHash, TextSlice, mix

OTHER, LETTER, NUMBER, BLANK, SPECIAL = range(5)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def character_kinds() -> np.ndarray:
    """The kind of every code point. Where two Unicode versions disagree whether it is a
    letter or a number, the tokenizers library itself decides."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.int8)
    newer = kinds.copy()
    points = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    groups = {"L": LETTER, "N": NUMBER}
    kinds[points] = [groups.get(unicodedata.category(chr(c))[0], OTHER) for c in points]
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, characters):
            newer[run.start(): run.end()] = kind
    unclear = np.flatnonzero(kinds != newer)
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    starts = {start for _, (start, _) in split("".join(f"x{chr(c)}7\n\n" for c in unclear))}
    for k, c in enumerate(unclear):
        with_letter, with_digit = 5 * k + 1 not in starts, 5 * k + 2 not in starts
        kinds[c] = LETTER if with_letter else NUMBER if with_digit else OTHER
    kinds[WHITE_SPACE] = BLANK
    return kinds


class Pretokens:
    """The pre-tokens of a slice: ``[starts, ends)`` in ``points`` (code points), and the
    row of each. ``specials`` are strings that always stand alone."""

    def __init__(self, part: TextSlice, specials: tuple[str, ...] = ()):
        text = part.bytes.tobytes().decode("utf-8")
        self.points = points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        cuts = np.concatenate([[0], np.cumsum((part.bytes & 0xC0) != 0x80)])[part.cuts]
        n = len(points)
        kind = character_kinds()[points]
        start = np.zeros(n + 1, bool)
        start[cuts] = True
        fresh = start.copy()
        for special in specials:
            at = text.find(special)
            while at >= 0:
                end = at + len(special)
                if not fresh[at + 1: end].any():
                    kind[at:end] = SPECIAL
                    start[at] = start[end] = fresh[at] = fresh[end] = True
                at = text.find(special, end)
        if n:
            start[1:n] |= kind[1:] != kind[:-1]

        # A run of white space before another token: its last character goes with that
        # token if it is a space, else it is a token of its own.
        last = np.flatnonzero((kind[:-1] == BLANK) & (kind[1:] != BLANK) & ~fresh[1:n]) if n else np.zeros(0, np.int64)
        start[last] = True
        start[last[points[last] == 32] + 1] = False

        # Contractions, where an apostrophe starts a token.
        mark = np.flatnonzero((points == 39) & start[:n] & (kind == OTHER))
        following = np.concatenate([points, np.zeros(3, np.uint32)])
        closed = np.concatenate([fresh, np.ones(3, bool)])
        one, two = following[mark + 1], following[mark + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~closed[mark + 1]
        long = np.zeros(len(mark), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        long &= ~closed[mark + 1] & ~closed[mark + 2]
        start[mark[short | long] + 1] = False
        start[mark[short] + 2] = True
        start[mark[long] + 3] = True

        edges = np.flatnonzero(start[:n])
        self.starts, self.ends = edges, np.append(edges[1:], n)
        self.rows = np.searchsorted(cuts, edges, "right") - 1

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each distinct pre-token, where it first stands, and which one each is."""
        hashed = SpanHash(mix(self.points.astype(np.uint64) + np.uint64(1)))(self.starts, self.ends)
        order = np.argsort(hashed)
        ordered = hashed[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = ordered[1:] != ordered[:-1]
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(fresh) - 1
        return ordered[fresh], order[fresh], which

    def word(self, k: int) -> str:
        return self.points[self.starts[k]: self.ends[k]].tobytes().decode("utf-32-le")


def gather(source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``source[start : start + length]`` one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return source[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]


class WordTable:
    """Remembers the integers that each distinct pre-token became.

    ``solve`` turns a list of new words into one list of integers each. The table starts
    anew at ``most`` words, so that a process never holds more than that and one slice.
    """

    def __init__(self, solve: Callable[[list[str]], list[list[int]]], most: int = 1_000_000):
        self.solve, self.most = solve, most
        self._clear()

    def _clear(self) -> None:
        self.place: dict[int, int] = {}
        self.values = np.zeros(1 << 16, np.int32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _room(self, name: str, need: int) -> None:
        old = getattr(self, name)
        if need > len(old):
            setattr(self, name, np.concatenate([old, np.zeros(max(need, 2 * len(old)) - len(old), old.dtype)]))

    def look_up(self, tokens: Pretokens) -> tuple[np.ndarray, np.ndarray]:
        """For each pre-token, where its integers start in ``values`` and how many."""
        keys, first, which = tokens.distinct()
        if len(self.place) > self.most:
            self._clear()
        keys = keys.tolist()
        get = self.place.get
        at = np.fromiter((get(k, -1) for k in keys), np.int64, len(keys))
        new = np.flatnonzero(at < 0)
        if len(new):
            solved = self.solve([tokens.word(k) for k in first[new].tolist()])
            base, lengths = len(self.place), np.fromiter(map(len, solved), np.int64, len(solved))
            total = int(lengths.sum())
            self._room("values", self.used + total)
            self._room("starts", base + len(new))
            self._room("lengths", base + len(new))
            self.values[self.used: self.used + total] = [x for ids in solved for x in ids]
            self.starts[base: base + len(new)] = self.used + np.cumsum(lengths) - lengths
            self.lengths[base: base + len(new)] = lengths
            at[new] = np.arange(base, base + len(new))
            self.place.update(zip([keys[i] for i in new.tolist()], range(base, base + len(new))))
            self.used += total
        each = at[which]
        return self.starts[each], self.lengths[each]
