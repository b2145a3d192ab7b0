"""Byte-level BPE of many texts at once, each distinct word encoded only once per process.

The split patterns of byte-level BPE never let a token run from a visible
character into the white space behind it.  A text can therefore be cut before
such white space, and the pieces (white space, then visible characters) encode
to the same ids alone as in the text.  Natural text repeats its words, so the
tokenizer runs on new pieces only and the ids of a text are gathered by array
operations.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

WINDOW_BYTES = 1 << 20
MAX_CACHED_PIECES = 1_500_000
# So many new pieces are given to the tokenizer at once, which bounds the memory of its results.
LEARN = 8_192

# Pieces are told apart by a 64-bit polynomial hash of their bytes.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class WordEncoder:
    """``encode_many`` maps a list of strings to their lists of ids."""

    def __init__(self, encode_many: Callable[[list[str]], list[list[int]]],
                 window: int = WINDOW_BYTES, max_cached: int = MAX_CACHED_PIECES):
        self.encode_many = encode_many
        self.window = window
        self.max_cached = max_cached
        self.up, self.down = _powers(_BASE, window), _powers(_INVERSE, window)
        self.values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.pool = np.empty(1 << 16, np.uint32)
        self.used = 0

    def encode(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's number of ids.

        ``text`` holds the UTF-8 bytes of the texts, text i at ``offsets[i]:offsets[i + 1]``.
        """
        cuts = self._cuts(text, offsets)
        ids, before = [], np.zeros(len(cuts), np.int64)
        at = 0
        while at < len(cuts) - 1:
            to = int(np.searchsorted(cuts, cuts[at] + self.window, "right")) - 1
            if to <= at:  # one piece longer than the window
                to = at + 1
                whole = text[cuts[at]:cuts[to]].tobytes().decode("utf-8", "replace")
                found = np.array(self.encode_many([whole])[0], np.uint32)
                sizes = np.array([len(found)])
            else:
                found, sizes = self._window(text, cuts[at:to + 1])
            before[at + 1:to + 1] = before[at] + np.cumsum(sizes)
            ids.append(found)
            at = to
        counts = np.diff(before[np.searchsorted(cuts, offsets)])
        return (np.concatenate(ids) if ids else np.empty(0, np.uint32)), counts

    @staticmethod
    def _cuts(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces start, and the end of the last one."""
        lo, hi = int(offsets[0]), int(offsets[-1])
        b = text[lo:hi]
        # A visible character ends here: printable ASCII, or the last byte of a
        # two-byte letter (lead byte C3 to DF; C2 also leads a no-break space).
        visible = (b > 0x20) & (b < 0x7F)
        visible[1:] |= (b[1:] >= 0x80) & (b[:-1] >= 0xC3) & (b[:-1] <= 0xDF)
        white = (b == 0x20) | (b == 0x0A)
        starts = np.zeros(len(b) + 1, bool)
        starts[1:-1] = white[1:] & visible[:-1]
        starts[offsets - lo] = True
        return np.flatnonzero(starts) + lo

    def _window(self, text: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lo, n = cuts[0], cuts[-1] - cuts[0]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[text[lo:cuts[-1]]] * self.up[:n], out=sums[1:])
        at = cuts - lo
        keys = (sums[at[1:]] - sums[at[:-1]]) * self.down[at[:-1]]
        distinct, example, which = np.unique(keys, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == distinct[inside]
        if not known.all():
            if len(self.keys) > self.max_cached:
                self._clear()
                known[:] = False
            self._learn(text, cuts, distinct[~known], example[~known])
            place = np.searchsorted(self.keys, distinct)
        place = place[which]
        sizes = self.sizes[place]
        ends = np.cumsum(sizes)
        ids = self.pool[np.repeat(self.first[place] - (ends - sizes), sizes) + np.arange(ends[-1])]
        return ids, sizes

    def _learn(self, text: np.ndarray, cuts: np.ndarray, keys: np.ndarray, example: np.ndarray) -> None:
        sizes = np.empty(len(keys), np.int64)
        for at in range(0, len(keys), LEARN):
            some = example[at:at + LEARN]
            pieces = [text[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(cuts[some], cuts[some + 1])]
            found = self.encode_many(pieces)
            sizes[at:at + LEARN] = [len(ids) for ids in found]
            ids = np.fromiter(chain.from_iterable(found), np.uint32)
            if self.used + len(ids) > len(self.pool):
                self.pool = np.concatenate([self.pool[:self.used], np.empty(self.used + 2 * len(ids), np.uint32)])
            self.pool[self.used:self.used + len(ids)] = ids
            self.used += len(ids)
        place = np.searchsorted(self.keys, keys)
        self.first = np.insert(self.first, place, self.used - sizes.sum() + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.keys = np.insert(self.keys, place, keys)
