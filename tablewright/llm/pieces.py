"""Splitting texts into pre-tokens and encoding each distinct one once.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

worked out on whole arrays of characters instead of match by match.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import regex

from tablewright.llm.words import hash_spans

OTHER, LETTER, NUMBER, SPACE = range(4)

# White space as Unicode defines it (the White_Space property).
UNICODE_SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                  0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    classes = np.zeros(0x110000, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):
        characters = "".join(map(chr, range(low, high)))
        for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
            for match in regex.finditer(pattern, characters):
                classes[low + match.start():low + match.end()] = kind
    classes[list(UNICODE_SPACES)] = SPACE
    return classes


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and code points of the characters of UTF-8 bytes."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.int32)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32) & 0x3F
    for low, high, keep, length in ((0xC0, 0xE0, 0x1F, 2), (0xE0, 0xF0, 0x0F, 3), (0xF0, 0x100, 0x07, 4)):
        which = np.flatnonzero((points >= low) & (points < high) & (data[at] >= low))
        value = points[which] & keep
        for step in range(1, length):
            value = value << 6 | padded[at[which] + step]
        points[which] = value
    return at, points


def split_pieces(data: np.ndarray, offsets: np.ndarray,
                 classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens in bytes, and the bounds of each row's."""
    if not len(data):
        empty = np.empty(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    at, points = code_points(data)
    n = len(at)
    kind = classes[points]
    row_start = np.zeros(n + 1, bool)
    row_start[np.searchsorted(at, offsets)] = True
    begins = row_start.copy()
    begins[1:n] |= kind[1:] != kind[:-1]

    # The last space before a word goes with the word; other white space there
    # stands alone.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~row_start[1:n])
    begins[last] = True
    begins[last[points[last] == 0x20] + 1] = False

    # English contractions are cut after an apostrophe that begins a piece.
    follow = np.concatenate([points, np.zeros(3, np.int32)])
    quote = np.flatnonzero((points == ord("'")) & begins[:n])
    quote = quote[~row_start[quote + 1]]
    one, two = follow[quote + 1], follow[quote + 2]
    pair = (((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e")))
            | ((one == ord("l")) & (two == ord("l"))))
    pair &= ~row_start[np.minimum(quote + 2, n)]
    single = np.isin(one, [ord(c) for c in "stmd"])
    begins[quote[pair | single] + 1] = False
    begins[quote[single] + 2] = True
    begins[quote[pair] + 3] = True

    starts = at[np.flatnonzero(begins[:n])]
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


class PieceCodes:
    """Codes of pieces, worked out once per distinct piece.

    ``encode`` takes a list of byte strings and returns one flat array of codes
    and the number of codes of each piece.  Pieces are told apart by a 64-bit
    hash.  At ``limit`` pieces the store starts afresh, which bounds its memory
    and changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 1 << 21):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.first, self.count = np.empty(0, np.int64), np.empty(0, np.int64)
        self.codes = np.empty(0, np.int32)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all pieces in order, and how many each piece has."""
        distinct, example, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit:
            self.clear()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            codes, count = self.encode([raw[starts[i]:ends[i]] for i in example[new]])
            first = len(self.codes) + np.cumsum(count) - count
            hashes = np.concatenate([self.hashes, distinct[new]])
            order = np.argsort(hashes)
            self.hashes = hashes[order]
            self.first = np.concatenate([self.first, first])[order]
            self.count = np.concatenate([self.count, count])[order]
            self.codes = np.concatenate([self.codes, codes.astype(np.int32)])
        found = np.searchsorted(self.hashes, distinct)
        count = self.count[found][which]
        ends_at = np.cumsum(count)
        shift = self.first[found][which] - (ends_at - count)
        return self.codes[np.repeat(shift, count) + np.arange(ends_at[-1] if len(ends_at) else 0)], count
