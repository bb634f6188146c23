"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is one byte buffer plus row offsets, exactly as Arrow holds a
string column.  Words are spans of that buffer; 64-bit hashes stand for their
content.  No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def blocks(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``block_bytes``.

    Yields ``(first_row, end_row, bytes, offsets)``; ``offsets`` has one entry
    more than there are rows.  A NULL text counts as empty.  A text longer
    than ``block_bytes`` forms a block of its own and is never cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes, and the row bounds.

    ``inside`` marks the word bytes.  A run never crosses a row.  The words of
    row ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def split_on_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the words that ASCII white space separates."""
    table = np.ones(256, bool)
    table[list(WHITE_SPACE)] = False
    return spans(data, offsets, table[data])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased and all others unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that near values land far apart."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + _STEP)
    live, at = np.arange(len(starts)), starts
    while len(live):
        part = eight[at]
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        hashes[live] = mix(hashes[live] * _STEP ^ part)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return hashes


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive word hashes.

    Runs double in length until they add up to ``length``, so the cost grows
    with its logarithm.  The caller discards runs that cross a row.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    power, covered, out = hashes, 0, None
    size = 1
    while True:
        if length & size:
            if out is None:
                out = power
            else:
                n = len(hashes) - covered - size + 1
                out = mix(out[:n] * _STEP + power[covered:covered + n])
            covered += size
        size *= 2
        if size > length:
            return out
        n = len(power) - size // 2
        power = mix(power[:n] * _STEP + power[size // 2:size // 2 + n])


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row of each word, from the row bounds that ``spans`` returns."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
