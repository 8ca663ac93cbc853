"""Hashes of the words and word shingles of many texts at once, over their UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13; A-Z count as
a-z. Word hashes come from one running polynomial over the whole batch, so the cost per byte
is a few array operations whatever the number of texts and words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to this many bytes; a longer text forms its own slice.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
EVERY_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ANY_CASE = EVERY_BYTE.copy()
ANY_CASE[65:91] = ANY_CASE[97:123]
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    done, step = 1, base
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(step)
        done, step = done + more, step * step % 2**64
    return out


_tables: dict[str, np.ndarray] = {}


def _table(name: str, base: int, n: int) -> np.ndarray:
    if name not in _tables or len(_tables[name]) < n:
        _tables[name] = _powers(base, max(n, SLICE_BYTES + 1))
    return _tables[name][:n]


def texts_as_bytes(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column: first row, bytes of its texts, and where each text begins
    and the last ends. A null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and for each text the number of words before it (with a
    last entry for all of them)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    joints = joints[inside[joints] & inside[joints + 1]]  # a word may end where the next text begins with one
    begins[joints] = True
    ends[joints] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def span_hasher(data: np.ndarray, values: np.ndarray = ANY_CASE) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from the begins and ends of spans of ``data`` to their 64-bit hashes."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _table("powers", _BASE, len(data)), out=running[1:])
    inverse = _table("inverse", _BASE_INVERSE, len(data) + 1)
    return lambda starts, ends: mix((running[ends] - running[starts]) * inverse[starts])


def many_span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = ANY_CASE) -> np.ndarray:
    """The hashes of ascending spans of long ``data``, a slice at a time to keep the sums per byte small."""
    out, a = [np.zeros(0, np.uint64)], 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + SLICE_BYTES, "right")))
        out.append(span_hasher(data[starts[a]:ends[b - 1]], values)(starts[a:b] - starts[a], ends[a:b] - starts[a]))
        a = b
    return np.concatenate(out)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Slice by slice, the first row and for each text the ascending distinct hashes of its
    shingles of ``width`` words; a text with fewer words gives its whole word sequence as the
    only one, without words none."""
    factors = _powers(0xD1342543DE82EF95, width + 1)[1:]
    for row, data, offsets in texts_as_bytes(column):
        starts, ends, firsts = word_bounds(data, offsets)
        words = span_hasher(data)(starts, ends)
        n = max(len(words) - width + 1, 0)
        rolled = np.zeros(n, np.uint64)
        for k in range(width):
            rolled += words[k:k + n] * factors[k]
        rolled = mix(rolled)
        sets = []
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if b - a >= width:
                sets.append(np.unique(rolled[a:b - width + 1]))
            elif b > a:
                sets.append(mix((words[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield row, sets
