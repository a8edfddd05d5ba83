"""Word hashes of an Arrow text column, computed with numpy on its UTF-8 bytes.

A word is a run of letters and digits; every byte of a character outside ASCII
counts as a letter. Capitals A-Z and those of Latin-1 are folded to lower case.
No Python string is made per word, so hashing costs a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPAN = 1 << 18          # bytes whose 64-bit prefix sums are held at a time
SLICE_BYTES = 1 << 20   # bytes of text handled together; a longer text is handled alone

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(SPAN + 1, base, dtype=_U)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=_U)
_FOLD = np.zeros(256, dtype=np.uint8)
for _byte in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _FOLD[_byte] = _byte
_FOLD[65:91] = np.arange(97, 123)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_slices(column: pa.Array, size: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes.

    Yields ``(first row, end row, bytes, offsets)``, where text ``i`` of the
    run is ``bytes[offsets[i]:offsets[i + 1]]``. Nulls are empty texts.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def fold(data: np.ndarray) -> np.ndarray:
    """Lower-cased bytes; zero for every byte between words."""
    folded = _FOLD[data]
    after = np.flatnonzero(data == 0xC3) + 1
    after = after[after < len(data)]
    capital = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    folded[capital] += 0x20
    return folded


def word_bounds(folded: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word runs from one text into the next."""
    inside = np.concatenate(([False], folded > 0, [False]))
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(folded))]
    opens[cuts] = folded[cuts] > 0
    closes[cuts - 1] = folded[cuts - 1] > 0
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def word_hashes(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word, from prefix sums over all bytes."""
    at_start, at_end, inverse = (np.empty(len(starts), _U) for _ in range(3))
    carry, scale, unscale = _U(0), 1, 1
    for low in range(0, len(folded), SPAN):
        part = folded[low:low + SPAN]
        sums = np.empty(len(part) + 1, _U)
        sums[0] = carry
        np.cumsum(_BYTE_VALUES[part] * _POWERS[:len(part)] * _U(scale), out=sums[1:])
        sums[1:] += carry
        a, b = np.searchsorted(starts, (low, low + len(part)))
        at_start[a:b] = sums[starts[a:b] - low]
        inverse[a:b] = _INVERSES[starts[a:b] - low] * _U(unscale)
        c, d = np.searchsorted(ends, (low + 1, low + len(part) + 1))
        at_end[c:d] = sums[ends[c:d] - low]
        carry = sums[-1]
        scale = scale * int(_POWERS[SPAN]) % (1 << 64)
        unscale = unscale * int(_INVERSES[SPAN]) % (1 << 64)
    return mix((at_end - at_start) * inverse)


def hashed_words(data: np.ndarray, offsets: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: the words of text ``i`` are ``hashes[first[i]:first[i + 1]]``."""
    folded = fold(data)
    starts, ends = word_bounds(folded, offsets)
    return word_hashes(folded, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on; empty if there are fewer."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, _U)
    total = np.zeros(count, _U)
    for i in range(width):
        total = (total + words[i:i + count]) * _U(0xD6E8FEB86659FD93)
    return mix(total)
