"""Words and word n-grams of a text column as NumPy arrays.

An Arrow string column is one run of UTF-8 bytes with row bounds, so words are
found and hashed for a whole block of rows at once. Words are runs of the bytes
that a table marks; A-Z count as a-z. Hashes have 64 bits and depend on the word
alone. A block holds at most ``BLOCK_BYTES`` of text, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_table(outside: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(outside.encode())] = False
    return table


SPACES = " \t\n\v\f\r"
#: Runs of anything but white space.
NOT_SPACE = _byte_table(SPACES)
#: Runs of digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = _byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

_exact_values = mixed(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
_values = _exact_values.copy()
_values[ord("A"):ord("Z") + 1] = _values[ord("a"):ord("z") + 1]
_base = 0xD6E8FEB86659FD93
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; kept up to the size of a block."""
    if len(_powers["up"]) >= n:
        return _powers["up"], _powers["down"]
    made = {}
    for name, base in (("up", _base), ("down", pow(_base, -1, 1 << 64))):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        made[name] = np.cumprod(steps, dtype=np.uint64)
    if n <= BLOCK_BYTES + 1:
        _powers.update(made)
    return made["up"], made["down"]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row bounds in them) of each block; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, side="right")) - 1
        last = max(last, first + 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def find_words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; words end at row bounds."""
    inside = kind[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = bounds[:-1] < bounds[1:]
    first, last = bounds[:-1][full], bounds[1:][full] - 1
    begins[first], ends[last] = inside[first], inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(bounds, starts, side="right") - 1


def _running_sums(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return sums, down


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, from differences of one running sum. ``exact`` tells A-Z from a-z."""
    sums, down = _running_sums(data, _exact_values if exact else _values)
    return mixed((sums[ends] - sums[starts]) * down[starts])


def hash_bytes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place that has so many."""
    sums, down = _running_sums(data, _exact_values)
    return mixed((sums[size:] - sums[:-size]) * down[:max(0, len(data) - size + 1)])


def hash_grams(words: np.ndarray, rows: np.ndarray, *steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words at the given offsets from each word, and the places where
    all of them lie in one row. ``0, 1`` gives pairs and ``0, 2`` pairs with a gap."""
    n = len(words) - steps[-1]
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(rows[:n] == rows[steps[-1]:])
    total = np.full(len(at), len(steps) + 16 * steps[-1], np.uint64)
    for step in steps:
        total = total * GOLDEN + words[at + step]
    return mixed(total), at


def ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All whole numbers from each first, so many as its count, one after another."""
    return np.arange(counts.sum()) + np.repeat(firsts - (np.cumsum(counts) - counts), counts)
