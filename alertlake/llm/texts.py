"""Numpy views of text columns in Arrow batches: bytes, words and 64-bit hashes.

Work on a whole batch at once keeps a Python object per row or per word out of
the hot path. A word is a run of UTF-8 bytes other than space, tab, newline,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 20  # text handled at once; one longer text is handled alone
PIECE_TEXTS = (1 << 12) - 1  # texts handled at once

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
    if lower:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_EXACT, _LOWER = _byte_codes(False), _byte_codes(True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse, each raised to 0 .. n-1 modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES
           ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, data, offsets) for consecutive runs of rows whose texts hold at
    most ``limit`` bytes together. ``data`` is their UTF-8 bytes joined; text k is
    ``data[offsets[k]:offsets[k + 1]]``. A null text is empty."""
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_binary())
    if not len(texts):
        return
    _, ends, raw = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        last = min(last, first + PIECE_TEXTS)
        yield batch.slice(first, last - first), raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


class Rolling:
    """Hashes of any byte ranges of ``data`` in constant time each. Ranges with equal
    bytes have equal hashes; with ``lower``, A-Z count as a-z."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER if lower else _EXACT)[data] * up[:-1], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes, by its start."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of the text that holds it."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    word = ~_BREAK[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | cut[1:-1]
    ends = word
    ends[:-1] &= ~word[1:] | cut[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, side="right") - 1


def grams(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive items with one owner, and that owner; the result
    for items i .. i+n-1 stands in order of i."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k:k + size]
    whole = owner[:size] == owner[n - 1:]
    return mix(total[whole]), owner[:size][whole]


def schema_with(df: DataFrame, **added: str) -> StructType:
    """The schema of ``df`` with further columns, by name and type."""
    return StructType([*df.schema.fields, *StructType.fromDDL(", ".join(f"`{k}` {v}" for k, v in added.items())).fields])
