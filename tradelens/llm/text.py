"""Vectorised byte and word handling for Arrow batches of texts.

Tasks see a partition as Arrow batches. ``blocks`` cuts them into pieces of a few
megabytes, so that the working arrays stay small whatever the batch size; a single
longer text still forms one piece. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_RNG = np.random.default_rng(20240229)
BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Block:
    """Some rows with their texts as one byte array; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, rows: pa.RecordBatch, column: str = "text", lower: bool = False) -> None:
        self.rows = rows
        text = rows.column(column).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
        values = text.buffers()[2]
        data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        if lower:
            self.data = LOWER[self.data]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def texts(self) -> list[bytes]:
        data, offsets = self.data.tobytes(), self.offsets.tolist()
        return [data[a:b] for a, b in zip(offsets, offsets[1:])]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", lower: bool = False) -> Iterator[Block]:
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
        del sizes
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, side="right")) - 1)
            yield Block(batch.slice(at, to - at), column, lower)
            at = to


class Words:
    """Maximal runs of bytes other than space and tab to carriage return.

    Word j spans ``starts[j]:ends[j]``; text i has words ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, block: Block) -> None:
        data, offsets = block.data, block.offsets
        inside = IN_WORD[data]
        full = offsets[:-1][np.diff(offsets) > 0]
        before = np.zeros(len(data), dtype=bool)
        before[1:] = inside[:-1]
        before[full] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data), dtype=bool)
        after[:-1] = inside[1:]
        after[full[1:] - 1] = False
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.data = data

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.starts, self.ends)


def runs(h: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive values; entry i covers ``h[i : i + length]``."""
    if len(h) < length:
        return np.zeros(0, dtype=np.uint64)
    n = len(h) - length + 1
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out *= np.uint64(_BASE)
        out += h[k : k + n]
    return mixed(out)


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return np.ascontiguousarray(h).view(np.int64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span of ``data``."""
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power(_BASE, n), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, n + 1)[starts])


def lowest(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, as many as there are full windows."""
    have = 1
    while have < width and len(h):
        step = min(have, width - have)
        h = np.minimum(h[:-step], h[step:]) if len(h) > step else h[:0]
        have += step
    return h


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in a row, and the row that each belongs to; a null list is empty."""
    sizes = np.array([0 if n is None else n for n in pc.list_value_length(column).to_pylist()], dtype=np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), sizes)


def found(rows: np.ndarray, values: np.ndarray, among_rows: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values stand among the values given for the same row."""
    key = lambda row, value: value.view(np.uint64) ^ mixed(row.astype(np.uint64))
    return np.isin(key(rows, values), key(among_rows, among))


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the spans."""
    depth = np.zeros(size + 1, dtype=np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0
