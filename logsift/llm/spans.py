"""Words of many texts at once, as spans and hashes over one array of bytes.

Texts stay in Arrow's own UTF-8 buffer; words are found by comparing byte
classes, and equal words by a polynomial hash of their bytes. This takes
tens of nanoseconds a byte where a regular expression in Python takes hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = (9, 10, 11, 12, 13, 32)

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
        block = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end last. Nulls count as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8), at - at[0]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """``[0, l0, l0 + l1, ...]``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``starts[i] .. starts[i] + lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _power(kind: str, n: int) -> np.ndarray:
    """Powers of the hash's base, or of its inverse, up to ``n``."""
    if len(_powers[kind]) <= n:
        step = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        factors = np.full(max(n, 1 << 20) + 1, step, np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return _powers[kind]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``x`` over the result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def rolling(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power("up", len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from ``starts`` to ``ends``; equal bytes have equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, at: np.ndarray, kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of each text, and how many words each text has.

    Words are runs of bytes other than ``BLANKS``. ``kinds`` may give a class
    per byte of ``data`` instead: 0 is blank, and a word ends where it changes.
    """
    if kinds is None:
        blank = np.zeros(256, np.uint8)
        blank[list(BLANKS)] = 1
        kinds = 1 - blank[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
    change[at] = True
    edges = np.flatnonzero(change)
    inside = kinds[edges[:-1]] != 0 if len(data) else np.zeros(0, bool)
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return starts, ends, np.diff(np.searchsorted(starts, at))


class Known:
    """Codes 0, 1, ... for hashes, in the order they are first seen."""

    def __init__(self) -> None:
        self.codes: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self.codes)

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each hash, and the places where those not seen before stand first, by code."""
        order = np.argsort(hashes)
        ordered = hashes[order]
        first = np.ones(len(hashes), bool)
        np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
        different = ordered[first].tolist()
        get, size = self.codes.get, len(self.codes)
        own = np.fromiter((get(h, -1) for h in different), np.int64, len(different))
        new = np.flatnonzero(own < 0)
        own[new] = np.arange(size, size + len(new))
        self.codes.update(zip((different[k] for k in new.tolist()), range(size, size + len(new))))
        out = np.empty(len(hashes), np.int64)
        out[order] = own[np.cumsum(first) - 1]
        return out, order[first][new]
