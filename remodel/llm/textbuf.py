"""Array views of Arrow text columns: byte slices, span hashes, word and line bounds.

The operators that look at every byte of a collection work on whole slices of
an Arrow batch at once instead of looping over documents. A slice holds about
``SLICE_BYTES`` of text (one longer document makes a longer slice), so a task
needs a few hundred megabytes at most whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_PRIME = (1 << 31) - 1
_PRIME_BASE = 0x2545F491
_PRIME_INVERSE = pow(_PRIME_BASE, -1, _PRIME)


@dataclass
class Slice:
    """Consecutive documents: their bytes, and where each document begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, k: int) -> str:
        return self.data[self.bounds[k]:self.bounds[k + 1]].tobytes().decode("utf-8", "replace")


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices; a null counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        end = min(end, n)
        yield Slice(at, raw[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
        at = end


def _prime_powers(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo the prime, by doubling the part that is known."""
    out = np.ones(size, np.uint32)
    known = 1
    while known < size:
        step = np.uint64(pow(base, known, _PRIME))
        more = min(known, size - known)
        out[known:known + more] = out[:more].astype(np.uint64) * step % np.uint64(_PRIME)
        known += more
    return out


@lru_cache(maxsize=2)  # one for common slices, one for longer texts
def _powers(size: int) -> tuple[np.ndarray, ...]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return *out, _prime_powers(_PRIME_BASE, size), _prime_powers(_PRIME_INVERSE, size)


def _powers_for(n: int) -> tuple[np.ndarray, ...]:
    return _powers(max(2 * SLICE_BYTES, 1 << int(n).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums, from which any span's hash follows in one step.

    One is modulo 2 ** 64, where some repetitive texts agree whatever the base;
    the other is modulo a prime, which tells those apart.
    """
    power, _, prime_power, _ = _powers_for(len(data) + 1)
    wide = data.astype(np.uint64) + np.uint64(1)
    sums, prime_sums = np.zeros(len(data) + 1, np.uint64), np.zeros(len(data) + 1, np.uint64)
    np.cumsum(wide * power[:len(data)], out=sums[1:])
    np.cumsum(wide * prime_power[:len(data)] % np.uint64(_PRIME), out=prime_sums[1:])
    return sums, prime_sums


def span_hashes(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit keys of byte spans; equal spans have equal keys wherever they stand."""
    wide, prime = sums
    _, inverse, _, prime_inverse = _powers_for(len(wide))
    second = (prime[ends] - prime[starts]) % np.uint64(_PRIME) * prime_inverse[starts] % np.uint64(_PRIME)
    first = (wide[ends] - wide[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)
    return mix(first ^ mix(second + np.uint64(1)))


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the different byte spans: each span's number, and the first span with each number.

    Spans are grouped by hash and then compared byte by byte, so two different
    spans never share a number.
    """
    keys = span_hashes(prefix_sums(data), starts, ends)
    size = ends - starts
    while True:
        code, found = pd.factorize(keys)
        place = np.empty(len(found), np.int64)
        place[code[::-1]] = np.arange(len(code))[::-1]
        other = place[code]
        same = size == size[other]
        checked = np.flatnonzero(same & (other != np.arange(len(code))) & (size > 0))
        if len(checked):
            length = size[checked]
            equal = data[ranges(starts[checked], length)] == data[ranges(starts[other[checked]], length)]
            same[checked] = np.logical_and.reduceat(equal, np.cumsum(length) - length)
        if same.all():
            return code, place
        # spans that only share a hash with the first of their group form a group of their own
        keys = np.where(same, keys, mix(keys + np.uint64(1)))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def words(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of non-blank characters, and the words before each document."""
    solid = ~_SPACE[s.data]
    edge = np.zeros(len(solid) + 1, bool)
    edge[s.bounds[:-1]] = True
    edge[-1] = True
    before = np.zeros(len(solid), bool)
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.zeros(len(solid), bool)
    after[:-1] = solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, s.bounds)


def lines(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, and the lines before each document; a document has one at least."""
    breaks = np.flatnonzero(s.data == 10)
    starts = np.sort(np.concatenate([s.bounds[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([s.bounds[1:], breaks]), kind="stable")
    per_doc = np.diff(np.searchsorted(breaks, s.bounds)) + 1
    return starts, ends, np.concatenate([[0], np.cumsum(per_doc)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many spans, one span after the other."""
    total = int(lengths.sum())
    begin = np.cumsum(lengths) - lengths
    return np.repeat(starts - begin, lengths) + np.arange(total)
