"""Words of many texts at once, as 64-bit hashes.

A word is a run of characters other than the six ASCII white-space characters, with A-Z in lower
case. All texts of an Arrow batch are hashed together by numpy, straight from the column's buffer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(CHUNK_BYTES, 1 << int(n).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        _POWERS[size] = _powers(_BASE, size + 1), _powers(_BASE_INVERSE, size + 1)
    return _POWERS[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _hash_chunk(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in a buffer that cuts no word."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def _cuts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pieces of at most ``CHUNK_BYTES``, longer only where one word is longer."""
    at = 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data):
            spaces = np.flatnonzero(_SPACE[data[at:end]])
            if len(spaces):
                end = at + int(spaces[-1]) + 1
                break
            end = min(end + CHUNK_BYTES, len(data))
        yield at, end
        at = end


class Words:
    """The words of a batch of texts: ``hashes`` of all words, and ``bounds`` with the first word
    of each text (one more entry than texts). Null texts have no words."""

    def __init__(self, texts: pa.Array, positions: bool = False) -> None:
        text = pa.large_string()
        ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(text), ""), pa.scalar("", text),
                                            pa.scalar("\n", text))
        offsets = np.frombuffer(ended.buffers()[1], dtype=np.int64)[ended.offset:ended.offset + len(ended) + 1]
        raw = ended.buffers()[2]
        self.data = np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, np.uint8)
        hashes, starts, ends = [], [], []
        for a, b in _cuts(self.data):
            h, s, e = _hash_chunk(self.data[a:b])
            hashes.append(h)
            starts.append(s + a)
            if positions:
                ends.append(e + a)
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        self.ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        self.bounds = np.searchsorted(self.starts, offsets)

    def text_of(self, i: int) -> str:
        """Word number ``i`` as it stands in its text (needs ``positions``)."""
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")

    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.bounds)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each slice hold about ``most_bytes``; a longer
    single text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


class TokenRows:
    """What a model says about each distinct token, computed once per worker and kept between tasks."""

    MOST_TOKENS = 1_000_000

    def __init__(self) -> None:
        self.key, self.tokens = "", {}

    def of(self, key: str, words: Words, describe: Callable[[str], np.ndarray]) -> tuple[list[bytes], np.ndarray]:
        """One encoded row per distinct token of ``words``, and the row number of every token. ``key``
        names the model; another one starts afresh, as does a full store."""
        if self.key != key or len(self.tokens) > self.MOST_TOKENS:
            self.key, self.tokens = key, {}
        kinds, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        rows = []
        for token, at in zip(kinds.tolist(), first.tolist()):
            row = self.tokens.get(token)
            if row is None:
                row = self.tokens[token] = describe(words.text_of(at)).tobytes()
            rows.append(row)
        return rows, which
