"""Static binary-fuse filters over 64-bit keys.

Each key owns three slots in neighbouring segments of a byte array, and the filter stores bytes such
that the three slots of a member XOR to its fingerprint. About 9 bits a key; members always pass, and
one other key in 256 does.
"""

from __future__ import annotations

import math

import numpy as np

from tidelake.llm.words import mix

_HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("starts", "<u4")])


def _slots(keys: np.ndarray, seed: int, segment: int, starts: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(keys ^ np.uint64(seed))
    first = ((hashes >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((hashes >> np.uint64(14)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (hashes & mask)
    return np.stack([first, second, third]).astype(np.int64), (mix(hashes) & np.uint64(255)).astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot that only this key still uses), or None if some keys never stand alone."""
    n = slots.shape[1]
    users, keys_xor = np.bincount(slots.ravel(), minlength=size), np.zeros(size, dtype=np.int64)
    for row in slots:
        np.bitwise_xor.at(keys_xor, row, np.arange(n))
    rounds, removed, alone = [], 0, np.flatnonzero(users == 1)
    while len(alone):
        keys, at = np.unique(keys_xor[alone], return_index=True)
        rounds.append((keys, alone[at]))
        removed += len(keys)
        for row in slots[:, keys]:
            np.subtract.at(users, row, 1)
            np.bitwise_xor.at(keys_xor, row, keys)
        touched = np.unique(slots[:, keys])
        alone = touched[users[touched] == 1]
    return rounds if removed == n else None


def build(keys: np.ndarray) -> bytes:
    """The filter of distinct 64-bit keys; an empty set gives an empty filter."""
    keys = np.unique(keys)
    n = len(keys)
    if not n:
        return b""
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25)) if n > 1 else 4
    spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    starts = max(1, math.ceil(n * spare / segment) - 2) * segment
    for seed in range(1, 1000):
        slots, prints = _slots(keys, seed, segment, starts)
        rounds = _peel(slots, starts + 2 * segment)
        if rounds is not None:
            table = np.zeros(starts + 2 * segment, dtype=np.uint8)
            for members, own in reversed(rounds):
                table[own] = 0
                table[own] = prints[members] ^ np.bitwise_xor.reduce(table[slots[:, members]], axis=0)
            return np.array([(seed, segment, starts)], _HEADER).tobytes() + table.tobytes()
    raise ValueError(f"no filter found for {n} keys")


def contains(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be a member."""
    if not data:
        return np.zeros(len(keys), dtype=bool)
    seed, segment, starts = (int(x) for x in np.frombuffer(data, _HEADER, 1)[0])
    table = np.frombuffer(data, np.uint8, offset=_HEADER.itemsize)
    slots, prints = _slots(keys, seed, segment, starts)
    return np.bitwise_xor.reduce(table[slots], axis=0) == prints
