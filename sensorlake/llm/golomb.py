"""Golomb-Rice coding of sorted 64-bit integers, vectorised.

The first value is stored as it is; of the others only the gaps between neighbours, each
as a quotient in unary and ``k`` low bits.  For random values, ``k`` near the logarithm of the mean gap makes the code
nearly as short as possible.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<IBQ")   # number of values, k, first value


def encode(values: np.ndarray) -> bytes:
    """Code of ascending uint64 ``values`` (repeats allowed)."""
    n = len(values)
    if n == 0:
        return HEADER.pack(0, 0, 0)
    gaps = np.diff(values, prepend=values[:1])
    k = int(np.log2(max(1.0, float(values[-1] - values[0]) / n)))
    quotients = (gaps >> np.uint64(k)).astype(np.int64)
    ends = np.cumsum(quotients + 1)
    unary = np.zeros(int(ends[-1]), np.uint8)
    unary[ends - 1] = 1
    low = (gaps[:, None] >> np.arange(k, dtype=np.uint64)[None, :]).astype(np.uint8) & 1
    return HEADER.pack(n, k, int(values[0])) + np.packbits(unary).tobytes() + np.packbits(low).tobytes()


def decode(code: bytes) -> np.ndarray:
    """The values that ``encode`` was given."""
    n, k, first = HEADER.unpack_from(code)
    if n == 0:
        return np.array([], np.uint64)
    low_bytes = (n * k + 7) // 8
    body = np.frombuffer(code, np.uint8, offset=HEADER.size)
    unary, low = body[:len(body) - low_bytes], body[len(body) - low_bytes:]
    ends = np.flatnonzero(np.unpackbits(unary))[:n]
    quotients = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    gaps = quotients << np.uint64(k)
    if k:
        bits = np.unpackbits(low, count=n * k).reshape(n, k).astype(np.uint64)
        gaps |= (bits << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64) + np.uint64(first)
