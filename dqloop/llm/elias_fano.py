"""Monotone integers in little space (Elias-Fano), read in bulk."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, low_bytes: int | None = None) -> dict[str, np.ndarray]:
    """The arrays that hold rising ``values``: low bytes as they are, the rest in unary.

    Bit ``(value >> low bits) + i`` is set for the i-th value; ``ones`` counts
    the set bits before each word.
    """
    values = np.asarray(values, np.uint64)
    if low_bytes is None:
        mean = int(values[-1]) // len(values) if len(values) else 0
        low_bytes = min(4, mean.bit_length() // 8)
    high = (values >> np.uint64(8 * low_bytes)) + np.arange(len(values), dtype=np.uint64)
    bits = np.zeros(((int(high[-1]) if len(high) else 0) // 64 + 1) * 64, np.uint8)
    bits[high.astype(np.int64)] = 1
    words = np.packbits(bits, bitorder="little").view("<u8")
    ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
    return {"high": words, "ones": ones[:-1].astype(np.uint32), "low": values.view(np.uint8).reshape(-1, 8)[:, :low_bytes].copy()}


def access(arrays: dict[str, np.ndarray], index: np.ndarray) -> np.ndarray:
    """The values at the given places."""
    at = np.searchsorted(arrays["ones"], index.astype(np.uint32), "right") - 1
    word = arrays["high"][at]
    left = index - arrays["ones"][at]
    place = np.zeros(len(index), np.uint64)
    for width in (32, 16, 8, 4, 2, 1):  # halves the word that holds the bit
        ones = np.bitwise_count((word >> place) & np.uint64((1 << width) - 1))
        beyond = left >= ones
        left = left - np.where(beyond, ones, 0)
        place += np.where(beyond, np.uint64(width), np.uint64(0))
    out = at * 64 + place.astype(np.int64) - index
    for k in range(arrays["low"].shape[1] - 1, -1, -1):
        out = out << 8 | arrays["low"][index, k]
    return out
