"""Vectorised benchmark-record construction for Arrow batches.

The generator state is a 128-bit number held as eight 16-bit limbs in uint64 arrays, so
a batch of records is built with a few dozen numpy operations instead of a Python loop:
state j of a batch is A_j * X_first + C_j (mod 2^128), where (A_j, C_j) are the jump
coefficients for j steps, computed once per process.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_LIMBS = 8
_MASK16 = np.uint64(0xFFFF)
_HEX = np.frombuffer(b"0123456789ABCDEF", dtype=np.uint8)


def _to_limbs(values: list[int]) -> np.ndarray:
    """(8, n) array of 16-bit limbs, least significant first."""
    out = np.empty((_LIMBS, len(values)), dtype=np.uint64)
    for i in range(_LIMBS):
        out[i] = [(v >> (16 * i)) & 0xFFFF for v in values]
    return out


@lru_cache(maxsize=4)
def jump_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Limbs of (A_j, C_j) for j = 0 .. size-1."""
    from lathe.operators.generate import LCG_INCREMENT, LCG_MULTIPLIER

    mask = (1 << 128) - 1
    a, c = [1], [0]
    for _ in range(size - 1):
        a.append((a[-1] * LCG_MULTIPLIER) & mask)
        c.append((c[-1] * LCG_MULTIPLIER + LCG_INCREMENT) & mask)
    return _to_limbs(a), _to_limbs(c)


def states(first_state: int, count: int) -> np.ndarray:
    """Limbs (8, count) of the states first_state, f(first_state), ... of the generator."""
    a, c = jump_table(max(4096, 1 << max(count - 1, 0).bit_length()))
    a, c = a[:, :count], c[:, :count]
    x = [(first_state >> (16 * i)) & 0xFFFF for i in range(_LIMBS)]
    acc = [np.zeros(count, dtype=np.uint64) for _ in range(_LIMBS)]
    for i in range(_LIMBS):
        for j in range(_LIMBS - i):
            if x[j]:
                acc[i + j] += a[i] * np.uint64(x[j])
    out = np.empty((_LIMBS, count), dtype=np.uint64)
    carry = np.zeros(count, dtype=np.uint64)
    for k in range(_LIMBS):
        v = acc[k] + c[k] + carry
        out[k] = v & _MASK16
        carry = v >> np.uint64(16)
    return out


def _hex_digits(values: np.ndarray, digits: int) -> np.ndarray:
    """(n, digits) ASCII upper-case hex of non-negative int64 values, most significant first."""
    v = values.astype(np.uint64)
    shifts = np.arange(digits - 1, -1, -1, dtype=np.uint64) * np.uint64(4)
    nib = (v[:, None] >> shifts[None, :]) & np.uint64(0xF) if digits <= 16 else None
    if nib is None:
        pad = np.full((len(v), digits - 16), ord("0"), dtype=np.uint8)
        return np.hstack([pad, _hex_digits(values, 16)])
    return _HEX[nib.astype(np.intp)]


def _low_nibbles(limbs: np.ndarray, count: int) -> np.ndarray:
    """(n, count) nibbles of the lowest 4*count bits, most significant first."""
    cols = []
    for d in range(count - 1, -1, -1):
        limb = limbs[d // 4]
        cols.append((limb >> np.uint64(4 * (d % 4))) & np.uint64(0xF))
    return np.stack(cols, axis=1)


def binary_block(rows: np.ndarray, limbs: np.ndarray) -> np.ndarray:
    """(n, 100) bytes of binary records: top ten state bytes, 00 11, hex row id,
    88 99 AA BB, the last 12 hex digits of the state each four times, CC DD EE FF."""
    n = len(rows)
    out = np.empty((n, 100), dtype=np.uint8)
    for b in range(10):
        limb = limbs[7 - b // 2]
        out[:, b] = ((limb >> np.uint64(8)) if b % 2 == 0 else limb) & np.uint64(0xFF)
    out[:, 10:12] = [0x00, 0x11]
    out[:, 12:44] = _hex_digits(rows, 32)
    out[:, 44:48] = [0x88, 0x99, 0xAA, 0xBB]
    out[:, 48:96] = np.repeat(_HEX[_low_nibbles(limbs, 12).astype(np.intp)], 4, axis=1)
    out[:, 96:100] = [0xCC, 0xDD, 0xEE, 0xFF]
    return out


def ascii_block(rows: np.ndarray, limbs: np.ndarray) -> np.ndarray:
    """(n, 100) bytes of printable records: ten base-95 key digits (eight from the high
    64 bits, two from the low 64 bits, least significant first, plus 32), two spaces, the
    hex row id, two spaces, the last 13 hex digits of the state each four times, CR LF."""
    n = len(rows)
    high = np.zeros(n, dtype=np.uint64)
    low = np.zeros(n, dtype=np.uint64)
    for k in range(4):
        high |= limbs[4 + k] << np.uint64(16 * k)
        low |= limbs[k] << np.uint64(16 * k)
    out = np.empty((n, 100), dtype=np.uint8)
    for d in range(8):
        out[:, d] = (high % np.uint64(95) + np.uint64(32)).astype(np.uint8)
        high //= np.uint64(95)
    for d in range(8, 10):
        out[:, d] = (low % np.uint64(95) + np.uint64(32)).astype(np.uint8)
        low //= np.uint64(95)
    out[:, 10:12] = ord(" ")
    out[:, 12:44] = _hex_digits(rows, 32)
    out[:, 44:46] = ord(" ")
    out[:, 46:98] = np.repeat(_HEX[_low_nibbles(limbs, 13).astype(np.intp)], 4, axis=1)
    out[:, 98:100] = [0x0D, 0x0A]
    return out
