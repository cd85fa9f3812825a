"""Gear rolling hash and the cuts that content alone decides.

The hash of a position depends on the ``WINDOW`` bytes up to it and on nothing
else, so an insertion moves cuts near it and leaves the rest of the text cut as
before.
"""

from __future__ import annotations

import numpy as np
import xxhash

WINDOW = 16
#: One random 32-bit value per byte.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 7) for b in range(256)], dtype=np.uint32)
#: Bytes hashed at a time, so that a very long text needs little memory.
SLICE = 1 << 20


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The hash at each byte: the sum of ``GEAR[byte] << age`` over the window.

    The window is summed by doubling: a sum over 2m bytes is that over the last
    m bytes plus the shifted one that ended m bytes before.
    """
    out = np.empty(len(data), dtype=np.uint32)
    for at in range(0, len(data), SLICE):
        lead = min(at, WINDOW - 1)
        total, span = GEAR[data[at - lead:at + SLICE]], 1
        while span < WINDOW:
            longer = total.copy()
            longer[span:] += total[:-span] << np.uint32(span)
            total, span = longer, 2 * span
        out[at:at + SLICE] = total[lead:]
    return out >> np.uint32(WINDOW - 8)
