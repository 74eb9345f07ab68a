"""A bitmap of 64-bit hashes, small enough to send to every task.

It answers "possibly present" or "surely absent", so it may only be used to skip
work whose result is checked exactly afterwards.  Its size is bounded whatever
the input: beyond that bound it lets more through, and results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 30


class Bitmap:
    """Bits set for the low bits of every hash."""

    def __init__(self, hashes: DataFrame, column: str):
        count = hashes.count()
        self.bits = min(MAX_BITS, 1 << max(16, (16 * count).bit_length()))
        place = F.col(column).bitwiseAND(F.lit(self.bits - 1))
        rows = (hashes.groupBy(F.shiftright(place, 6).alias("at"))
                .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("set")).toArrow())
        self.words = np.zeros(self.bits // 64, np.uint64)
        self.words[rows["at"].to_numpy()] = rows["set"].to_numpy().view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the unsigned hashes may be present."""
        place = hashes & np.uint64(self.bits - 1)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
