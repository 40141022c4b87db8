"""A one-hash Bloom filter of fixed size, to drop rows that cannot match before a shuffle.

The filter never drops a row that has a partner.  Its size is a parameter and
does not grow with the keys; with more keys than bits it only passes more rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def bitmap(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The filter over a bigint column, by its low bits; nulls are left out.

    ``bits`` is a power of two.  At most ``bits / 32`` small rows reach the driver.
    """
    slot = F.col(column).bitwiseAND(F.lit(bits - 1))
    rows = (keys.where(F.col(column).isNotNull()).select(slot.alias("slot"))
            .groupBy(F.shiftright("slot", 5).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 AS int))")).alias("set"))
            .toPandas())
    out = np.zeros(bits // 32, dtype=np.uint32)
    out[rows["word"].to_numpy(np.int64)] = rows["set"].to_numpy(np.int64).astype(np.uint32)
    return out


def contains(filled: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the int64 or uint64 ``values`` may be among the keys."""
    slots = values.view(np.int64) & (len(filled) * 32 - 1)
    return (filled[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1 == 1
