"""A bounded membership filter that keeps rows without partners out of a shuffle.

The filter is a bitmap with a fixed upper size, built by a distributed OR. It only drops
values that are certainly absent, so an exact join must follow. When the key set outgrows
the bitmap, more rows pass; no match is ever lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 26


def bitmap_of(keys: DataFrame, column: str, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bitmap of a column of well-mixed 64-bit integers: 16 bits a key, ``max_bits`` (8 MB) at most."""
    bits = 1 << 16
    wanted = 16 * keys.count()
    while bits < min(wanted, max_bits):
        bits *= 2
    place = F.col(column).bitwiseAND(F.lit(bits - 1))
    one = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    rows = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(one).alias("bits")).toPandas()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint64)


def may_contain(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True where a value may be in the set; False is certain."""
    place = values.astype(np.uint64) & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
