"""A filter of fixed size for 64-bit hashes: a value that was added always passes, others rarely do."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24  # the filter takes 2**BITS bits, 2 MB, however many values are added


def build(values: DataFrame) -> np.ndarray:
    """The filter of the single long column of ``values``. It is gathered as one small row for each used byte."""
    value = F.col(values.columns[0])
    slot = F.shiftrightunsigned(value, 64 - BITS)
    bit = F.expr(f"shiftleft(1, cast(shiftrightunsigned(`{values.columns[0]}`, {64 - BITS}) & 7 as int))")
    used = values.groupBy(F.shiftright(slot, 3).alias("byte")).agg(F.bit_or(bit).alias("bits")).toPandas()
    found = np.zeros(1 << (BITS - 3), np.uint8)
    found[used["byte"].to_numpy(np.int64)] = used["bits"].to_numpy(np.uint8)
    return found


def passes(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = values >> np.uint64(64 - BITS)
    return ((found[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
