"""A bit map of fixed size that tells which keys a table cannot hold."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def may_hold(keys: DataFrame) -> Callable[[Column], Column]:
    """Condition that is true for every key in ``keys`` (one column) and false for most others.

    It needs 2 MB whatever the number of keys, so it can be sent to all tasks. Rows that
    fail it need not be shuffled for a join with ``keys``.
    """
    bit = F.pmod(F.xxhash64(F.col(keys.columns[0]).cast("long")), F.lit(BITS)) + 1
    placed = keys.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("place"))
    bits = np.zeros(BITS // 8, np.uint8)
    for row in placed.groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")).collect():
        bits[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def there(place: pd.Series) -> pd.Series:
        at = place.to_numpy(np.int64)
        return pd.Series((shared.value[(at >> 3)] >> (at & 7)) & 1 == 1)

    def test(column: Column) -> Column:
        return there(F.pmod(F.xxhash64(column.cast("long")), F.lit(BITS)))

    return test
