"""A bitmap of fixed size that lets a scan skip most rows a later join would drop."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26  # 8 MB, whatever the number of keys


def sieve(keys: DataFrame, bits: int = BITS) -> Broadcast:
    """Broadcast bitmap of the lowest ``bits`` bits of the 64-bit integers in the only column of ``keys``.

    The words of the bitmap are put together by a distributed aggregate, so
    at most ``2 ** (bits - 6)`` of them reach the driver.  With very many keys
    it fills up and lets more rows pass, never fewer.
    """
    key = F.col(keys.columns[0]).bitwiseAND((1 << bits) - 1)
    words = keys.select(F.shiftright(key, 6).alias("word"), F.expr("1L").alias("one"), key.bitwiseAND(63).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("mask")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("mask").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` may be among those of the sieve."""
    low = keys.view(np.int64) & ((len(bitmap) << 6) - 1)
    return (bitmap[low >> 6] >> (low & 63)) & 1 == 1
