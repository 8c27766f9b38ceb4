"""A Bloom filter over 64-bit hashes, small enough to send to every task, for pre-filtering rows before a shuffle join.

Its size is capped at 32 MB. Exceeding its capacity only raises the false positive rate.
"""

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_BITS = 1 << 28

_PROBE_SHIFTS = (0, 18, 36)


class BloomFilter:
    def __init__(self, rows: DataFrame, hashes: Column, target_bits: int):
        self._bits = min(1 << max(target_bits.bit_length(), 6), MOST_BITS)
        nonzero_words = (
            rows.select(F.explode(F.array(*self._probes(hashes))).alias("bit"))
            .groupBy(F.expr("bit div 64 AS word"))
            .agg(F.expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
            .toArrow()
        )
        self._words = np.zeros(self._bits // 64, "<i8")
        self._words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that the filter might contain."""
        bitmap = self._words.view(np.uint8)
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit = (hashes >> shift) & (self._bits - 1)
            hits = np.flatnonzero((bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)
            indices, hashes = indices[hits], hashes[hits]
        return indices

    def passes(self, spark: SparkSession, hashes: Column) -> Column:
        """Return the membership test as a Column. Uses a scalar subquery, as a literal bitmap would print in plans."""
        words = spark.createDataFrame(pa.table({"words": [self._words]})).scalar()
        return reduce(
            and_,
            (
                F.getbit(words[F.shiftright(bit, 6)], bit % 64) == 1
                for bit in self._probes(hashes)
            ),
        )

    def _probes(self, hashes: Column) -> list[Column]:
        return [
            F.shiftrightunsigned(hashes, shift).bitwiseAND(self._bits - 1).cast("int")
            for shift in _PROBE_SHIFTS
        ]
