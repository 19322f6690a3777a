"""A Bloom filter of at most 64 MiB, built by Spark and probed within tasks.

It only prefilters rows that cannot match in a join. Too many values raise the false positive rate, but there are
never false negatives.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike, as_column

WORDS_PER_VALUE, MAX_WORD_BITS = 16, 23
# The hash's top bits select a 64-bit word, and the six bits at each of these offsets select one bit to set in it.
HASH_BIT_SHIFTS = (17, 23, 29, 35)


class BloomFilter:
    """A Bloom filter over a column of 64-bit hashes. Only its non-zero words are serialized and sent to tasks."""

    def __init__(self, rows: DataFrame, hash_column: ColumnLike):
        self._word_bits = min(
            (WORDS_PER_VALUE * rows.count() + 1).bit_length(), MAX_WORD_BITS
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in HASH_BIT_SHIFTS
        )
        words = (
            rows.select(as_column(hash_column).alias("hash"))
            .groupBy(
                F.shiftrightunsigned("hash", 64 - self._word_bits)
                .cast("int")
                .alias("place")
            )
            .agg(F.bit_or(F.expr(bitmask_sql)).alias("word"))
            .toArrow()
        )
        self._places = words["place"].to_numpy()
        self._words = words["word"].to_numpy()

    def prober(self) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that returns the indices of the hashes that may be in the set."""
        table = np.zeros(2**self._word_bits, np.int64)
        table[self._places] = self._words
        is_nonzero = table != 0

        def probe(hashes: np.ndarray) -> np.ndarray:
            word_indices = (hashes.view(np.uint64) >> (64 - self._word_bits)).view(
                np.int64
            )
            candidates = np.flatnonzero(is_nonzero[word_indices])
            words, hashes = (
                table[word_indices[candidates]],
                hashes.view(np.int64)[candidates],
            )
            return candidates[
                np.bitwise_and.reduce(
                    [words >> (hashes >> shift & 63) for shift in HASH_BIT_SHIFTS]
                )
                & 1
                == 1
            ]

        return probe
