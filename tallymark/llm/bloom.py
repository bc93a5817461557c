"""A size-bounded Bloom filter for dropping most non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftrightunsigned

# One 64-bit word per key, within these limits. At the 32 MB cap, extra keys only raise the
# false-positive rate.
LEAST_WORDS = 2**16
MOST_WORDS = 2**22

# Each key sets three bits in one word, indexed by the key's 6-bit fields at these offsets.
_SHIFTS = (58, 52, 46)


@dataclass(frozen=True)
class BloomFilter:
    """Membership filter for 64-bit hashes, with no false negatives and few false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a hash column. ``table`` is read twice, so materialize it first."""
        n_words = min(max(1 << table.count().bit_length(), LEAST_WORDS), MOST_WORDS)
        key, one = col(column), lit(1).cast("long")
        positions = [
            shiftrightunsigned(key, shift).bitwiseAND(63).cast("int")
            for shift in _SHIFTS
        ]
        first, second, third = (
            call_function("shiftleft", one, position) for position in positions
        )
        bitmask = first.bitwiseOR(second).bitwiseOR(third)
        by_word = table.groupBy(key.bitwiseAND(n_words - 1).alias("word"))
        nonzero_words = by_word.agg(bit_or(bitmask).alias("bits")).toArrow()
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def accepted(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the signed 64-bit ``keys`` that may be in the filter."""
        words = self.words[keys & (len(self.words) - 1)]
        candidates = np.flatnonzero(words != 0)
        for shift in _SHIFTS:
            candidates = candidates[
                words[candidates] >> (keys[candidates] >> shift & 63) & 1 != 0
            ]
        return candidates
