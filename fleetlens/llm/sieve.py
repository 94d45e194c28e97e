"""A size-bounded Bloom filter that drops most non-matching rows of a join before the shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

_BITS_PER_HASH = 16
# The bitmap is serialised with every task, so it is capped at 32 MiB. Beyond that, more hashes raise the false
# positive rate but never cause false negatives.
_MAX_WORDS = 2**22


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over 64-bit hashes that sets one bit in ``words`` per hash."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Sieve":
        """Build a filter from a column of hashes. Scans the input twice."""
        words = np.zeros(
            min(df.count() * _BITS_PER_HASH // 64 + 1, _MAX_WORDS), np.int64
        )
        bits = df.selectExpr(
            f"pmod({column} >> 6, {len(words)}) AS word",
            f"1L << int({column} & 63) AS bit",
        )
        nonzero_words = bits.groupBy("word").agg({"bit": "bit_or"}).toArrow()
        words[nonzero_words.column(0).to_numpy()] = nonzero_words.column(1).to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        return self.words[(hashes >> 6) % len(self.words)] >> (hashes & 63) & 1 == 1


MATCH_ALL = Sieve(np.array([-1], np.int64))
