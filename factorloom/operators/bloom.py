"""A Bloom filter on join keys, used to prefilter one side of a join before it is shuffled.

The filter is a table of 64-bit words (Putze, Sanders and Singler, 2007). All bits of a key fall
into one word, so ``bit_or`` builds it with partial aggregation, and one broadcast lookup tests it.
Its size is capped at the broadcast row limit. Excess keys only raise the false positive rate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

from factorloom.settings import MAX_BROADCAST_ROWS
from factorloom.sources.scratch import materialize

# This density gives a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_MAX_PROBES = 5


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter that hashes ``key`` to ``probes`` bits in one of ``size`` words."""

    key: Sequence[str]
    size: int
    probes: int
    words: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], n_keys: int | None = None
    ) -> BloomFilter:
        """Build a filter from the keys in ``df``. Pass an estimated ``n_keys`` to shrink it."""
        size = MAX_BROADCAST_ROWS.of(df.sparkSession)
        probes = _MAX_PROBES
        if n_keys:
            size = min(size, math.ceil(n_keys / _KEYS_PER_WORD))
            probes = min(probes, math.ceil(math.log(2) * 64 * size / n_keys))
        empty_filter = cls(key, size, probes)
        words = df.groupBy(empty_filter._word().alias("_word"))
        return replace(
            empty_filter, words=words.agg(bit_or(empty_filter._bits()).alias("_bits"))
        )

    def stored(self) -> BloomFilter:
        """Materialize the filter for reuse."""
        return replace(self, words=materialize(self.words))

    def may_match(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the filter, plus false positives. Key types must match."""
        return self._probe(df, "left_semi")

    def cannot_match(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that ``may_match`` excludes."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        has_bits = bitwise_not("_bits").bitwiseAND(self._bits()) == 0
        return df.join(
            broadcast(self.words), (self._word() == col("_word")) & has_bits, how
        )

    def _word(self) -> Column:
        return expr(f"shiftrightunsigned({self._hash()}, 32) % {self.size}")

    def _bits(self) -> Column:
        bit_offsets = (
            f"int(shiftright({self._hash()}, {6 * i}) & 63)" for i in range(self.probes)
        )
        return expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))

    def _hash(self) -> str:
        return f"xxhash64({', '.join(self.key)})"
