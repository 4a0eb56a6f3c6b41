"""Filter rows against a key set that may be too large to broadcast, without shuffling the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.sources.workspace import materialize_as_table

# Number of 64-bit words per filter. With ten million keys, the false positive rate is about 1 in 7.
FILTER_WORDS = 1 << 20


class KeyBloomFilter:
    """A fixed-size, single-hash Bloom filter over a DataFrame's keys. Null is treated as a regular value.

    Rows with the same key get the same result. If ``stored`` is true, the filter is materialized once and reused.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], *, stored: bool = True):
        key_hash = F.xxhash64(*keys)
        word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))
        bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
        bitmask = F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
        words = rows.groupBy(word_index.alias("filter_word")).agg(
            bitmask.alias("filter_bits")
        )
        self._words = F.broadcast(materialize_as_table(words) if stored else words)
        self._holds = (word_index == F.col("filter_word")) & (
            F.getbit("filter_bits", bit_index) == 1
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return rows.join(self._words, self._holds, "semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the rejected rows, whose keys are definitely not in the filter."""
        return rows.join(self._words, self._holds, "anti")
