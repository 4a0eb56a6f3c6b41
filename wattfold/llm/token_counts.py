"""Exact token counting with a two-tier cache of pre-token lengths, without shuffling pre-tokens.

A text's token count is the sum over its pre-tokens, most of which are frequent. Their lengths are
broadcast in a compact hash table. Each worker caches the other pre-tokens it sees in a larger table,
and the tokenizer runs only on a miss in both tiers. Caching affects performance but never the counts.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.llm.pretokens import KEY_WORDS, PreTokens, Vocabulary
from wattfold.llm.scratch import ScratchTables
from wattfold.llm.slot_table import DirectMappedCache, group_keys
from wattfold.llm.text import sanitize_text
from wattfold.llm.workers import prepare_workers

# At 25 bytes per slot, the broadcast table takes 6.5 MB and each worker's cache takes 52 MB.
TABLE_BITS, CACHE_BITS = 18, 21
# One task's majority-vote sketch: the candidate pre-token in each slot and its vote margin.
SKETCH_SCHEMA = "keys binary, votes binary"
SKETCHES_PER_MERGE = 16


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    table_bits: int = TABLE_BITS,
    cache_bits: int = CACHE_BITS,
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of ``text`` according to the tokenizer file's library.

    No BOS, EOS or other special tokens are added, and special-token strings in the text follow the library's
    default handling. Null and empty texts have zero tokens, and long texts are not truncated.
    Duplicate rows are preserved, and empty input returns no rows. The input is scanned twice; for a single
    pass, reuse a :class:`TokenCounter` fitted on a sample or on an earlier corpus.
    """
    counter = TokenCounter.fit(
        docs, tokenizer_path, table_bits=table_bits, cache_bits=cache_bits
    )
    return docs.withColumn("n_tokens", counter.column(docs.sparkSession, "text"))


class TokenCounter:
    """Exact token counter for any text, backed by a vocabulary and a lookup table of frequent pre-token lengths."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        frequent_lengths: DirectMappedCache,
        cache_bits: int = CACHE_BITS,
    ):
        self.vocabulary = vocabulary
        self._frequent = frequent_lengths
        self._cache_bits = cache_bits

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        *,
        table_bits: int = TABLE_BITS,
        cache_bits: int = CACHE_BITS,
    ) -> "TokenCounter":
        """Scan all of ``text`` for frequent pre-tokens, keeping at most one in each of ``2**table_bits`` slots."""
        vocabulary = Vocabulary(tokenizer_path)
        keys = _find_frequent_keys(docs, vocabulary, table_bits)
        return cls(
            vocabulary, _build_slot_table(keys, vocabulary, table_bits), cache_bits
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the frequent pre-tokens to a new Parquet table so later jobs scan their input only once."""
        keys = pa.array(_keys_to_bytes(self._frequent.items()[0]), pa.binary())
        spark.createDataFrame(pa.table({"key": keys})).write.parquet(path)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        tokenizer_path: str,
        *,
        table_bits: int = TABLE_BITS,
        cache_bits: int = CACHE_BITS,
    ) -> "TokenCounter":
        """Load a counter written by :meth:`save`. Pre-tokens are re-encoded, so counts are exact for any tokenizer."""
        vocabulary = Vocabulary(tokenizer_path)
        saved_keys = spark.read.parquet(path).toArrow()["key"]
        return cls(
            vocabulary,
            _build_slot_table(
                _keys_from_bytes(b"".join(saved_keys.to_pylist())),
                vocabulary,
                table_bits,
            ),
            cache_bits,
        )

    def column(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a column with the token count of the full text. Null is treated as an empty string."""
        prepare_workers(spark)
        broadcast_counter = spark.sparkContext.broadcast(
            TokenCounter(self.vocabulary, self._frequent, self._cache_bits)
        )

        @F.arrow_udf("long")
        def count_by_lookup(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_counter.value.count(texts))

        return count_by_lookup(sanitize_text(text))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text of a batch. Runs inside a Spark task."""
        first_pretokens, other_pretokens, end_offsets = self.vocabulary.cut(texts)
        lengths = np.zeros(len(other_pretokens.starts) + 1, np.int64)
        has_key = other_pretokens.have_keys()
        lengths[1:][has_key] = self._look_up(other_pretokens.take(has_key))
        lengths[1:][~has_key] = self.vocabulary.lengths(
            other_pretokens.take(~has_key).spellings(), after_space=True
        )
        return self.vocabulary.lengths(first_pretokens.spellings()) + np.diff(
            np.cumsum(lengths)[end_offsets], prepend=0
        )

    @cached_property
    def _cache(self) -> DirectMappedCache:
        """Worker-local cache. It persists across tasks because each worker reuses its copy of the broadcast."""
        return DirectMappedCache(self._cache_bits)

    def _look_up(self, pretokens: PreTokens) -> np.ndarray:
        keys = pretokens.keys()
        lengths = self._frequent.get(keys)
        table_misses = np.flatnonzero(lengths == 0)
        lengths[table_misses] = self._cache.get(keys.take(table_misses, axis=0))
        cache_misses = table_misses[lengths[table_misses] == 0]
        unique_idx, group_ids = group_keys(keys.take(cache_misses, axis=0))
        new_lengths = self.vocabulary.lengths(
            pretokens.take(cache_misses[unique_idx]).spellings(), after_space=True
        )
        self._cache.put(keys.take(cache_misses[unique_idx], axis=0), new_lengths)
        lengths[cache_misses] = new_lengths[group_ids]
        return lengths


def _build_slot_table(
    keys: np.ndarray, vocabulary: Vocabulary, bits: int
) -> DirectMappedCache:
    table = DirectMappedCache(bits)
    table.put(
        keys,
        vocabulary.lengths(
            [key[: key[-1]] for key in _keys_to_bytes(keys)], after_space=True
        ),
    )
    return table


def _find_frequent_keys(
    docs: DataFrame, vocabulary: Vocabulary, bits: int
) -> np.ndarray:
    """Find frequent keys by building a fixed-size majority-vote sketch per task and tree-reducing the sketches."""
    prepare_workers(docs.sparkSession)
    scratch = ScratchTables(docs.sparkSession)
    sketch_fn = partial(_build_sketch, vocabulary=vocabulary, bits=bits)
    sketches = scratch.store(
        docs.select(sanitize_text("text").alias("text")).mapInArrow(
            sketch_fn, SKETCH_SCHEMA
        )
    )
    while (num_sketches := sketches.count()) > 1:
        merged = sketches.coalesce(ceil(num_sketches / SKETCHES_PER_MERGE)).mapInArrow(
            partial(_merge_sketches, bits=bits), SKETCH_SCHEMA
        )
        sketches, previous_sketches = scratch.store(merged), sketches
        scratch.release(previous_sketches)
    keys = b"".join(keys for (keys,) in sketches.select("keys").collect())
    scratch.release(sketches)
    return _keys_from_bytes(keys)


def _build_sketch(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, bits: int
) -> Iterator[pa.RecordBatch]:
    sketch = DirectMappedCache(bits, np.int64)
    for batch in batches:
        pretokens = vocabulary.cut(batch["text"])[1]
        keys = pretokens.take(pretokens.have_keys()).keys()
        sketch.vote(keys, np.ones(len(keys)))
    yield _serialize_sketch(sketch)


def _merge_sketches(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    merged_sketch = DirectMappedCache(bits, np.int64)
    for batch in batches:
        for sketch in batch.to_pylist():
            merged_sketch.vote(
                _keys_from_bytes(sketch["keys"]),
                np.frombuffer(sketch["votes"], np.int64),
            )
    yield _serialize_sketch(merged_sketch)


def _serialize_sketch(sketch: DirectMappedCache) -> pa.RecordBatch:
    return pa.record_batch(
        [[array.tobytes()] for array in sketch.items()], ["keys", "votes"]
    )


def _keys_to_bytes(keys: np.ndarray) -> list[bytes]:
    return keys.view(f"V{8 * KEY_WORDS}").ravel().tolist()


def _keys_from_bytes(buffer: bytes) -> np.ndarray:
    return np.frombuffer(buffer, np.uint64).reshape(-1, KEY_WORDS)
