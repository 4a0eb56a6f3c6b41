"""Encode texts by concatenating the cached token IDs of their words."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 64 * 1024 * 1024
# Encode cache misses in batches, since Python lists of IDs use ten times as much memory as arrays.
WORDS_PER_CALL = 4096


def encode_by_word(
    texts: pa.ListArray, encode_distinct: Callable[[pa.StringArray], pa.ListArray]
) -> pa.ListArray:
    """Return the token IDs for texts given as word lists, encoding each distinct word once."""
    words = texts.flatten().dictionary_encode()
    token_ids = encode_distinct(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(texts.offsets), token_ids.values
    )


class WordCache:
    """Per-word token ID cache for tokenizers whose tokens never span word boundaries.

    When full, the cache evicts its newest half, since frequent words tend to appear first. Eviction
    affects performance but never the token IDs.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[list[int]]],
        capacity: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], TOKEN_IDS_TYPE)}
        )

    def look_up(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token IDs for each word, encoding any cache misses. The words must be distinct."""
        if self._known.nbytes > self._capacity:
            self._known = self._known.slice(0, len(self._known) // 2)
        # Keep the hash table small by building it on the requested words and probing with the larger cache.
        request_indices = (
            pc.index_in(self._known["word"], value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(words.take(misses))
        return self._known["ids"].take(cache_indices)

    def _learn(self, words: pa.StringArray) -> None:
        batches = [self._known]
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = words.slice(start, WORDS_PER_CALL)
            token_ids = self._encode_words(
                chunk.to_numpy(zero_copy_only=False).tolist()
            )
            batches.append(
                pa.record_batch(
                    {"word": chunk, "ids": pa.array(token_ids, TOKEN_IDS_TYPE)}
                )
            )
        self._known = pa.concat_batches(batches)
