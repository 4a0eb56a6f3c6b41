"""Store a corpus as numbered blocks of documents, each small enough to fit in one task's memory.

Operators that need corpus-wide counts shuffle each block's distinct keys, then cogroup the results
with the block. This pre-aggregates even the most frequent keys within a block before any shuffle.
Blocks are materialized, so their IDs remain stable when an executor is lost.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wattfold.llm.arrays import factorize, pack, unpack
from wattfold.llm.packets import PACKET_SCHEMA, Route
from wattfold.llm.scratch import ScratchTables
from wattfold.llm.text import sanitize_text
from wattfold.llm.workers import prepare_workers

BLOCK_FIELDS = pa.schema(
    {
        "block": pa.int64(),
        "weight": pa.int64(),
        "guest_weight": pa.int64(),
        "docs": pa.binary(),
        "words": pa.binary(),
    }
)
# Target block size, roughly one million words.
BLOCK_BYTES = 6 * 1024 * 1024
# Per-document overhead added to the text size, so that blocks of empty documents are also bounded.
ROW_BYTES = 32


class Block(NamedTuple):
    """A batch of documents, ASCII-lowercased and tokenized on ASCII whitespace."""

    number: int
    # All document columns except the text.
    docs: pa.Table
    # A 64-bit hash of each distinct word.
    vocabulary: np.ndarray
    # The words of all documents in order, encoded as vocabulary indices.
    stream: np.ndarray
    # The number of words in each document.
    lengths: np.ndarray


class Blocks:
    """Documents with ``text`` and small metadata columns, grouped into blocks. No document spans blocks.

    ``guests`` optionally names a boolean column. Documents flagged by it do not affect the number
    of buckets unless their total size exceeds that of the other documents.
    """

    def __init__(
        self,
        docs: DataFrame,
        scratch: ScratchTables,
        block_bytes: int = BLOCK_BYTES,
        guests: str | None = None,
    ):
        prepare_workers(docs.sparkSession)
        build_blocks = partial(_build_blocks, block_bytes=block_bytes, guests=guests)
        blocks_df = docs.withColumn("text", sanitize_text("text")).mapInArrow(
            build_blocks, from_arrow_schema(BLOCK_FIELDS)
        )
        self.table = scratch.store(blocks_df)
        totals = self.table.agg(
            F.count("*"), F.sum("weight"), F.sum("guest_weight")
        ).first()
        num_blocks, total_bytes, flagged_bytes = (total or 0 for total in totals)
        # Use one key bucket per full block, so each bucket holds about one to two blocks of data.
        num_buckets = ceil((total_bytes - flagged_bytes) / block_bytes) or 1
        while total_bytes > 2 * num_buckets * block_bytes:
            num_buckets *= 2
        self.outward = Route(num_buckets)
        self.homeward = Route(num_blocks)

    def ask(self, func: Callable[[Block], pa.Table]) -> DataFrame:
        """Apply ``func`` to each block and return the resulting packets."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from func(_deserialize_block(row)).to_batches()

        return self.table.mapInArrow(map_blocks, PACKET_SCHEMA)

    def meet(
        self,
        packets_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup each block with the packets addressed to it and apply ``func`` to each group."""

        def process_group(block: pa.Table, packets: pa.Table) -> pa.Table:
            return func(_deserialize_block(*block.to_pylist()), packets)

        return (
            self.table.groupBy("block")
            .cogroup(packets_df.groupBy("address"))
            .applyInArrow(process_group, schema)
        )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, guests: str | None
) -> Iterator[pa.RecordBatch]:
    for block_id, slices in enumerate(
        _group_batches_by_size(batches, block_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        docs = pa.concat_batches(slices)
        row_sizes = _estimate_row_bytes(docs)
        metadata = docs.drop_columns("text")
        flagged_bytes = (
            row_sizes @ docs[guests].to_numpy(zero_copy_only=False) if guests else 0
        )
        ipc_stream = (
            metadata.schema.serialize().to_pybytes() + metadata.serialize().to_pybytes()
        )
        block_row = (
            block_id,
            row_sizes.sum(),
            flagged_bytes,
            ipc_stream,
            pack(*_hash_words(docs["text"])),
        )
        yield pa.record_batch([[value] for value in block_row], BLOCK_FIELDS)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts into a block's vocabulary, stream and lengths. The vocabulary is sorted to compress better."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_non_empty).dictionary_encode()
    distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    ).view(np.int64)
    first_indices, inverse = factorize(hashes)
    lengths = np.bincount(
        pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy(),
        minlength=len(texts),
    )
    return hashes[first_indices], inverse[words.indices.to_numpy()], lengths


def _group_batches_by_size(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    slices, buffered_bytes = [], 0
    for batch in batches:
        while len(batch):
            cumulative_bytes = buffered_bytes + np.cumsum(_estimate_row_bytes(batch))
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, block_bytes)) + 1, len(batch)
            )
            slices.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            buffered_bytes = cumulative_bytes[num_rows - 1]
            if buffered_bytes >= block_bytes:
                yield slices
                slices, buffered_bytes = [], 0
    if slices:
        yield slices


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES


def _deserialize_block(row: dict) -> Block:
    return Block(
        row["block"], pa.ipc.open_stream(row["docs"]).read_all(), *unpack(row["words"])
    )
