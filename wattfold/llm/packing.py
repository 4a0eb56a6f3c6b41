"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each partition keeps a fixed number of windows (bins) open. A piece goes to the window with the
tightest fit; if it fits none and the limit is reached, the fullest window is closed. Only the windows
still open at the end are shuffled: leftovers from adjacent partitions are repacked together using
best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from math import inf
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattfold.llm.scratch import store
from wattfold.llm.text import sanitize_text
from wattfold.llm.text_encoder import TextEncoder
from wattfold.llm.workers import prepare_workers

PIECE_FIELDS = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)
ID_TYPE = np.dtype("<u4")
# A sequence id stores the partition id above a counter of this many bits.
# Repacked leftovers use the upper half of the counter range.
SEQUENCE_BITS = 32
PARTITIONS_PER_MERGE = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 4096,
    open_windows: int = 128
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` to each document and pack into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within its ``doc_tokens``, ``ids``
    (little-endian uint32), ``sequence_id`` (unique but not consecutive) and ``offset`` (contiguous
    from 0). Only documents longer than a sequence are split. A null text is treated as empty and yields
    only ``end_id``. Rows with null or duplicate ids are still packed, extra columns are ignored, and
    empty input produces no rows. Ties between windows go to the least recently filled one.
    Which pieces share a sequence depends on how the input is partitioned.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be at least 1")
    spark = docs.sparkSession
    prepare_workers(spark)
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))
    pack = partial(
        _pack_partition,
        encoder=encoder,
        end_id=end_id,
        capacity=capacity,
        open_windows=open_windows,
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    pieces = store(texts.mapInArrow(pack, from_arrow_schema(PIECE_FIELDS)))
    partition_group = F.floor(
        F.shiftright("sequence_id", SEQUENCE_BITS) / PARTITIONS_PER_MERGE
    )
    leftovers = pieces.where("leftover").groupBy(partition_group)
    repacked = leftovers.applyInArrow(
        lambda table: _repack_leftovers(table, capacity), pieces.schema
    )
    return pieces.where(~F.col("leftover")).union(repacked).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate pieces into training sequences with columns ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``capacity``, except those whose length is a power of two.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.withColumn(
        "ids", F.rpad("ids", (padded_length * ID_TYPE.itemsize).cast("int"), padding)
    )


class Piece(NamedTuple):
    """A contiguous chunk of a document's token ids, packed as a unit."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class Window:
    """A bin holding the pieces of one sequence. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Best-fit bin packer that keeps at most ``max_open_windows`` windows open, sorted fullest first."""

    def __init__(self, capacity: int, max_open_windows: float):
        self._capacity = capacity
        self._limit = max_open_windows
        self.open: list[Window] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Assign each piece to its best-fit window, yielding windows as they close."""
        remaining_capacity = attrgetter("room")
        for piece in pieces:
            best_index = bisect_left(self.open, piece.length, key=remaining_capacity)
            window = (
                self.open.pop(best_index)
                if best_index < len(self.open)
                else Window(self._capacity)
            )
            window.pieces.append(piece)
            window.room -= piece.length
            insort(self.open, window, key=remaining_capacity)
            if window.room == 0 or len(self.open) > self._limit:
                yield self.open.pop(0)


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    end_id: int,
    capacity: int,
    open_windows: int,
) -> Iterator[pa.RecordBatch]:
    packer = BestFitPacker(capacity, open_windows)
    sequence_ids = count(TaskContext.get().partitionId() << SEQUENCE_BITS)
    for batch in batches:
        pieces = _split_into_pieces(
            batch["doc_id"].to_pylist(),
            encoder.value.encode(batch["text"]),
            end_id,
            capacity,
        )
        yield _windows_to_batch(packer.place(pieces), sequence_ids, leftover=False)
    yield _windows_to_batch(packer.open, sequence_ids, leftover=True)


def _split_into_pieces(
    doc_ids: list[int | None], encoded: pa.ListArray, end_id: int, capacity: int
) -> Iterator[Piece]:
    for doc_id, row in zip(doc_ids, encoded.to_numpy(zero_copy_only=False)):
        token_ids = np.append(row, end_id).astype(ID_TYPE)
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield Piece(doc_id, start, len(chunk), len(token_ids), chunk.tobytes())


def _repack_leftovers(leftovers: pa.Table, capacity: int) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        ("sequence_id", "ascending"),
        ("offset", "ascending"),
    ]
    pieces = [
        Piece(**row)
        for row in leftovers.sort_by(sort_keys).select(Piece._fields).to_pylist()
    ]
    partition_id = pc.min(leftovers["sequence_id"]).as_py() >> SEQUENCE_BITS
    sequence_ids = count((2 * partition_id + 1) << (SEQUENCE_BITS - 1))
    packer = BestFitPacker(capacity, inf)
    return pa.table(
        _windows_to_batch(
            [*packer.place(pieces), *packer.open], sequence_ids, leftover=False
        )
    )


def _windows_to_batch(
    windows: Iterable[Window], sequence_ids: Iterator[int], leftover: bool
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window.pieces:
            rows.append((*piece, sequence_id, offset, leftover))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(PIECE_FIELDS)))
