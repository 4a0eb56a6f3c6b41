"""Shuffle helpers that co-locate each day's hourly rows.

When grouping by hour, almost every reading is its own group, so map-side aggregation does not help
and the shuffle scatters rows that differ by only a few bytes. Rows partitioned by day compress to a
fraction of that size and can then be aggregated by hour without another shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.operators.crowds import HeavyKeySketch
from wattfold.operators.sizing import stored_bytes
from wattfold.session import MAX_PARTITIONS

# About two million readings in Parquet, which a task can aggregate and sort without spilling.
STORED_BYTES_PER_TASK = 8 * 1024 * 1024
# Approximate number of rows packed at a time, which bounds task memory and array length.
ROWS_PER_PACKING = 100_000
# Fixed-point scale factors (value = units / scale), highest precision first.
SCALES = (10_000, 1000, 100, 10, 1)
# Maximum value of a signed 16-bit integer.
MAX_UNITS = 2**15 - 1

Aggregator = Callable[[DataFrame], DataFrame]


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the file size of ``rows``, or ``sized_like`` if given.

    Spark sizes partitions by compressed bytes, which is a poor estimate of the memory they need.
    Its default sizing is still used for small inputs and inputs of unknown size.
    """
    num_partitions = estimate_partition_count(
        rows if sized_like is None else sized_like
    )
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Return the partition count for :func:`repartition_by_size`, or None to let Spark choose."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    task_waves = ceil(stored_bytes(rows) / STORED_BYTES_PER_TASK / cores)
    return (
        None
        if task_waves <= 1 or task_waves * cores > MAX_PARTITIONS
        else task_waves * cores
    )


def pack(rows: DataFrame, array_cols: list[str]) -> DataFrame:
    """Collect ``array_cols`` into arrays, grouping each chunk of rows by the other columns without a shuffle.

    Later shuffles send the grouping columns once per packed row, reducing shuffle size and spill in
    sort-based shuffles. ``collect_list`` would sort and spill all of a task's rows.
    """
    group_cols = rows.drop(*array_cols).columns
    chunk_size = ROWS_PER_PACKING

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            row_count = len(first_batch)
            while row_count < chunk_size and (batch := next(batches, None)) is not None:
                buffer.append(batch)
                row_count += len(batch)
            grouped = pa.Table.from_batches(buffer).group_by(
                group_cols, use_threads=False
            )
            packed = grouped.aggregate([(name, "list") for name in array_cols])
            columns = [packed[name] for name in group_cols] + [
                packed[f"{name}_list"] for name in array_cols
            ]
            yield from pa.table(columns, names=group_cols + array_cols).to_batches()

    schema = rows.select(
        *group_cols, *(F.array(name).alias(name) for name in array_cols)
    ).schema
    return rows.mapInArrow(pack_batches, schema.toNullable())


def unpack(packed: DataFrame, array_cols: list[str], keys: Sequence[str]) -> DataFrame:
    """Explode the output of :func:`pack` into the original rows, preserving any partitioning by ``keys``."""
    # Wrapping these columns in arrays blocks filter pushdown below the shuffle, so all consumers can reuse the exchange.
    repeated_cols = (
        F.array_repeat(name, F.size(array_cols[0])).alias(name)
        for name in packed.drop(*keys, *array_cols).columns
    )
    return packed.select(*keys, F.inline(F.arrays_zip(*repeated_cols, *array_cols)))


def encode_fixed_point(packed: DataFrame, name: str) -> DataFrame:
    """Encode an array of doubles as 16-bit ``units`` and a ``scale`` in each row where this is lossless.

    Meter readings have few significant digits, but doubles take eight bytes and compress poorly. If any
    value would not round-trip exactly, the row keeps its doubles, so no precision is lost.
    """
    max_abs = F.greatest(F.array_max(name), -F.array_min(name))
    scale = F.col("scale")
    best_scale = F.coalesce(
        *(F.when(max_abs <= MAX_UNITS / candidate, candidate) for candidate in SCALES)
    )
    is_lossless = F.forall(
        name, lambda value: value.eqNullSafe(F.rint(value * scale) / scale)
    )
    units = F.transform(name, lambda value: F.rint(value * scale).cast("short"))
    encoded = packed.withColumn("scale", best_scale).withColumn(
        "units", F.when(is_lossless, units)
    )
    return encoded.withColumn(name, F.when(F.isnull("units"), F.col(name)))


def decode_fixed_point(packed: DataFrame, name: str) -> DataFrame:
    """Decode the output of :func:`encode_fixed_point` back to doubles. The sign of zero is not preserved."""
    values = F.transform("units", lambda units: units / F.col("scale"))
    return packed.withColumn(name, F.coalesce(name, values)).drop("units", "scale")


def aggregate_by_keys(
    rows: DataFrame,
    keys: Sequence[str],
    fold: Aggregator,
    sketch: HeavyKeySketch | None = None,
) -> DataFrame:
    """Apply an aggregation that groups by ``keys`` and other columns, using one shuffle on ``keys`` alone.

    Rows with heavy keys are aggregated separately to avoid skew: duplicates are combined and the rest
    stay distributed across partitions. Pass ``sketch`` to reuse previously detected heavy keys.
    """
    sketch = sketch or HeavyKeySketch(rows, keys)
    if not sketch.any_at(keys):
        return fold(repartition_by_size(rows, keys))
    skewed, non_skewed = _split(rows, sketch.keys_at(keys))
    return fold(skewed).union(
        fold(repartition_by_size(non_skewed, keys, sized_like=rows))
    )


def aggregate_for_join(
    rows: DataFrame,
    keys: Sequence[str],
    fold: Aggregator,
    sized_like: DataFrame,
    sketch: HeavyKeySketch | None = None,
) -> DataFrame:
    """Aggregate like :func:`aggregate_by_keys`, but keep all output partitioned by ``keys`` for a downstream join.

    ``fold`` must be able to merge its own partial results and must return few rows per key.
    """
    sketch = sketch or HeavyKeySketch(rows, keys)
    if sketch.any_at(keys):
        skewed, non_skewed = _split(rows, sketch.keys_at(keys))
        rows = non_skewed.unionByName(fold(skewed))
    return fold(repartition_by_size(rows, keys, sized_like))


def _split(rows: DataFrame, heavy_keys: DataFrame) -> list[DataFrame]:
    return [
        rows.join(heavy_keys, heavy_keys.columns, how).select(rows.columns)
        for how in ("semi", "anti")
    ]
