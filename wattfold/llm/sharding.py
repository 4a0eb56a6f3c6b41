"""Size-balanced sharding that never splits a group, using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least-loaded shard. The algorithm is sequential, but groups of equal
size are interchangeable, so the heap only processes a histogram of group sizes. Sizes
that add up to T bytes have at most sqrt(2 T) distinct values. The resulting loads are identical to
those from scheduling each group individually.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattfold.llm.scratch import store
from wattfold.llm.workers import prepare_workers
from wattfold.operators.joins import join_skewed
from wattfold.operators.ordering import with_row_number
from wattfold.operators.sizing import fits_broadcast

# Per group size: the shards that receive groups of that size, and the last group rank assigned to each.
QUOTA_FIELDS = pa.schema(
    {
        "group_size": pa.int64(),
        "shards": pa.list_(pa.int32()),
        "last_turns": pa.list_(pa.int64()),
    }
)


def assign_shards(
    df: DataFrame, shards: int, *, group: Column, size: Column
) -> DataFrame:
    """Add or replace the columns ``shard`` (zero-based) and ``slot`` (contiguous from 0 within a shard).

    Rows with the same ``group`` key, including null, share a shard and have adjacent slots. ``size`` is
    a row's weight; null and negative weights count as 0. Duplicate rows each get a slot. Groups of
    equal size are assigned in key order, and ties between equally loaded shards go to the lowest shard id.
    A group larger than the average shard load gets its own shard, as does a single very long text.
    Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    prepare_workers(df.sparkSession)
    sized_df = store(
        df.select(
            F.struct("*").alias("row"),
            F.struct(group.alias("key")).alias("group"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    groups_df = store(sized_df.groupBy("group").agg(F.sum("size").alias("group_size")))
    assignments_df = store(_assign_groups(groups_df, shards))
    sharded_df = join_skewed(sized_df, assignments_df, ["group"], small=False)
    numbered_df = with_row_number(
        sharded_df, ["shard"], ["group", "number"], "position"
    )
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return numbered_df.select(
        *passthrough_cols, "shard", (F.col("position") - 1).cast("long").alias("slot")
    )


def _assign_groups(groups_df: DataFrame, shards: int) -> DataFrame:
    histogram_df = (
        groups_df.groupBy("group_size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("group_size"))
    )
    quotas_df = store(
        histogram_df.mapInArrow(
            partial(_compute_quotas, shards=shards), from_arrow_schema(QUOTA_FIELDS)
        )
    )
    ranked_df = with_row_number(groups_df, ["group_size"], ["group"], "turn")
    shard_index = F.size(
        F.filter("last_turns", lambda last_rank: last_rank < F.col("turn"))
    )
    return join_skewed(
        ranked_df, quotas_df, ["group_size"], small=fits_broadcast(quotas_df)
    ).select("group", F.get("shards", shard_index).alias("shard"))


def _compute_quotas(
    histogram: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    loads = [(0, shard) for shard in range(shards)]
    for batch in histogram:
        sizes = batch["group_size"].to_pylist()
        quotas = [
            allocate_groups(loads, size, count)
            for size, count in zip(sizes, batch["count"].to_pylist())
        ]
        yield pa.record_batch(
            [
                sizes,
                [list(quota) for quota in quotas],
                [list(accumulate(quota.values())) for quota in quotas],
            ],
            QUOTA_FIELDS,
        )


def allocate_groups(
    loads: list[tuple[int, int]], size: int, count: int
) -> dict[int, int]:
    """Allocate ``count`` equal-sized groups, update the (load, shard) heap in place, and return the count per shard."""
    quota = {}
    if size == 0:
        even_shares = (
            (shard, (count + i) // len(loads)) for i, (_, shard) in enumerate(loads)
        )
        return {shard: share for shard, share in even_shares if share}
    if count > len(loads):
        # Compute the water-filling level. Groups that fit entirely below it are allocated in bulk, bypassing the heap.
        cum_loads = accumulate(load for load, _ in sorted(loads))
        level = min(
            (total + count * size) // num_shards
            for num_shards, total in enumerate(cum_loads, 1)
        )
        quota = {
            shard: (level - load) // size
            for load, shard in loads
            if load + size <= level
        }
        loads[:] = sorted(
            (load + quota.get(shard, 0) * size, shard) for load, shard in loads
        )
    for _ in range(count - sum(quota.values())):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        quota[shard] = quota.get(shard, 0) + 1
    return quota
