"""Test shard assignment against a greedy scheduler that assigns one group at a time."""

import heapq
import random
from collections import Counter, defaultdict
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import largest_partition_share
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from wattfold.llm.queries import balanced_shards
from wattfold.llm.sharding import assign_shards, allocate_groups


def assign_shards_sequentially(sizes, shards):
    loads = [(0, shard) for shard in range(shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(loads, (loads[0][0] + size, loads[0][1]))
    return {shard: load for load, shard in loads}


def assert_groups_colocated_and_slots_contiguous(rows, group_col):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row[group_col], row.shard) for row in rows}) == len(
        {row[group_col] for row in rows}
    )


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(0, 300), st.integers(1, 200), max_size=8),
    st.integers(1, 9),
)
def test_batch_allocation_by_size_matches_sequential_loads(histogram, shards):
    loads = [(0, shard) for shard in range(shards)]
    for size in sorted(histogram, reverse=True):
        assert (
            sum(allocate_groups(loads, size, histogram[size]).values())
            == histogram[size]
        )
    assert {shard: load for load, shard in loads} == assign_shards_sequentially(
        Counter(histogram).elements(), shards
    )


def test_handles_skewed_group_nulls_and_conflicting_columns(spark, as_on_a_cluster):
    rng = random.Random(1)
    input_rows = [
        (f"g{rng.randrange(400)}", rng.choice([None, -5, 3, 3, 7, 40, 900]))
        for _ in range(1000)
    ]
    input_rows += [("hot", 2)] * 900 + [(None, 11)] * 100
    input_df = with_conflicting_columns(
        spark.createDataFrame(input_rows, "site string, bytes int"),
        "row",
        "group",
        "size",
        "shard",
    )
    sharded_df = assign_shards(input_df, 7, group=F.col("site"), size=F.col("bytes"))
    rows = sharded_df.collect()
    sizes = Counter()
    loads = Counter()
    for row in rows:
        sizes[row.site] += max(row.bytes or 0, 0)
        loads[row.shard] += max(row.bytes or 0, 0)
    assert Counter((row.site, row.bytes) for row in rows) == Counter(input_rows)
    assert sharded_df.columns == [*input_df.drop("shard").columns, "shard", "slot"]
    assert loads == assign_shards_sequentially(sizes.values(), 7)
    assert_groups_colocated_and_slots_contiguous(rows, "site")
    assert largest_partition_share(sharded_df.where("site = 'hot' AND slot >= 0")) < 0.7


def test_query_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(1, 50_000)]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/odd/documents.parquet")
    rows = balanced_shards(spark, f"{tmp_path}/odd").orderBy("doc_id").collect()
    encoded = [(text or "").encode() for text in texts]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(data) + 8, crc32(data)) for data in encoded
    ]
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert_groups_colocated_and_slots_contiguous(rows, "text_crc32")

    make_documents(spark, []).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert balanced_shards(spark, f"{tmp_path}/empty").isEmpty()
