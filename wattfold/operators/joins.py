"""Skew-tolerant joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Callable, Sequence
from functools import cache, reduce
from math import ceil
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.operators.crowds import max_heavy_keys
from wattfold.operators.gathering import (
    Aggregator,
    repartition_by_size,
    estimate_partition_count,
)
from wattfold.operators.key_filter import KeyBloomFilter
from wattfold.operators.sizing import fits_broadcast, materialized_fits_broadcast
from wattfold.sources.workspace import materialize

HeavyKeyFinder = Callable[[], DataFrame]
# Takes the arguments of ``repartition_by_size`` and returns the result as DataFrames, each partitioned by the keys.
ShuffleStrategy = Callable[[DataFrame, list[str], DataFrame], list[DataFrame]]


def find_heavy_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys frequent enough to skew a shuffle partition, with a broadcast hint.

    Each heavy key exceeds a fixed share of all rows, so there are at most a few per partition.
    """
    key_counts = rows.groupBy(*keys).count()
    total_rows = key_counts.agg(F.sum("count")).scalar()
    return F.broadcast(
        materialize(
            key_counts.where(F.col("count") > total_rows / max_heavy_keys(rows)).select(
                *keys
            )
        )
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    small: bool,
    fold: Aggregator | None = None,
    find_heavy: HeavyKeyFinder | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key.

    ``small`` is the result of a size check on the lookup; if true, the whole lookup is broadcast.
    Otherwise heavy keys use a broadcast join, which keeps their rows distributed across the
    cluster, and all other rows are shuffled by key. ``find_heavy`` supplies the heavy keys when
    they are already known or can be computed from a cheaper source than ``rows``.

    ``fold`` pre-aggregates the rows by the join keys and additional columns. It reuses the join's
    shuffle, so no row is shuffled twice.
    """
    if small:
        return (fold(rows) if fold else rows).join(F.broadcast(lookup), keys, how)

    heavy_keys = find_heavy() if find_heavy else find_heavy_keys(rows, keys)
    heavy_rows, light_rows = (
        rows.join(heavy_keys, heavy_keys.columns, join_type)
        for join_type in ("semi", "anti")
    )
    if fold:
        heavy_rows = fold(heavy_rows)
        light_rows = fold(repartition_by_size(light_rows, keys, sized_like=rows))
    heavy_lookup = F.broadcast(lookup.join(heavy_keys, heavy_keys.columns, "semi"))
    return heavy_rows.join(heavy_lookup, keys, how).union(
        light_rows.join(lookup, keys, how)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    heavy_keys: DataFrame,
    salt_by: Sequence[str],
    shuffle: ShuffleStrategy | None = None,
    colocate_by: Sequence[str] = (),
) -> DataFrame:
    """Inner join to a lookup table with salting, scanning and shuffling the rows once regardless of skew.

    ``heavy_keys`` holds the join keys and their salt bucket count, ``lanes``. Rows of a heavy key are
    bucketed by a hash of ``salt_by``, and its lookup row is replicated to every bucket. ``shuffle`` performs
    the join's shuffle and may aggregate within it by the join keys, ``salt_by`` and the salt column ``lane``.

    ``colocate_by`` is the subset of ``salt_by`` that already splits every heavy key into small groups.
    Each group uses only as many buckets as needed to avoid skew, and stays in one bucket if possible.
    """
    keys, scale = heavy_keys.drop("lanes").columns, 1
    if num_partitions := estimate_partition_count(rows):
        # Bucket counts assume the session's partition count. Scale them too, or each bucket grows with the input.
        scale = ceil(
            num_partitions
            / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        heavy_keys = heavy_keys.withColumn("lanes", F.col("lanes") * scale)
    salt_hash = (
        F.hash(*colocate_by, F.pmod(F.hash(*salt_by), F.lit(scale)))
        if colocate_by
        else F.hash(*salt_by)
    )
    salt = F.coalesce(F.pmod(salt_hash, "lanes"), F.lit(0))
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1))
    salted = rows.join(heavy_keys, keys, "left").withColumn("lane", salt).drop("lanes")
    replicated_lookup = (
        lookup.join(heavy_keys, keys, "left")
        .withColumn("lane", all_salts)
        .drop("lanes")
    )
    join_keys = [*keys, "lane"]
    parts = (
        shuffle(salted, join_keys, rows)
        if shuffle
        else [repartition_by_size(salted, join_keys, sized_like=rows)]
    )
    replicated_lookup = (
        F.broadcast(replicated_lookup)
        if fits_broadcast(lookup)
        else replicated_lookup.hint("shuffle_hash")
    )
    return reduce(
        DataFrame.unionByName,
        (part.join(replicated_lookup, join_keys).drop("lane") for part in parts),
    )


def make_heavy_account_finder(rows: DataFrame) -> HeavyKeyFinder:
    """Return a callable that lazily finds a table's heavy accounts and caches them for later joins."""
    return cache(lambda: find_heavy_keys(rows, ["account_id"]))


def join_accounts(
    readings: DataFrame,
    accounts: DataFrame,
    how: str = "inner",
    fold: Aggregator | None = None,
    find_heavy: HeavyKeyFinder | None = None,
) -> DataFrame:
    """Join meter data, which may be skewed by account, to a table with one row per account."""
    small = fits_broadcast(accounts)
    return join_skewed(
        readings,
        accounts,
        ["account_id"],
        how,
        small=small,
        fold=fold,
        find_heavy=find_heavy,
    )


def prefilter_by_accounts(readings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop all or most readings with no match in ``accounts`` before the exact join, without shuffling them.

    If ``accounts`` is too large to broadcast, a fixed-size, single-hash Bloom filter is used instead.
    """
    if fits_broadcast(accounts):
        return readings.join(
            F.broadcast(accounts.select("account_id")), "account_id", "semi"
        )
    return KeyBloomFilter(accounts, ["account_id"], stored=False).passing(readings)


def mark_unknown_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add an ``unknown_account`` flag that is true if the row's account ID is missing from ``accounts``.

    Even when ``accounts`` is too large to broadcast, the set of unknown IDs is usually small enough.
    """
    join_keys = ["account_id"]
    match_flag = F.lit(True).alias("listed")
    if fits_broadcast(accounts):
        joined = rows.join(
            F.broadcast(accounts.select(*join_keys, match_flag).distinct()),
            join_keys,
            "left",
        )
        return joined.withColumn("unknown_account", F.col("listed").isNull()).drop(
            "listed"
        )
    unknown_ids = materialize(
        rows.select(*join_keys, match_flag).distinct().join(accounts, join_keys, "anti")
    )
    joined = join_skewed(
        rows,
        unknown_ids,
        join_keys,
        "left",
        small=materialized_fits_broadcast(unknown_ids),
    )
    return joined.withColumn(
        "unknown_account", F.col("listed").isNotNull() | F.isnull("account_id")
    ).drop("listed")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"right_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
