"""Append-only tables that streaming jobs use to look up readings from earlier batches.

Each file is sorted by date and account bucket, so a batch scans only the parts that it affects.
Each reading takes a few bytes of storage, and executors hold no state.
"""

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.functions.dates import month_of
from wattfold.operators.gathering import aggregate_by_keys
from wattfold.operators.key_filter import KeyBloomFilter
from wattfold.session import lend_settings
from wattfold.sources.tables import VersionedTable

# Log rows are sorted by day bucket (the ``shelf`` column): their date, then one of this many account hash buckets.
ACCOUNT_BUCKETS = 256
# Scans skip whole Parquet pages, so small pages make data skipping more selective.
LOG_SETTINGS = {"parquet.page.row.count.limit": "1000"}
# Maximum number of day bucket ranges pushed down to the scan. With dozens, the scan's generated
# method exceeds the JVM's JIT compilation size limit and runs interpreted for every row.
MAX_BUCKET_RANGES = 8


def _day_bucket() -> Column:
    account_bucket = F.pmod(F.hash("account_id"), F.lit(ACCOUNT_BUCKETS))
    return (
        F.unix_date("reading_date").cast("long") * ACCOUNT_BUCKETS + account_bucket
    ).alias("shelf")


def _bucket_range_predicate(sorted_buckets: list[int]) -> Column:
    """Build a predicate that covers ``sorted_buckets`` with a bounded number of ranges, excluding the widest gaps."""
    if not sorted_buckets:
        return F.lit(False)
    gaps = [
        (lower, upper) for lower, upper in pairwise(sorted_buckets) if upper > lower + 1
    ]
    widest_gaps = nlargest(MAX_BUCKET_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [
        sorted_buckets[0],
        *chain.from_iterable(sorted(widest_gaps)),
        sorted_buckets[-1],
    ]
    return reduce(or_, map(F.col("shelf").between, bounds[::2], bounds[1::2]))


def append_to_log(log: VersionedTable, readings: DataFrame, label: str) -> None:
    """Append readings to the log, sorting within partitions to avoid a shuffle."""
    bucketed = readings.select(
        "*", month_of("reading_date").alias("bill_month"), _day_bucket()
    )
    with lend_settings(readings.sparkSession, LOG_SETTINGS):
        log.append(bucketed.sortWithinPartitions("bill_month", "shelf"), [label])


def read_log_for_days(
    log: VersionedTable, df: DataFrame, day_keys: Sequence[str]
) -> DataFrame:
    """Return all logged readings for the days in ``df``, possibly with false positives from other days.

    ``day_keys`` lists the columns that identify an account day or a meter day.
    """
    # Safe to collect: the number of day buckets is bounded by the date range.
    buckets_by_month = dict(
        df.groupBy(month_of("reading_date")).agg(F.collect_set(_day_bucket())).collect()
    )
    in_bucket_ranges = _bucket_range_predicate(
        sorted(chain.from_iterable(buckets_by_month.values()))
    )
    # A reading with a null date has a null month and a null day bucket.
    if None in buckets_by_month:
        readings = log.read().where(in_bucket_ranges | F.isnull("shelf"))
    else:
        readings = log.read(list(buckets_by_month)).where(in_bucket_ranges)
    return KeyBloomFilter(df, day_keys).passing(readings.drop("bill_month", "shelf"))


def union_with_logged(
    readings: DataFrame, log: VersionedTable, day_keys: Sequence[str]
) -> DataFrame:
    """Union new readings with earlier ones for at least the same days, flagging the earlier ones as ``logged``."""
    incoming = readings.withColumn("logged", F.lit(False))
    return (
        incoming.union(
            read_log_for_days(log, readings, day_keys).select(
                *readings.columns, F.lit(True)
            )
        )
        if log.version
        else incoming
    )


def append_unseen_readings(
    log: VersionedTable, readings: DataFrame, day_keys: Sequence[str], label: str
) -> None:
    """Deduplicate readings and append those not already in the log. Idempotent per label."""

    def deduplicate_against_log(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(readings.columns)
            .agg(F.max("logged").alias("logged"))
            .where("NOT logged")
            .drop("logged")
        )

    if label not in log:
        append_to_log(
            log,
            aggregate_by_keys(
                union_with_logged(readings, log, day_keys),
                day_keys,
                deduplicate_against_log,
            ),
            label,
        )
