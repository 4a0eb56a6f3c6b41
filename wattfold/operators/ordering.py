"""Prefix sums, row numbers and ranks over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattfold.functions.numbers import or_zero
from wattfold.operators.joins import join_skewed, null_safe_join
from wattfold.operators.sizing import materialized_fits_broadcast
from wattfold.operators.totals import group_totals
from wattfold.sources.workspace import materialize


def with_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **sums: Column | str
) -> DataFrame:
    """Add the named exclusive prefix sums within each group, starting at 0 for the first row.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned,
    summed within each partition, and offset by the totals of the preceding partitions. ``order_by``
    must be unique within a group.
    """
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "range_id", F.spark_partition_id()
        )
    )
    range_keys = ["range_id", *keys]

    # This window processes only one row per group and range partition.
    prior_ranges = (
        Window.partitionBy(*keys)
        .orderBy("range_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        group_totals(partitioned, range_keys, **sums)
        .select(
            *range_keys,
            (F.count("*").over(prior_ranges) > 0).alias("continued"),
            *(F.sum(name).over(prior_ranges).alias(name) for name in sums),
        )
        .where("continued")
    )

    prior_rows = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so each partition has at most one offset row.
    return (
        null_safe_join(partitioned, F.broadcast(offsets), range_keys, "left")
        .withColumns(
            {
                name: or_zero(name) + or_zero(F.sum(value).over(prior_rows))
                for name, value in sums.items()
            }
        )
        .drop("range_id", "continued")
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, without sorting an entire group in one task."""
    return with_prefix_sums(rows, keys, order_by, **{output_col: F.lit(1)}).withColumn(
        output_col, F.col(output_col) + 1
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based rank within each group by descending ``value_col``. Ties share a rank and leave gaps.

    Keys and values must not be null. Ties are aggregated before sorting, so even a very frequent
    value is sorted as a single row.
    """
    rank_keys = [*keys, value_col]
    ranks = with_prefix_sums(
        rows.groupBy(rank_keys).count(), keys, [F.desc(value_col)], greater="count"
    )
    ranks = ranks.select(*rank_keys, (F.col("greater") + 1).alias(output_col))
    return join_skewed(
        rows, ranks, rank_keys, small=materialized_fits_broadcast(rows)
    ).select(*rows.columns, output_col)
