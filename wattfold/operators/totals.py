"""Sum aggregations over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.operators.joins import join_skewed, null_safe_join
from wattfold.operators.sizing import count_fits_broadcast
from wattfold.sources.workspace import materialize


def group_totals(
    rows: DataFrame, keys: Sequence[str], **sums: Column | str
) -> DataFrame:
    """Return one row per group with the named sums."""
    return rows.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **sums: Column | str
) -> DataFrame:
    """Add the named group sums to each row, avoiding a window that would process a whole group in one task.

    The totals are computed eagerly, so ``rows`` is read more than once. If there are too many groups
    to broadcast, only the totals for heavy keys are broadcast.
    """
    totals = materialize(group_totals(rows, keys, **sums))
    if count_fits_broadcast(totals):
        return null_safe_join(rows, F.broadcast(totals), keys)
    # Null struct fields compare as equal, so rows with null keys still match their group.
    group_key = F.struct(*keys).alias("group_key")
    joined = join_skewed(
        rows.select("*", group_key),
        totals.select(group_key, *sums),
        ["group_key"],
        small=False,
    )
    return joined.drop("group_key")
