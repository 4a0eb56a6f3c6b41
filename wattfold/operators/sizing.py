"""Size checks for broadcasting DataFrames whose row count is not bounded by the calendar."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.sources.workspace import materialize_as_table

# Maximum stored size for broadcasting a table of rates, prices or bills.
SMALL_TABLE_BYTES = 16 * 1024 * 1024
# Tables up to this multiple of SMALL_TABLE_BYTES are cheap to count, and may fit if only a few months are read.
LONG_HISTORY_FACTOR = 32
# Maximum row count for broadcasting a computed result with narrow rows, such as keys or totals.
FEW_ROWS = 500_000


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's sources, without running a job.

    A source of unknown size is treated as very large. PySpark has no public API for this.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def file_count(rows: DataFrame) -> int:
    """Count a DataFrame's input files on the JVM, since PySpark's ``inputFiles`` fetches each name separately."""
    return len(rows._jdf.inputFiles())


def _broadcast_threshold(rows: DataFrame) -> int:
    setting = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table that grows with the portfolio is within the session's broadcast threshold."""
    return stored_bytes(table) <= _broadcast_threshold(table)


def materialize_if_large(lookup: DataFrame) -> DataFrame:
    """Materialize a filtered and projected lookup if its source files are too large to broadcast."""
    return (
        lookup
        if fits_broadcast(lookup) or _broadcast_threshold(lookup) < 0
        else materialize_as_table(lookup)
    )


def count_fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a narrow DataFrame that is cheap to count, such as zone totals, can be broadcast."""
    return rows.count() <= FEW_ROWS


def materialized_fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a narrow, materialized DataFrame that grows with the portfolio can be broadcast."""
    return _broadcast_threshold(rows) > 0 and count_fits_broadcast(rows)


def broadcast_if_small(
    rows: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to rates, prices or bills if the table, or the subset being read, is small.

    ``bounded_by`` is a table known to have at least as many rows, which allows aggregates of a large
    input to be broadcast. Above the limits, the join strategy is left to adaptive query execution.
    """
    reference = rows if bounded_by is None else bounded_by
    size = stored_bytes(reference)
    is_small = size <= SMALL_TABLE_BYTES or (
        size <= LONG_HISTORY_FACTOR * SMALL_TABLE_BYTES
        and count_fits_broadcast(reference)
    )
    return F.broadcast(rows) if is_small else rows
