"""Installed capacity: each account's billed peak, its capacity group and its charge."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.functions.dates import capability_year_end, capability_year_start
from wattfold.operators.sizing import broadcast_if_small
from wattfold.rules import SETTLED_UTILITIES, UTILITIES
from wattfold.sources.schemas import ACCOUNT_MONTH, UTILITY_MONTH

ACCOUNT_YEAR = ["account_id", "date_start", "date_end"]


def capacity_group_sql(month_expr: str = "bill_month") -> str:
    """Build a SQL CASE expression mapping ``utility_id`` to its capacity group as of ``month_expr``."""
    branches = []
    for utility in UTILITIES:
        for start, group in sorted(utility.regrouped.items(), reverse=True):
            branches.append(
                f"WHEN utility_id = {utility.id} AND {month_expr} >= DATE '{start}' THEN {group}"
            )
        branches.append(f"WHEN utility_id = {utility.id} THEN {utility.capacity_group}")
    return f"CASE {' '.join(branches)} END"


def capability_year(date_col: str) -> dict[str, Column]:
    """Return the ``date_start`` and ``date_end`` that a peak must match to be billed on the given date."""
    return {
        "date_start": capability_year_start(date_col),
        "date_end": capability_year_end(date_col),
    }


def distinct_peaks(peaks: DataFrame) -> DataFrame:
    """Deduplicate peak values within each account and capability year."""
    return peaks.select(*ACCOUNT_YEAR, "peak_kw").distinct()


def filter_billed_peaks(
    peaks: DataFrame, bounds: tuple[date, date] | None = None
) -> DataFrame:
    """Keep the peaks billed in each row's ``bill_month`` and add ``capacity_group``.

    The input must include account columns and ``bill_month``. A peak's date range must exactly match
    the month's capability year, or ``bounds`` if given; containing the month is not enough.
    """
    start, end = bounds or capability_year("bill_month").values()
    billed_peaks = peaks.where(
        (F.col("date_start") == start) & (F.col("date_end") == end)
    )
    return billed_peaks.withColumn("capacity_group", F.expr(capacity_group_sql()))


def with_capacity_rate(df: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Add the utility's ``capacity_per_kw`` for the month, or null if the rate is missing."""
    rates = monthly_rates.select(*UTILITY_MONTH, "capacity_per_kw")
    return df.join(broadcast_if_small(rates), UTILITY_MONTH, "left")


def prorate_capacity(peaks: DataFrame) -> DataFrame:
    """Prorate the settled utilities' billed peaks into ``capacity_kw``, used to allocate wholesale pools."""
    return (
        peaks.where(F.col("utility_id").isin(SETTLED_UTILITIES))
        .select(
            *ACCOUNT_MONTH,
            "utility_id",
            "peak_kw",
            "capacity_group",
            "capacity_fraction",
        )
        .withColumn("capacity_kw", F.col("peak_kw") * F.col("capacity_fraction"))
    )


def charge_capacity(peaks: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Compute the prorated ``capacity_cost`` that the account's utility would charge for each billed peak."""
    peaks_with_rates = with_capacity_rate(prorate_capacity(peaks), monthly_rates)
    return peaks_with_rates.withColumn(
        "capacity_cost", F.col("capacity_per_kw") * F.col("capacity_kw")
    )
