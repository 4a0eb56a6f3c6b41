"""Line items of wholesale market bills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.functions.numbers import or_zero
from wattfold.operators.sizing import broadcast_if_small
from wattfold.sources.schemas import ZONE_MONTH


def _filter_bill_lines(bills: DataFrame, bill_type: str, line_type: str) -> DataFrame:
    return bills.where(
        (F.lower("bill_type") == bill_type.lower()) & (F.col("line_type") == line_type)
    )


def energy_lines(bills: DataFrame, bill_type: str) -> DataFrame:
    """Return ``zone_energy_bill`` per month and zone for a bill type."""
    return broadcast_if_small(
        _filter_bill_lines(bills, bill_type, "energy").select(
            *ZONE_MONTH, "zone_energy_bill"
        )
    )


def pool_lines(bills: DataFrame, bill_type: str) -> DataFrame:
    """Return the portfolio-wide cost pools per month for a bill type.

    ``capacity_pool_2`` is null on bills that predate the second capacity group and defaults to 0.
    """
    pools = _filter_bill_lines(bills, bill_type, "pool").select(
        "bill_month",
        "ancillary_pool",
        "adjustment_pool",
        "capacity_pool_1",
        or_zero("capacity_pool_2").alias("capacity_pool_2"),
    )
    return broadcast_if_small(pools)


def group_capacity_pool(group_col: str = "capacity_group") -> Column:
    """Return the capacity pool amount for the row's capacity group."""
    return F.when(F.col(group_col) == 1, F.col("capacity_pool_1")).when(
        F.col(group_col) == 2, F.col("capacity_pool_2")
    )
