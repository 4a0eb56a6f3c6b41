"""Pro rata allocation of bill amounts to accounts by usage or capacity.

Shares are computed over the operator's input rows, so a report's amounts depend on whether it
filters accounts before or after allocation. The input is read twice, once for totals and once for
shares; materialize it first if it is expensive to compute.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.functions.numbers import safe_divide, round_to
from wattfold.operators.bills import energy_lines, group_capacity_pool, pool_lines
from wattfold.operators.sizing import broadcast_if_small
from wattfold.operators.totals import group_totals
from wattfold.rules import INITIAL_BILL, TRUE_UP_BILL
from wattfold.sources.schemas import ZONE_MONTH


def with_zone_bill(df: DataFrame, bill_lines: DataFrame, **sums: str) -> DataFrame:
    """Add the zone's energy line item and the named zone totals. Rows in unbilled zones are dropped."""
    zone_totals = group_totals(df, ZONE_MONTH, **sums).join(bill_lines, ZONE_MONTH)
    return df.join(broadcast_if_small(zone_totals, bounded_by=bill_lines), ZONE_MONTH)


def allocate_zone_energy(estimates: DataFrame, bills: DataFrame) -> DataFrame:
    """Allocate the initial energy bill by ``zone_share``, the share of ``usage_kwh`` rounded to 8 decimal places."""
    return (
        with_zone_bill(
            estimates, energy_lines(bills, INITIAL_BILL), zone_usage_kwh="usage_kwh"
        )
        .withColumn(
            "zone_share", round_to(safe_divide("usage_kwh", "zone_usage_kwh"), 8)
        )
        .withColumn("energy_cost", F.col("zone_energy_bill") * F.col("zone_share"))
    )


def distribute_zone_residual(summary: DataFrame, bills: DataFrame) -> DataFrame:
    """Add ``residual_cost``: the true-up energy bill minus the zone's energy cost, allocated by ``usage_mwh``."""
    bill_lines = energy_lines(bills, TRUE_UP_BILL)
    billed = with_zone_bill(
        summary, bill_lines, zone_usage_mwh="usage_mwh", zone_energy_cost="energy_cost"
    )
    residual = F.col("zone_energy_bill") - F.col("zone_energy_cost")
    return billed.withColumn(
        "residual_cost", residual * safe_divide("usage_mwh", "zone_usage_mwh")
    )


def with_pools(df: DataFrame, bills: DataFrame, bill_type: str) -> DataFrame:
    """Left join the monthly cost pools for a bill type. Months with no pool line item get nulls."""
    return df.join(pool_lines(bills, bill_type), "bill_month", "left")


def allocate_usage_pools(summary: DataFrame, bills: DataFrame) -> DataFrame:
    """Add the true-up pools and allocate the ancillary pool and both bills' adjustment pools by ``usage_share``."""
    initial_pools = pool_lines(bills, INITIAL_BILL).select(
        "bill_month", F.col("adjustment_pool").alias("initial_pool")
    )
    share = F.col("usage_share")
    return (
        with_pools(summary, bills, TRUE_UP_BILL)
        .join(initial_pools, "bill_month", "left")
        .withColumns(
            {
                "ancillary_cost": share * F.col("ancillary_pool"),
                "adjustment_cost": share * F.col("adjustment_pool"),
                "initial_adjustment_cost": share * F.col("initial_pool"),
            }
        )
    )


def allocate_capacity_pools(df: DataFrame) -> DataFrame:
    """Allocate each capacity group's pool by ``capacity_share``, the row's share of the group's ``capacity_kw``.

    The input must have the pool columns for one bill type, as added by :func:`with_pools`.
    """
    keys = ["bill_month", "capacity_group"]
    # Safe to broadcast: two rows per month.
    capacity_totals = F.broadcast(
        group_totals(df, keys, group_capacity_kw="capacity_kw")
    )
    share = safe_divide("capacity_kw", "group_capacity_kw")
    pool = group_capacity_pool()
    return (
        df.join(capacity_totals, keys)
        .withColumns(
            {
                "capacity_share": share,
                "capacity_pool": pool,
                "capacity_cost": share * pool,
            }
        )
        .drop("group_capacity_kw")
    )
