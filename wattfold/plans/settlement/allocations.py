"""Allocate each wholesale charge independently across all accounts eligible for it.

The reports allocate the same charges, but first drop accounts that are missing any other input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators import allocation
from wattfold.operators.bills import pool_lines
from wattfold.plans.settlement.run import Settlement
from wattfold.rules import INITIAL_BILL, TRUE_UP_BILL
from wattfold.sources.inputs import Source
from wattfold.sources.schemas import ACCOUNT_MONTH
from wattfold.sources.workspace import materialize


def zone_energy_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each zone's initial energy bill to its accounts by estimated usage."""
    run = Settlement.of_all_months(spark, source)
    estimates = materialize(
        run.estimates.select(*ACCOUNT_MONTH, "zone_id", "usage_kwh")
    )
    return allocation.allocate_zone_energy(estimates, run.inputs.market_bills).select(
        *estimates.columns, "zone_usage_kwh", "zone_share", "energy_cost"
    )


def usage_pool_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each month's ancillary and adjustment pools by share of portfolio usage."""
    run = Settlement.of_all_months(spark, source)
    return allocation.allocate_usage_pools(
        run.usage_summary, run.inputs.market_bills
    ).select(
        *ACCOUNT_MONTH,
        "usage_share",
        "ancillary_cost",
        "adjustment_cost",
        "initial_adjustment_cost"
    )


def capacity_pool_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each bill's two capacity pools within their capacity groups by prorated peak."""
    run = Settlement.of_all_months(spark, source)
    capacity = materialize(run.account_capacity)

    def allocate_bill(bill_type: str) -> DataFrame:
        billed = capacity.join(
            pool_lines(run.inputs.market_bills, bill_type), "bill_month"
        )
        return allocation.allocate_capacity_pools(billed).withColumn(
            "bill_type", F.lit(bill_type)
        )

    allocated = allocate_bill(INITIAL_BILL).unionByName(allocate_bill(TRUE_UP_BILL))
    return allocated.select(
        "bill_month",
        "bill_type",
        "account_id",
        "capacity_group",
        "capacity_kw",
        "capacity_share",
        "capacity_cost",
    )


def zone_residual_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Distribute each zone's residual (true-up energy bill minus priced usage) in proportion to usage."""
    run = Settlement.of_all_months(spark, source)
    return allocation.distribute_zone_residual(
        run.account_totals, run.inputs.market_bills
    ).select(
        *ACCOUNT_MONTH,
        "zone_id",
        "usage_mwh",
        "energy_cost",
        "zone_usage_mwh",
        "zone_energy_cost",
        "residual_cost"
    )
