"""Alternative allocations of the true-up bill: in whole cents, with caps, and by previous capacity groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.numbers import round_to
from wattfold.operators.allocation import allocate_capacity_pools, with_pools
from wattfold.operators.apportionment import split_in_whole_units, split_under_caps
from wattfold.operators.bills import energy_lines
from wattfold.operators.capacity import capacity_group_sql
from wattfold.operators.totals import group_totals
from wattfold.operators.usage import billable_totals, monthly_usage
from wattfold.plans.settlement.run import Settlement
from wattfold.rules import DEFAULT_MONTH, DEFAULT_YEAR, TRUE_UP_BILL
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.schemas import ACCOUNT_DAY, ACCOUNT_MONTH, ZONE_MONTH
from wattfold.sources.workspace import materialize


def cent_exact_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each zone's true-up energy bill by metered watt-hours, in whole cents that sum exactly to the bill."""
    inputs = open_inputs(spark, source)
    watt_hours = round_to(F.col("usage_kwh") * 1000, 0).cast("long")
    daily_usage = billable_totals(
        group_totals(inputs.meter_readings, ACCOUNT_DAY, usage_wh=watt_hours),
        inputs.accounts,
    )
    energy_bills = energy_lines(inputs.market_bills, TRUE_UP_BILL).dropna(
        subset="zone_energy_bill"
    )
    billed_usage = (
        group_totals(daily_usage, [*ACCOUNT_MONTH, "zone_id"], usage_wh="usage_wh")
        .where(F.col("usage_wh") > 0)
        .join(energy_bills, ZONE_MONTH)
        .withColumn("bill_cents", F.round(F.col("zone_energy_bill") * 100).cast("long"))
    )
    return split_in_whole_units(
        billed_usage,
        ZONE_MONTH,
        amount="bill_cents",
        weight="usage_wh",
        tie_break="account_id",
        name="amount_cents",
    ).select(*ACCOUNT_MONTH, "zone_id", "usage_wh", "amount_cents")


def capped_cost_allocation(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    cap_factor: float = 1.25,
) -> DataFrame:
    """Allocate each zone's true-up energy bill by usage, capping each account's increase.

    An account with a positive ``initial_energy_cost`` pays at most ``cap_factor`` times that cost.
    The excess is redistributed to the zone's other accounts.
    """
    inputs = Settlement.of_month(spark, source, year=year, month=month).inputs
    initial_cost = F.col("initial_energy_cost")
    billed_usage = (
        monthly_usage(inputs.meter_readings, inputs.accounts)
        .withColumn("usage_kwh", round_to(F.col("usage_kwh"), 3))
        .join(energy_lines(inputs.market_bills, TRUE_UP_BILL), ZONE_MONTH)
        .where((F.col("usage_kwh") > 0) & (F.col("zone_energy_bill") > 0))
        .join(inputs.comparison_values, ACCOUNT_MONTH, "left")
        .withColumn("cost_cap", F.when(initial_cost > 0, initial_cost * cap_factor))
        .select("account_id", "zone_id", "usage_kwh", "cost_cap", "zone_energy_bill")
    )
    return split_under_caps(
        billed_usage,
        ["zone_id"],
        amount="zone_energy_bill",
        weight="usage_kwh",
        cap="cost_cap",
        tie_break="account_id",
        name="allocated_cost",
    ).drop("zone_energy_bill")


def capacity_regroup_impact(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Return the cost impact per account of a capacity group change that takes effect in the given month.

    The month's true-up capacity pools are allocated twice: by its own groups and by the previous month's.
    """
    settlement = Settlement.of_month(spark, source, year=year, month=month)
    capacity = materialize(
        with_pools(
            settlement.account_capacity, settlement.inputs.market_bills, TRUE_UP_BILL
        )
    )
    with_former_groups = (
        allocate_capacity_pools(capacity)
        .withColumnRenamed("capacity_cost", "current_cost")
        .withColumn(
            "capacity_group", F.expr(capacity_group_sql("add_months(bill_month, -1)"))
        )
    )
    return allocate_capacity_pools(with_former_groups).select(
        "account_id",
        "utility_id",
        "capacity_kw",
        "current_cost",
        F.col("capacity_cost").alias("former_cost"),
        round_to(F.col("current_cost") - F.col("capacity_cost"), 2).alias(
            "cost_change"
        ),
    )
