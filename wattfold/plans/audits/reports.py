"""Audits of the monthly reports for unallocated charges and dropped accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.numbers import sum_non_null, or_zero, round_to
from wattfold.operators.bills import energy_lines, pool_lines
from wattfold.operators.joins import null_safe_join
from wattfold.operators.sizing import broadcast_if_small
from wattfold.operators.totals import group_totals
from wattfold.plans.settlement.reports import INITIAL, TRUE_UP, UTILITY
from wattfold.plans.settlement.run import Settlement
from wattfold.rules import DEFAULT_MONTH, DEFAULT_YEAR, INITIAL_BILL, TRUE_UP_BILL
from wattfold.sources.inputs import Source

POOL_CHARGES = {
    "ancillary_pool": "ancillary",
    "adjustment_pool": "adjustment",
    "capacity_pool_1": "capacity_1",
    "capacity_pool_2": "capacity_2",
}

# The inputs each report requires for an account, mapped to drop reasons. The first missing input is reported.
REQUIREMENTS = {
    INITIAL.name: {
        "estimate": "no_estimate",
        "capacity": "no_capacity",
        "initial_bill": "no_zone_bill",
        "zone_label": "no_zone_label",
    },
    TRUE_UP.name: {
        "priced_usage": "no_priced_usage",
        "capacity": "no_capacity",
        "comparison": "no_comparison",
        "true_up_bill": "no_zone_bill",
    },
    UTILITY.name: {"cost_line": "no_cost_line", "zone_label": "no_zone_label"},
}


def _reconcile(
    bills: DataFrame,
    bill_type: str,
    report: DataFrame,
    energy: Column,
    capacity: Column,
) -> DataFrame:
    pools = pool_lines(bills, bill_type).withColumnsRenamed(POOL_CHARGES)
    billed = (
        energy_lines(bills, bill_type)
        .select(
            F.lit("energy").alias("charge"),
            "zone_id",
            F.col("zone_energy_bill").alias("billed"),
        )
        .unionByName(
            pools.unpivot([], list(POOL_CHARGES.values()), "charge", "billed"),
            allowMissingColumns=True,
        )
    )
    zone_allocations = group_totals(
        report,
        ["zone_id"],
        energy=energy,
        ancillary="ancillary_cost",
        adjustment="adjustment_cost",
        capacity_1=F.when(F.col("capacity_group") == 1, capacity),
        capacity_2=F.when(F.col("capacity_group") == 2, capacity),
    ).unpivot("zone_id", None, "charge", "amount")
    keys = ["charge", "zone_id"]
    line_allocations = zone_allocations.withColumn(
        "zone_id", F.when(F.col("charge") == "energy", F.col("zone_id"))
    )
    return null_safe_join(
        billed, group_totals(line_allocations, keys, allocated="amount"), keys, "left"
    ).select(
        F.lit(bill_type).alias("bill_type"),
        *keys,
        or_zero("billed").alias("billed"),
        or_zero("allocated").alias("allocated"),
        round_to(or_zero("billed") - or_zero("allocated"), 2).alias("unallocated"),
    )


def bill_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH
) -> DataFrame:
    """Reconcile each charge on a month's initial and true-up bills with the amount allocated to accounts.

    A negative ``unallocated`` means that the accounts were charged more than the market billed.
    """
    run = Settlement.of_month(spark, source, year=year, month=month)
    bills = run.inputs.market_bills
    initial = _reconcile(
        bills,
        INITIAL_BILL,
        run.initial_settlement,
        energy=F.col("zone_energy_bill") * F.col("zone_share"),
        capacity=F.col("capacity_pool") * F.col("capacity_share"),
    )
    true_up = _reconcile(
        bills,
        TRUE_UP_BILL,
        run.true_up_settlement,
        energy=sum_non_null("energy_cost", "residual_cost"),
        capacity=F.col("capacity_cost"),
    )
    return initial.union(true_up)


def dropped_account_audit(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH
) -> DataFrame:
    """List the active accounts dropped from each report, with the first missing input as the reason."""
    run = Settlement.of_month(spark, source, year=year, month=month)
    bills = run.inputs.market_bills
    account_lookups = {
        "estimate": run.estimates,
        "capacity": run.account_capacity,
        "priced_usage": run.account_totals,
        "comparison": run.inputs.comparison_values,
        "cost_line": run.supply_costs,
    }
    zone_lookups = {
        "initial_bill": energy_lines(bills, INITIAL_BILL),
        "true_up_bill": energy_lines(bills, TRUE_UP_BILL),
        "zone_label": broadcast_if_small(run.inputs.zones),
    }
    accounts = run.active.select("account_id", "zone_id")
    for join_key, lookups in (
        ("account_id", account_lookups),
        ("zone_id", zone_lookups),
    ):
        for requirement, lookup in lookups.items():
            accounts = accounts.join(
                lookup.select(join_key, F.lit(True).alias(requirement)),
                join_key,
                "left",
            )

    reasons = [
        F.coalesce(
            *(
                F.when(F.col(requirement).isNull(), reason)
                for requirement, reason in requirements.items()
            )
        ).alias(report)
        for report, requirements in REQUIREMENTS.items()
    ]
    report_reasons = accounts.select("account_id", *reasons).unpivot(
        "account_id", None, "report", "reason"
    )
    return report_reasons.dropna(subset="reason").select(
        "report", "account_id", "reason"
    )
