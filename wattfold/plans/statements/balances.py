"""Monthly balances and savings for accounts and agencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.numbers import or_zero, safe_divide, round_to
from wattfold.operators.ordering import with_rank
from wattfold.operators.readings import current_readings
from wattfold.operators.supply_cost import COST_COMPONENTS
from wattfold.operators.totals import group_totals
from wattfold.plans.settlement.run import TRUE_UP_CHARGES, Settlement, true_up_amount
from wattfold.rules import DEFAULT_MONTH, DEFAULT_YEAR
from wattfold.sources.inputs import Source
from wattfold.sources.published import PublishedTable
from wattfold.sources.schemas import ACCOUNT_MONTH
from wattfold.sources.workspace import materialize, materialize_as_table, output_folder


def _true_up_by_account(settlement: Settlement, output_column: str) -> DataFrame:
    return group_totals(
        settlement.true_up_settlement,
        ["account_id"],
        **{output_column: or_zero(true_up_amount())},
    )


def utility_cost_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's monthly cost at utility rates by component, for all months and zones.

    ``omitted_supply_cost`` is the supply adjustment that is not billed to tariff accounts.
    """
    costs = Settlement.of_all_months(spark, source).supply_costs
    return costs.select(
        *ACCOUNT_MONTH,
        *COST_COMPONENTS,
        "surcharge_cost",
        "total_cost",
        "omitted_supply_cost",
    )


def true_up_balance(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Return each account's balance due once the true-up replaces the initial bill; negative means a refund."""
    settlement = Settlement.of_month(spark, source, year=year, month=month)
    initial_totals = group_totals(
        settlement.initial_settlement,
        ["account_id"],
        initial=or_zero("initial_settlement"),
    )
    presence = (
        F.when(F.col("true_up").isNull(), "initial_only")
        .when(F.col("initial").isNull(), "true_up_only")
        .otherwise("both")
    )
    return initial_totals.join(
        _true_up_by_account(settlement, "true_up"), "account_id", "full"
    ).select(
        "account_id",
        presence.alias("presence"),
        or_zero("initial").alias("initial_amount"),
        or_zero("true_up").alias("true_up_amount"),
        round_to(or_zero("true_up") - or_zero("initial"), 2).alias("balance_due"),
    )


def superseded_reading_impact(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Return each account's overcharge from the true-up counting both superseded readings and their corrections.

    The month is settled again using only current readings. The bill is the same in both runs, so one
    account's overcharge is the others' undercharge. An account missing from a settlement counts as 0.
    """
    as_billed = Settlement.of_month(spark, source, year=year, month=month)
    latest_readings = materialize_as_table(
        current_readings(as_billed.inputs.meter_readings)
    )
    corrected = Settlement(
        as_billed.inputs.replace(meter_readings=latest_readings), as_billed.months
    )
    return (
        _true_up_by_account(as_billed, "billed_amount")
        .join(_true_up_by_account(corrected, "corrected_amount"), "account_id", "full")
        .fillna(0.0)
        .withColumn(
            "overcharge",
            round_to(F.col("billed_amount") - F.col("corrected_amount"), 2),
        )
    )


def savings_against_utility(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Return each account's savings from buying wholesale, ranked within its utility; ties share a rank."""
    settlement = Settlement.of_month(spark, source, year=year, month=month)
    utility_costs = settlement.utility_cost.select(
        "account_id", F.col("cost").alias("utility_amount")
    ).dropna()
    savings = materialize(
        settlement.with_account(utility_costs, "utility_id")
        .join(_true_up_by_account(settlement, "market_amount"), "account_id")
        .select("account_id", "utility_id", "utility_amount", "market_amount")
        .withColumn(
            "savings", round_to(F.col("utility_amount") - F.col("market_amount"), 2)
        )
        .withColumn("savings_rate", safe_divide("savings", "utility_amount"))
    )
    return with_rank(savings, ["utility_id"], "savings", "savings_rank")


def agency_statement(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Roll up the true-up by paying agency and zone, with agency subtotals and a grand total.

    Overwrites the month in the ``agency_statement`` table under ``output_dir`` and reads it back.
    """
    settlement = Settlement.of_month(spark, source, year=year, month=month)
    account_totals = group_totals(
        settlement.true_up_settlement,
        ["account_id", "zone_id"],
        **{c: c for c in TRUE_UP_CHARGES},
    )
    # Each account has exactly one zone and one agency, so account counts are additive, like the charges.
    accounts = settlement.with_account(account_totals, "agency_code").withColumn(
        "account_count", F.lit(1)
    )

    def compute_subtotals(df: DataFrame, level: str, *keys: str) -> DataFrame:
        sum_exprs = (
            or_zero(F.sum(name)).alias(name)
            for name in ["account_count", *TRUE_UP_CHARGES]
        )
        return (
            df.groupBy(*keys)
            .agg(*sum_exprs)
            .select(F.lit(level).alias("total_level"), "*")
        )

    zone_totals = materialize(
        compute_subtotals(accounts, "zone", "agency_code", "zone_id")
    )
    statements = (
        zone_totals.unionByName(
            compute_subtotals(zone_totals, "agency", "agency_code"),
            allowMissingColumns=True,
        )
        .unionByName(compute_subtotals(zone_totals, "all"), allowMissingColumns=True)
        .withColumns(
            {"total_cost": true_up_amount(), "bill_month": F.lit(settlement.months[0])}
        )
    )
    table = PublishedTable(
        spark, output_folder(spark, output_dir, "reports"), "agency_statement"
    )
    table.replace(statements, settlement.months)
    return table.read(settlement.months).drop("bill_month")


def price_volume_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each account's year-over-year change in energy cost into volume and price effects.

    The volume effect is the change in usage at the prior year's average price; the remainder is the price effect.
    """
    totals = Settlement.of_all_months(spark, source).account_totals
    valid_totals = totals.where(
        (F.col("usage_mwh") > 0) & F.col("energy_cost").isNotNull()
    )
    current = valid_totals.select(*ACCOUNT_MONTH, "usage_mwh", "energy_cost")
    prior = current.toDF(*ACCOUNT_MONTH, "prior_usage_mwh", "prior_energy_cost")
    prior_price = F.col("prior_energy_cost") / F.col("prior_usage_mwh")
    return current.join(
        prior.withColumn("bill_month", F.add_months("bill_month", 12)), ACCOUNT_MONTH
    ).withColumns(
        {
            "volume_effect": (F.col("usage_mwh") - F.col("prior_usage_mwh"))
            * prior_price,
            "price_effect": F.col("energy_cost") - F.col("usage_mwh") * prior_price,
        }
    )
