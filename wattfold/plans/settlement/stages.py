"""Each settlement stage as a query over all months, for inspection and downstream reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators import accounts, losses, supply_cost, ufe, usage
from wattfold.operators.joins import join_accounts
from wattfold.plans.settlement.run import Settlement, collect_bill_months
from wattfold.rules import DAY_AHEAD_UTILITIES, HOURLY_UFE_UTILITIES, TARIFF_UTILITIES
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.schemas import ACCOUNT_MONTH, HOUR


def active_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active accounts per billed month, with the fraction of the month for which they owe capacity."""
    return Settlement.of_all_months(spark, source).active.select(
        *ACCOUNT_MONTH,
        "utility_id",
        "zone_id",
        "active_days",
        "days_in_month",
        "capacity_fraction"
    )


def account_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each billed month's active accounts as either live a year earlier or new."""
    return accounts.classify_cohorts(
        Settlement.of_all_months(spark, source).active
    ).select(
        *ACCOUNT_MONTH,
        "agency_code",
        "zone_id",
        "go_live_date",
        "cancel_date",
        "cohort"
    )


def estimated_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage from the same month of the prior year, which is used to allocate the initial bill."""
    estimates = Settlement.of_all_months(spark, source).estimates
    return estimates.select(
        *ACCOUNT_MONTH, "agency_code", "zone_id", "cohort", "usage_kwh"
    )


def prorated_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each active account's capacity group and distinct peaks, prorated by active days."""
    capacity = Settlement.of_all_months(spark, source).prorated_capacity
    return capacity.select(
        *ACCOUNT_MONTH, "peak_kw", "capacity_group", "capacity_fraction", "capacity_kw"
    )


def capacity_charge(spark: SparkSession, source: Source) -> DataFrame:
    """Price each prorated peak at its utility's capacity rate, for every month with a comparison row."""
    charges = Settlement.of_all_months(spark, source).capacity_charges
    return charges.select(
        *ACCOUNT_MONTH,
        "peak_kw",
        "capacity_fraction",
        "capacity_per_kw",
        "capacity_cost"
    )


def billable_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the readings from go-live through the end of the cancellation month, with their rate attributes."""
    billable = Settlement.of_all_months(spark, source).billable
    return billable.select(
        *ACCOUNT_MONTH, "meter_id", *usage.ACCOUNT_ATTRIBUTES, *HOUR, "usage_kwh"
    )


def special_loss_derivation(
    spark: SparkSession,
    source: Source,
    *,
    since: date | None = None,
    until: date | None = None
) -> DataFrame:
    """Derive each known account's day-weighted monthly special loss factor from ``special_loss_records``.

    An account's rows run from the month of its first record, or of ``since``, through the latest billed
    month, or that of ``until``. The result is empty if there are no bills and ``until`` is not set. To use
    these factors in the reports, pass the records as ``special_losses``.
    """
    inputs = open_inputs(spark, source)
    matched_records = join_accounts(
        inputs.special_loss_records, inputs.accounts.select("account_id"), "semi"
    )
    until = until or max(collect_bill_months(inputs.market_bills), default=None)
    return losses.derive_special_loss(
        matched_records if until else matched_records.limit(0), until or date.max, since
    )


def loss_adjusted_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated hourly usage, adjusted for the account's special and its voltage level's standard losses."""
    grid_columns = ["utility_id", "zone_id", "voltage_level"]
    return Settlement.of_all_months(spark, source).adjusted.select(
        *ACCOUNT_MONTH,
        *grid_columns,
        *HOUR,
        "usage_kwh",
        "special_kwh",
        "adjustment_factor",
        "adjusted_kwh"
    )


def zone_hourly_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return loss-adjusted usage and unaccounted-for energy per utility, zone and hour."""
    settlement = Settlement.of_utilities(spark, source, HOURLY_UFE_UTILITIES)
    account_count = F.count_distinct("account_id").alias("account_count")
    return ufe.zone_hourly_totals(
        settlement.adjusted, settlement.inputs.subzone_prices, account_count
    )


def settled_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly usage with unaccounted-for energy added at a flat rate or as a share of the zone's hourly total."""
    settled = Settlement.of_all_months(spark, source).settled
    return settled.select(
        *ACCOUNT_MONTH, "utility_id", "zone_id", *HOUR, "adjusted_kwh", "settled_kwh"
    )


def subzone_energy_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Price settled hourly usage at the market subzone price. Costs are in thousandths of the currency unit."""
    return Settlement.of_all_months(spark, source).priced.select(
        *ACCOUNT_MONTH,
        "zone_id",
        "subzone_id",
        *HOUR,
        "settled_kwh",
        "price_per_mwh",
        "hour_cost"
    )


def account_usage_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return priced usage, portfolio share and energy cost per account and month."""
    settlement = Settlement.of_all_months(spark, source)
    return settlement.with_account(settlement.usage_summary, "account_name").select(
        *ACCOUNT_MONTH,
        "zone_id",
        "account_name",
        "usage_mwh",
        "usage_share",
        "energy_cost"
    )


def hourly_tariff_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Price each billable reading that matches an hourly tariff, with and without the merchant charge."""
    settlement = Settlement.of_utilities(spark, source, TARIFF_UTILITIES)
    return supply_cost.price_at_tariff(
        settlement.billable, settlement.inputs.utility_hourly_rates
    ).select(
        *ACCOUNT_MONTH, *HOUR, "usage_kwh", "rate_per_mwh", "base_cost", "tariff_cost"
    )


def tariff_energy_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tariff account's monthly energy cost, including special losses."""
    settlement = Settlement.of_utilities(spark, source, TARIFF_UTILITIES)
    # Tariffs also bill duplicate readings, so skip the deduplication shuffle.
    return supply_cost.tariff_energy_cost(
        settlement.billable.withColumn("copies", F.lit(1)),
        settlement.inputs.utility_hourly_rates,
    )


def day_ahead_energy_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day-ahead account's monthly cost of loss-adjusted usage at its zone's hourly day-ahead prices."""
    settlement = Settlement.of_utilities(spark, source, DAY_AHEAD_UTILITIES)
    inputs = settlement.inputs
    return supply_cost.day_ahead_energy_cost(
        settlement.distinct_billable, inputs.day_ahead_prices, inputs.loss_factors
    )


def volumetric_adders(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the merchant, supply adjustment and ancillary rates to each day-ahead account's raw usage."""
    inputs = open_inputs(spark, source)
    day_ahead_accounts = inputs.accounts.where(
        F.col("utility_id").isin(DAY_AHEAD_UTILITIES)
    )
    monthly_usage = usage.monthly_usage(inputs.meter_readings, day_ahead_accounts)
    return supply_cost.with_adders(monthly_usage, inputs.utility_monthly_rates).select(
        *ACCOUNT_MONTH, "usage_kwh", "adder_per_kwh", "adder_cost"
    )
