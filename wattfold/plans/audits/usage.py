"""Audits for usage that is dropped or double-counted between metering and pricing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.dates import month_of
from wattfold.functions.numbers import or_zero, round_to
from wattfold.operators.capacity import ACCOUNT_YEAR, capability_year
from wattfold.operators.joins import join_accounts
from wattfold.operators.losses import standard_factors, voltage_row_counts
from wattfold.operators.market_cost import market_subzone_prices
from wattfold.operators.readings import extra_readings_per_day
from wattfold.operators.sizing import broadcast_if_small
from wattfold.operators.supply_cost import is_tariff_priced, price_at_tariff
from wattfold.operators.totals import group_totals
from wattfold.operators.ufe import zone_ufe
from wattfold.operators.usage import (
    billable_totals,
    daily_usage,
    is_billable,
    monthly_usage,
)
from wattfold.plans.settlement.run import Settlement
from wattfold.rules import FLAT_UFE_UTILITIES, SETTLED_UTILITIES
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.schemas import (
    ACCOUNT_DAY,
    ACCOUNT_MONTH,
    UTILITY_MONTH,
    UTILITY_ZONE_HOUR,
    VOLTAGE_MONTH,
    ZONE_HOUR,
)

UTILITY_ZONE_MONTH = [*UTILITY_MONTH, "zone_id"]


def _count_values(
    rates: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Count the non-null values per key in a rate table, with a broadcast hint if the result is small."""
    return broadcast_if_small(
        rates.groupBy(keys).agg(F.count(value_col).alias(output_col))
    )


def _factor_counts(loss_factors: DataFrame) -> DataFrame:
    return _count_values(
        standard_factors(loss_factors),
        VOLTAGE_MONTH,
        "adjustment_factor",
        "factor_count",
    )


def _totals_by_outcome(
    readings: DataFrame, checks: dict[str, Column], success_label: str
) -> DataFrame:
    """Aggregate readings by account, month and outcome: the first failed check, or ``success_label``."""
    failures = [
        F.when(~condition.eqNullSafe(True), outcome)
        for outcome, condition in checks.items()
    ]
    return readings.groupBy(
        *ACCOUNT_MONTH, F.coalesce(*failures, F.lit(success_label)).alias("outcome")
    ).agg(F.count("*").alias("reading_count"), F.sum("usage_kwh").alias("usage_kwh"))


def unpriced_usage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize readings by account, month and outcome: priced in the true-up, or the first failed check."""
    inputs = open_inputs(spark, source)
    price_counts = _count_values(
        market_subzone_prices(inputs.subzone_prices),
        UTILITY_ZONE_HOUR,
        "price_per_mwh",
        "prices",
    )
    readings = (
        join_accounts(
            inputs.meter_readings,
            inputs.accounts.withColumn("known", F.lit(True)),
            "left",
        )
        .withColumn("bill_month", month_of("reading_date"))
        .join(_factor_counts(inputs.loss_factors), VOLTAGE_MONTH, "left")
        .join(broadcast_if_small(inputs.utility_monthly_rates), UTILITY_MONTH, "left")
        .join(
            broadcast_if_small(zone_ufe(inputs.subzone_prices)),
            UTILITY_ZONE_HOUR,
            "left",
        )
        .join(price_counts, UTILITY_ZONE_HOUR, "left")
    )
    ufe = F.when(
        F.col("utility_id").isin(FLAT_UFE_UTILITIES), F.col("ufe_rate")
    ).otherwise(F.col("ufe_mwh"))
    checks = {
        "unknown_account": F.col("known"),
        "not_billable": is_billable(readings),
        "unknown_utility": F.col("utility_id").isin(SETTLED_UTILITIES),
        "null_usage": F.col("usage_kwh").isNotNull(),
        "no_loss_factor": F.col("factor_count") > 0,
        "no_ufe": ufe.isNotNull(),
        "no_price": F.col("prices") > 0,
    }
    return _totals_by_outcome(readings, checks, "priced")


def uncosted_usage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize billable readings by outcome: costed at utility rates, or the first failed check.

    Usage dropped here understates the utility's energy cost, and therefore the savings.
    """
    run = Settlement.of_all_months(spark, source)
    inputs = run.inputs
    readings = (
        price_at_tariff(run.billable, inputs.utility_hourly_rates, "left")
        .join(_factor_counts(inputs.loss_factors), VOLTAGE_MONTH, "left")
        .join(
            broadcast_if_small(voltage_row_counts(inputs.loss_factors)),
            VOLTAGE_MONTH,
            "left",
        )
        .join(broadcast_if_small(inputs.day_ahead_prices), ZONE_HOUR, "left")
    )
    checks = {
        "unknown_utility": F.col("utility_id").isin(SETTLED_UTILITIES),
        "null_usage": F.col("usage_kwh").isNotNull(),
        "no_tariff": ~is_tariff_priced() | F.col("base_cost").isNotNull(),
        "no_merchant_terms": ~is_tariff_priced() | F.col("tariff_cost").isNotNull(),
        "no_loss_factor": is_tariff_priced() | (F.col("factor_count") > 0),
        "no_voltage_loss": is_tariff_priced() | (F.col("voltage_rows") > 0),
        "no_price": is_tariff_priced() | F.col("price_per_mwh").isNotNull(),
    }
    return _totals_by_outcome(readings, checks, "costed")


def usage_reconciliation(
    spark: SparkSession, source: Source, *, tolerance: float = 0.02
) -> DataFrame:
    """Reconcile each active account's monthly metered usage with the total reported by its utility.

    ``finding`` is ``not_metered`` or ``not_reported`` if either value is null, ``agrees`` if they
    differ by at most ``tolerance`` times the reported total, else ``metered_more`` or ``metered_less``.
    """
    run = Settlement.of_all_months(spark, source)
    billed_inputs = run.inputs.for_months(run.months)
    metered = F.col("usage_kwh")
    reported = F.col("original_usage_kwh")
    finding = (
        F.when(metered.isNull(), "not_metered")
        .when(reported.isNull(), "not_reported")
        .when(F.abs(metered - reported) <= tolerance * F.abs(reported), "agrees")
        .when(metered > reported, "metered_more")
        .otherwise("metered_less")
    )
    totals = monthly_usage(
        billed_inputs.meter_readings, billed_inputs.accounts
    ).withColumn("usage_kwh", round_to(metered, 3))
    return (
        run.active.join(totals.select(*ACCOUNT_MONTH, metered), ACCOUNT_MONTH, "left")
        .join(billed_inputs.comparison_values, ACCOUNT_MONTH, "left")
        .select(
            *ACCOUNT_MONTH,
            "utility_id",
            metered.alias("metered_kwh"),
            reported.alias("reported_kwh"),
            (metered - reported).alias("difference_kwh"),
            finding.alias("finding"),
        )
    )


def double_count_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find the account-months whose usage or capacity may be double-counted, with a count for each cause.

    The causes are duplicate readings, conflicting standard loss factors, duplicate voltage loss rows,
    multiple market subzones and multiple peaks.
    """
    inputs = open_inputs(spark, source)
    meter_duplicates = extra_readings_per_day(inputs.meter_readings)
    daily = billable_totals(
        group_totals(meter_duplicates, ACCOUNT_DAY, extra_readings="extra_readings"),
        inputs.accounts,
    )
    keys = [*ACCOUNT_MONTH, "utility_id", "zone_id", "voltage_level"]
    subzones = (
        market_subzone_prices(inputs.subzone_prices)
        .withColumn("bill_month", month_of("reading_date"))
        .select(*UTILITY_ZONE_MONTH, "subzone_id")
        .distinct()
    )
    count_cols = ["factor_count", "voltage_rows", "subzone_count", "peak_rows"]
    return (
        group_totals(daily, keys, extra_readings="extra_readings")
        .join(_factor_counts(inputs.loss_factors), VOLTAGE_MONTH, "left")
        .join(
            broadcast_if_small(voltage_row_counts(inputs.loss_factors)),
            VOLTAGE_MONTH,
            "left",
        )
        .join(
            _count_values(subzones, UTILITY_ZONE_MONTH, "subzone_id", "subzone_count"),
            UTILITY_ZONE_MONTH,
            "left",
        )
        .withColumns(capability_year("bill_month"))
        .join(
            inputs.peaks.groupBy(ACCOUNT_YEAR).agg(F.count("*").alias("peak_rows")),
            ACCOUNT_YEAR,
            "left",
        )
        .select(*ACCOUNT_MONTH, "extra_readings", *count_cols)
        .fillna(0, count_cols)
        .where((F.col("extra_readings") > 0) | (F.greatest(*count_cols) > 1))
    )


def usage_waterfall(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each zone's monthly energy at every step from metered usage to priced volume.

    All steps after the first are computed in one pass: rows that a step would drop contribute zero,
    and rows that it would duplicate are weighted by their match count.
    """
    run = Settlement.of_all_months(spark, source)
    inputs = run.inputs
    subzone_counts = _count_values(
        market_subzone_prices(inputs.subzone_prices),
        UTILITY_ZONE_HOUR,
        "subzone_id",
        "subzones",
    )
    downstream_volumes = run.settling.join(
        subzone_counts, UTILITY_ZONE_HOUR, "left"
    ).select(
        *UTILITY_ZONE_MONTH,
        F.col("usage_kwh").alias("matched_kwh"),
        "special_kwh",
        "adjusted_kwh",
        "settled_kwh",
        (F.col("settled_kwh") * F.col("subzones")).alias("priced_kwh"),
    )
    volumes = (
        daily_usage(inputs.meter_readings, inputs.accounts)
        .select(*UTILITY_ZONE_MONTH, F.col("usage_kwh").alias("billable_kwh"))
        .unionByName(downstream_volumes, allowMissingColumns=True)
    )
    volume_exprs = {
        name: or_zero(name)
        for name in volumes.columns
        if name not in UTILITY_ZONE_MONTH
    }
    return group_totals(volumes, UTILITY_ZONE_MONTH, **volume_exprs)
