"""Peak, rate and UFE exceptions for the market or utility to correct before a month is settled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.numbers import safe_divide
from wattfold.operators.accounts import in_each_month
from wattfold.operators.capacity import capability_year
from wattfold.operators.market_cost import market_subzone_prices
from wattfold.operators.sizing import broadcast_if_small
from wattfold.operators.supply_cost import is_tariff_priced, price_at_tariff
from wattfold.operators.totals import group_totals
from wattfold.operators.ufe import zone_hourly_totals, zone_ufe
from wattfold.plans.settlement.run import Settlement
from wattfold.rules import HOURLY_UFE_UTILITIES, KWH_PER_MWH, SETTLED_UTILITIES
from wattfold.sources.inputs import Source
from wattfold.sources.schemas import (
    ACCOUNT_MONTH,
    TARIFF_HOUR,
    UTILITY_ZONE_HOUR,
    ZONE_HOUR,
)


def peak_exceptions(spark: SparkSession, source: Source) -> DataFrame:
    """Find the active accounts in each billed month that do not have exactly one valid peak record.

    ``finding`` is the first matching rule. ``no_peak`` and ``wrong_bounds`` (a record overlaps the
    month, but its dates do not match the capability year) drop the account from both settlements.
    ``conflicting_peaks`` duplicates it in both, ``no_value`` leaves it without positive capacity, and
    ``repeated_peak`` is charged twice at utility rates. ``billed_rows``, ``lowest_kw`` and
    ``highest_kw`` summarize the records used for billing; ``ignored_kw`` is the highest excluded peak.
    """
    run = Settlement.of_all_months(spark, source)
    start, end = capability_year("bill_month").values()
    is_billed = (F.col("date_start") == start) & (F.col("date_end") == end)
    billed_kw = F.when(is_billed, F.col("peak_kw"))
    peak_stats = (
        in_each_month(run.inputs.peaks, run.months)
        .where(
            (F.col("date_start") <= F.last_day("bill_month"))
            & (F.col("date_end") >= F.col("bill_month"))
        )
        .groupBy(ACCOUNT_MONTH)
        .agg(
            F.count_if(is_billed).alias("billed_rows"),
            F.count(billed_kw).alias("valued_rows"),
            F.min(billed_kw).alias("lowest_kw"),
            F.max(billed_kw).alias("highest_kw"),
            F.max(F.when(~is_billed, F.col("peak_kw"))).alias("ignored_kw"),
        )
    )
    row_count = F.col("billed_rows")
    min_kw = F.col("lowest_kw")
    max_kw = F.col("highest_kw")
    finding = (
        F.when(row_count.isNull(), "no_peak")
        .when(row_count == 0, "wrong_bounds")
        .when(
            (min_kw < max_kw) | F.col("valued_rows").between(1, row_count - 1),
            "conflicting_peaks",
        )
        .when(max_kw.isNull() | (max_kw <= 0), "no_value")
        .when(row_count > 1, "repeated_peak")
    )
    return (
        run.active.where(F.col("utility_id").isin(SETTLED_UTILITIES))
        .join(peak_stats, ACCOUNT_MONTH, "left")
        .select(
            *ACCOUNT_MONTH,
            "utility_id",
            finding.alias("finding"),
            row_count,
            min_kw,
            max_kw,
            "ignored_kw"
        )
        .dropna(subset="finding")
        .fillna({"billed_rows": 0})
    )


def missing_rate_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Find the hours in which billable usage is missing a price, tariff or UFE, and sum the affected usage.

    Returns one row per utility, zone, hour and ``missing`` input. Unlike the usage audits, which
    report only the first step that drops a reading, this lists every missing input needed to price it.
    """
    run = Settlement.of_all_months(spark, source)
    inputs = run.inputs
    measured = run.billable.where(
        F.col("usage_kwh").isNotNull() & F.col("utility_id").isin(SETTLED_UTILITIES)
    )
    grouped_prices = market_subzone_prices(inputs.subzone_prices).groupBy(
        UTILITY_ZONE_HOUR
    )
    loads = (
        group_totals(
            measured, TARIFF_HOUR, reading_count=F.lit(1), usage_kwh="usage_kwh"
        )
        .transform(price_at_tariff, inputs.utility_hourly_rates, "left")
        .join(broadcast_if_small(inputs.day_ahead_prices), ZONE_HOUR, "left")
        .join(
            broadcast_if_small(zone_ufe(inputs.subzone_prices)),
            UTILITY_ZONE_HOUR,
            "left",
        )
        .join(
            broadcast_if_small(
                grouped_prices.agg(F.max("price_per_mwh").alias("subzone_price"))
            ),
            UTILITY_ZONE_HOUR,
            "left",
        )
    )
    missing_checks = {
        "tariff": is_tariff_priced() & F.isnull("rate_per_mwh"),
        "merchant_terms": F.col("has_tariff")
        & (F.isnull("cost_factor") | F.isnull("fee_per_kwh")),
        "day_ahead_price": ~is_tariff_priced() & F.isnull("price_per_mwh"),
        "subzone_price": F.isnull("subzone_price"),
        "ufe": F.col("utility_id").isin(HOURLY_UFE_UTILITIES) & F.isnull("ufe_mwh"),
    }
    missing = F.explode(
        F.array_compact(
            F.array(
                *(F.when(condition, name) for name, condition in missing_checks.items())
            )
        )
    )
    gaps = loads.withColumn("missing", missing)
    return group_totals(
        gaps,
        ["missing", *UTILITY_ZONE_HOUR],
        reading_count="reading_count",
        usage_kwh="usage_kwh",
    )


def ufe_exceptions(
    spark: SparkSession, source: Source, *, tolerance: float = 0.25
) -> DataFrame:
    """Find the hours in which allocating a zone's unaccounted-for energy (UFE) distorts account usage.

    ``uplift`` is the fraction that the allocation adds to every reading. ``finding`` is ``no_load``
    if the zone total is zero or null, so no usage is settled for the hour; ``reversed`` if the
    deduction exceeds total usage; and ``outsized`` if the absolute uplift exceeds ``tolerance``.
    """
    run = Settlement.of_utilities(spark, source, HOURLY_UFE_UTILITIES)
    uplift = F.col("uplift")
    finding = (
        F.when(uplift.isNull(), "no_load")
        .when(uplift < -1, "reversed")
        .when(F.abs(uplift) > tolerance, "outsized")
    )
    return (
        zone_hourly_totals(run.adjusted, run.inputs.subzone_prices)
        .withColumn(
            "uplift", safe_divide(F.col("ufe_mwh") * KWH_PER_MWH, "zone_total_kwh")
        )
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )
