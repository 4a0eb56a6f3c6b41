"""Cost of usage at each utility's own supply rates.

``usage`` is billable usage that includes each account's special losses. When identical readings have
been deduplicated, ``copies`` holds the original count: tariffs and adders bill every duplicate, whereas
day-ahead pricing counts identical readings once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.functions.numbers import sum_non_null, or_zero
from wattfold.operators.losses import special_loss, standard_factors, voltage_row_counts
from wattfold.operators.sizing import broadcast_if_small
from wattfold.operators.totals import group_totals
from wattfold.rules import (
    DAY_AHEAD_UTILITIES,
    KWH_PER_MWH,
    SETTLED_UTILITIES,
    TARIFF_UTILITIES,
)
from wattfold.sources.schemas import (
    ACCOUNT_MONTH,
    TARIFF_HOUR,
    UTILITY_MONTH,
    VOLTAGE_MONTH,
    ZONE_HOUR,
)

COST_COMPONENTS = ["energy_cost", "adder_cost", "capacity_cost"]


def is_tariff_priced() -> Column:
    """Return a predicate for rows whose utility uses hourly tariff pricing."""
    return F.col("utility_id").isin(TARIFF_UTILITIES)


def price_at_tariff(
    usage: DataFrame, hourly_rates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``base_cost`` at the hourly tariff, and ``tariff_cost``, which includes the merchant charge.

    ``tariff_cost`` is null on days without merchant terms, so summing it also omits their base cost.
    """
    tariffs = hourly_rates.where(is_tariff_priced()).withColumn(
        "has_tariff", F.lit(True)
    )
    base_cost = F.col("usage_kwh") * F.col("rate_per_mwh") / KWH_PER_MWH
    merchant_charge = base_cost * F.col("cost_factor") + F.col("usage_kwh") * F.col(
        "fee_per_kwh"
    )
    priced = usage.join(broadcast_if_small(tariffs), TARIFF_HOUR, how)
    return priced.withColumns(
        {"base_cost": base_cost, "tariff_cost": merchant_charge + base_cost}
    )


def tariff_energy_cost(usage: DataFrame, hourly_rates: DataFrame) -> DataFrame:
    """Compute monthly ``energy_cost`` for tariff accounts, applying special but not standard losses."""
    priced = price_at_tariff(usage, hourly_rates)
    return group_totals(
        priced, [*ACCOUNT_MONTH, "zone_id"], energy_cost=_tariff_amount()
    )


def day_ahead_energy_cost(
    usage: DataFrame, prices: DataFrame, loss_factors: DataFrame
) -> DataFrame:
    """Compute monthly ``energy_cost`` for day-ahead accounts from loss-adjusted usage and zone prices."""
    priced = _with_day_ahead_terms(usage, prices, loss_factors, "inner")
    return group_totals(
        priced, [*ACCOUNT_MONTH, "zone_id"], energy_cost=_day_ahead_amount()
    )


def price_at_utility_rates(
    usage: DataFrame,
    hourly_rates: DataFrame,
    prices: DataFrame,
    loss_factors: DataFrame,
) -> DataFrame:
    """Add ``energy_cost`` using each utility's pricing method, and a ``rated`` flag for rows with matching rates."""
    priced = price_at_tariff(
        usage.where(F.col("utility_id").isin(SETTLED_UTILITIES)), hourly_rates, "left"
    )
    return _with_day_ahead_terms(priced, prices, loss_factors, "left").withColumns(
        {
            "energy_cost": F.when(is_tariff_priced(), _tariff_amount()).otherwise(
                _day_ahead_amount()
            ),
            "rated": F.coalesce(
                "has_tariff", F.col("has_price") & F.col("has_losses"), F.lit(False)
            ),
        }
    )


def with_adders(monthly_usage: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Join the monthly rates, and add ``adder_per_kwh`` and ``adder_cost`` for day-ahead accounts."""
    adder_rate = (
        F.col("merchant_per_kwh")
        + F.col("supply_adjustment_per_kwh")
        + F.col("ancillary_per_kwh")
    )
    return (
        monthly_usage.join(broadcast_if_small(monthly_rates), UTILITY_MONTH, "left")
        .withColumn(
            "adder_per_kwh",
            F.when(F.col("utility_id").isin(DAY_AHEAD_UTILITIES), adder_rate),
        )
        .withColumn("adder_cost", F.col("usage_kwh") * F.col("adder_per_kwh"))
    )


def usage_costs(
    usage: DataFrame,
    hourly_rates: DataFrame,
    prices: DataFrame,
    loss_factors: DataFrame,
    monthly_rates: DataFrame,
) -> DataFrame:
    """Compute monthly ``energy_cost`` and ``adder_cost`` for all utilities in one pass over the hourly data.

    A tariff account is included only if a tariff covers at least one of its hours. Its supply adjustment
    is not billed; ``omitted_supply_cost`` reports the unbilled amount.
    """
    monthly_totals = group_totals(
        price_at_utility_rates(usage, hourly_rates, prices, loss_factors).where(
            F.col("rated") | ~is_tariff_priced()
        ),
        [*ACCOUNT_MONTH, "utility_id"],
        usage_kwh=F.col("usage_kwh") * F.col("copies"),
        energy_cost="energy_cost",
    )
    omitted_cost = F.when(
        is_tariff_priced(), F.col("usage_kwh") * F.col("supply_adjustment_per_kwh")
    )
    return with_adders(monthly_totals, monthly_rates).select(
        *ACCOUNT_MONTH,
        "energy_cost",
        "adder_cost",
        omitted_cost.alias("omitted_supply_cost")
    )


def total_cost_components(
    usage_lines: DataFrame, capacity_lines: DataFrame
) -> DataFrame:
    """Sum each cost component per account and month, including those with only a capacity line."""
    lines = usage_lines.unionByName(
        capacity_lines.select(*ACCOUNT_MONTH, "capacity_cost"), allowMissingColumns=True
    )
    return group_totals(
        lines,
        ACCOUNT_MONTH,
        **{name: name for name in [*COST_COMPONENTS, "omitted_supply_cost"]}
    )


def apply_surcharge(costs: DataFrame, account_factors: DataFrame) -> DataFrame:
    """Add ``surcharge_cost``, a fraction of the sum of non-null cost components, and ``total_cost``."""
    subtotal = sum_non_null(*COST_COMPONENTS)
    return (
        costs.join(
            account_factors.select(*ACCOUNT_MONTH, "surcharge"), ACCOUNT_MONTH, "left"
        )
        .withColumn("surcharge_cost", subtotal * or_zero("surcharge"))
        .withColumn("total_cost", subtotal + F.col("surcharge_cost"))
    )


def _with_day_ahead_terms(
    usage: DataFrame, prices: DataFrame, loss_factors: DataFrame, how: str
) -> DataFrame:
    """Add the hourly price and ``loss_multiplier``.

    An hour is billed once per distinct standard factor and per voltage loss row. Cost is linear in
    both, so they are pre-aggregated into one multiplier to avoid fanning out the hourly rows.
    """
    multipliers = (
        standard_factors(
            loss_factors.where(F.col("utility_id").isin(DAY_AHEAD_UTILITIES))
        )
        .join(voltage_row_counts(loss_factors), VOLTAGE_MONTH)
        .groupBy(VOLTAGE_MONTH)
        .agg(
            F.sum(F.col("adjustment_factor") * F.col("voltage_rows")).alias(
                "loss_multiplier"
            )
        )
        .withColumn("has_losses", F.lit(True))
    )
    priced = usage.join(
        broadcast_if_small(prices.withColumn("has_price", F.lit(True))), ZONE_HOUR, how
    )
    return priced.join(broadcast_if_small(multipliers), VOLTAGE_MONTH, how)


def _tariff_amount() -> Column:
    return F.col("tariff_cost") * F.col("copies") * special_loss()


def _day_ahead_amount() -> Column:
    return (
        F.col("usage_kwh")
        * special_loss()
        * F.col("loss_multiplier")
        * F.col("price_per_mwh")
        / KWH_PER_MWH
    )
