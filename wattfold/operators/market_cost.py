"""Cost of settled usage at the wholesale market's hourly subzone prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.functions.numbers import safe_divide, round_to
from wattfold.operators.sizing import broadcast_if_small
from wattfold.operators.totals import group_totals
from wattfold.rules import KWH_PER_MWH, MARKET_SUBZONE_PREFIX
from wattfold.sources.schemas import ACCOUNT_MONTH, UTILITY_ZONE_HOUR


def market_subzone_prices(subzone_prices: DataFrame) -> DataFrame:
    """Return the hourly prices of the subzones used to settle the true-up."""
    is_market = F.lower("subzone_description").startswith(MARKET_SUBZONE_PREFIX.lower())
    return subzone_prices.where(is_market).select(
        *UTILITY_ZONE_HOUR, "subzone_id", "price_per_mwh"
    )


def price_settled_usage(
    settled_usage: DataFrame, subzone_prices: DataFrame
) -> DataFrame:
    """Add ``hour_cost``, in thousandths of the currency unit (kWh times the price per MWh).

    An hour without a price row is dropped, and one with two market subzones is priced twice.
    """
    priced = settled_usage.join(
        broadcast_if_small(market_subzone_prices(subzone_prices)), UTILITY_ZONE_HOUR
    )
    return priced.withColumn(
        "hour_cost", round_to(F.col("settled_kwh") * F.col("price_per_mwh"), 2)
    )


def total_by_account(priced: DataFrame) -> DataFrame:
    """Aggregate ``settled_kwh``, rounded ``usage_mwh`` and ``energy_cost`` per account and month."""
    return priced.groupBy(*ACCOUNT_MONTH, "zone_id").agg(
        F.sum("settled_kwh").alias("settled_kwh"),
        round_to(F.sum("settled_kwh") / KWH_PER_MWH, 3).alias("usage_mwh"),
        (F.sum("hour_cost") / KWH_PER_MWH).alias("energy_cost"),
    )


def with_usage_share(account_totals: DataFrame) -> DataFrame:
    """Add ``usage_share``, the account's fraction of the month's unrounded usage, to 8 decimal places."""
    # Safe to broadcast: one row per month.
    portfolio_totals = F.broadcast(
        group_totals(account_totals, ["bill_month"], portfolio_kwh="settled_kwh")
    )
    share = round_to(safe_divide("settled_kwh", "portfolio_kwh"), 8)
    return (
        account_totals.join(portfolio_totals, "bill_month")
        .withColumn("usage_share", share)
        .drop("portfolio_kwh")
    )
