"""Builds the combined input tables from the separate source tables used by billing systems.

Each function is named after the table it returns, which can be passed to ``Inputs.replace``. The
input DataFrames must use that table's column names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.rules import FLAT_UFE_UTILITIES
from wattfold.sources.schemas import ACCOUNT_MONTH, HOUR, SCHEMAS


def _cast_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(
        *(
            F.col(name).cast(data_type)
            for name, data_type in SCHEMAS[table_name].items()
        )
    )


def _union_parts(label_column: str, **parts: DataFrame) -> DataFrame:
    first, second = (
        df.withColumn(label_column, F.lit(label)) for label, df in parts.items()
    )
    return first.unionByName(second, allowMissingColumns=True)


def account_factors(special_losses: DataFrame, surcharges: DataFrame) -> DataFrame:
    """Join ``special_loss_factor`` and ``surcharge`` on account and month."""
    losses = special_losses.select(*ACCOUNT_MONTH, "special_loss_factor")
    return _cast_to_schema(
        losses.join(surcharges, ACCOUNT_MONTH, "full"), "account_factors"
    )


def utility_monthly_rates(rates: DataFrame, flat_ufe: DataFrame) -> DataFrame:
    """Join the rates per utility and month with the single monthly ``ufe_rate`` for flat-UFE utilities."""
    ufe_by_utility = flat_ufe.withColumn(
        "utility_id", F.explode(F.lit(FLAT_UFE_UTILITIES))
    )
    return _cast_to_schema(
        rates.join(ufe_by_utility, ["utility_id", "bill_month"], "full"),
        "utility_monthly_rates",
    )


def utility_hourly_rates(tariffs: DataFrame, merchant_terms: DataFrame) -> DataFrame:
    """Join hourly tariffs with ``cost_factor`` and ``fee_per_kwh`` on date and service class."""
    return _cast_to_schema(
        tariffs.join(merchant_terms, ["reading_date", "service_class"], "left"),
        "utility_hourly_rates",
    )


def loss_factors(standard: DataFrame, voltage: DataFrame) -> DataFrame:
    """Union ``adjustment_factor`` per service class with ``loss_percent``, both keyed by utility, voltage and month."""
    return _cast_to_schema(
        _union_parts("factor_kind", standard=standard, voltage=voltage), "loss_factors"
    )


def subzone_prices(
    subzones: DataFrame, prices: DataFrame, zone_ufe: DataFrame
) -> DataFrame:
    """Join the subzones with their hourly prices and with ``ufe_mwh`` per utility, zone and hour.

    A zone's unaccounted-for energy is assigned to its lowest ``subzone_id``. If that subzone has no price
    for the hour, the row gets a null description, which excludes it from pricing.
    """
    zone_keys = ["utility_id", "zone_id"]
    first_subzones = subzones.groupBy(zone_keys).agg(
        F.min("subzone_id").alias("subzone_id")
    )
    subzone_ufe = zone_ufe.join(first_subzones, zone_keys)
    priced_subzones = prices.join(subzones, "subzone_id")
    return _cast_to_schema(
        priced_subzones.join(subzone_ufe, ["subzone_id", *zone_keys, *HOUR], "full"),
        "subzone_prices",
    )


def market_bills(energy_bills: DataFrame, pool_bills: DataFrame) -> DataFrame:
    """Union the energy bills per type, month and zone with the pools per type and month."""
    return _cast_to_schema(
        _union_parts("line_type", energy=energy_bills, pool=pool_bills), "market_bills"
    )
