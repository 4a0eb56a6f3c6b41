"""Unaccounted-for energy (UFE): a zone's load in excess of its metered usage and known losses."""

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.functions.dates import month_of
from wattfold.functions.numbers import safe_divide
from wattfold.operators.crowds import HeavyKeySketch
from wattfold.operators.gathering import aggregate_for_join, repartition_by_size
from wattfold.operators.sizing import broadcast_if_small
from wattfold.operators.totals import group_totals
from wattfold.rules import FLAT_UFE_UTILITIES, HOURLY_UFE_UTILITIES, KWH_PER_MWH
from wattfold.sources.schemas import (
    ACCOUNT_DAY,
    ACCOUNT_MONTH,
    UTILITY_MONTH,
    UTILITY_ZONE_HOUR,
)


def zone_ufe(subzone_prices: DataFrame) -> DataFrame:
    """Sum ``ufe_mwh`` across subzones per utility, zone and hour, omitting hours with no reported value."""
    reported = subzone_prices.where(
        F.col("ufe_mwh").isNotNull() & F.col("utility_id").isin(HOURLY_UFE_UTILITIES)
    )
    return group_totals(reported, UTILITY_ZONE_HOUR, ufe_mwh="ufe_mwh")


def zone_hourly_totals(
    adjusted_usage: DataFrame, subzone_prices: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Sum loss-adjusted usage into hourly ``zone_total_kwh``, alongside ``ufe_mwh`` and any ``extra_aggs``.

    The result has at most one row per row of ``subzone_prices``.
    """
    totals = (
        adjusted_usage.where(F.col("utility_id").isin(HOURLY_UFE_UTILITIES))
        .groupBy(UTILITY_ZONE_HOUR)
        .agg(*extra_aggs, F.sum("adjusted_kwh").alias("zone_total_kwh"))
    )
    return totals.join(broadcast_if_small(zone_ufe(subzone_prices)), UTILITY_ZONE_HOUR)


def distinct_zone_totals(
    zone_totals: DataFrame, adjusted_usage: DataFrame | None = None
) -> DataFrame:
    """Deduplicate externally supplied zone totals, keyed by hour or by account and hour.

    Each hour has one total, or several if the source has conflicting values. The result is partitioned
    for the join to ``adjusted_usage``: either by hour alone, or by account and day.
    """
    keys = _total_keys(zone_totals)
    values = [(F.col(name) + 0.0).alias(name) for name in ("zone_total_kwh", "ufe_mwh")]
    if "account_id" in keys:
        sized_like = zone_totals if adjusted_usage is None else adjusted_usage
        return aggregate_for_join(
            zone_totals.select(*keys, *values),
            ACCOUNT_DAY,
            lambda rows: rows.distinct(),
            sized_like,
        )
    distinct_values = F.collect_set(F.struct(*values))
    return (
        zone_totals.groupBy(keys)
        .agg(distinct_values.alias("totals"))
        .select(*keys, F.inline("totals"))
    )


def allocate_hourly_ufe(adjusted_usage: DataFrame, zone_totals: DataFrame) -> DataFrame:
    """Add ``settled_kwh`` for utilities that allocate UFE hourly, in proportion to usage.

    Hours without a zone total are dropped; a total of zero yields null.
    """
    hourly_usage = adjusted_usage.where(F.col("utility_id").isin(HOURLY_UFE_UTILITIES))
    return _with_totals(hourly_usage, zone_totals, "inner").withColumn(
        "settled_kwh", _with_hourly_share()
    )


def settled_months(
    adjusted_usage: DataFrame,
    zone_totals: DataFrame,
    sketch: HeavyKeySketch | None = None,
) -> DataFrame:
    """Aggregate :func:`allocate_hourly_ufe` per account and month into ``pair_count`` and kWh totals.

    The allocation is linear in usage, so usage is pre-aggregated per account and hour before joining the
    totals. Each account then contributes one row per hour to the join, regardless of its meter count.
    ``sketch`` optionally supplies the heavy account-day keys.
    """
    keys = [*UTILITY_ZONE_HOUR, "account_id"]
    pairs = adjusted_usage.select(*keys, F.lit(1).alias("pair_count"), "adjusted_kwh")
    sum_by_hour = partial(
        group_totals, keys=keys, pair_count="pair_count", adjusted_kwh="adjusted_kwh"
    )
    hourly_usage = aggregate_for_join(
        pairs, ACCOUNT_DAY, sum_by_hour, adjusted_usage, sketch
    )
    settled_usage = allocate_hourly_ufe(hourly_usage, zone_totals).withColumn(
        "bill_month", month_of("reading_date")
    )
    sums = {name: name for name in ("pair_count", "adjusted_kwh", "settled_kwh")}
    return group_totals(settled_usage, ACCOUNT_MONTH, **sums)


def with_settled_kwh(
    adjusted_usage: DataFrame,
    monthly_rates: DataFrame,
    zone_totals: DataFrame,
    sketch: HeavyKeySketch | None = None,
) -> DataFrame:
    """Add ``settled_kwh`` using each utility's UFE method, and a ``settles`` flag for rows where one applies.

    Flat-rate utilities apply the month's ``ufe_rate``, yielding null if it is missing. The others
    follow :func:`allocate_hourly_ufe`. With per-account totals, rows of accounts with many meters stay
    distributed to avoid skew; ``sketch`` optionally supplies the heavy account-day keys.
    """
    is_flat = F.col("utility_id").isin(FLAT_UFE_UTILITIES)
    is_hourly = F.col("utility_id").isin(HOURLY_UFE_UTILITIES) & F.col("has_total")
    settled_kwh = F.when(is_flat, F.col("adjusted_kwh") * (1 + F.col("ufe_rate"))).when(
        is_hourly, _with_hourly_share()
    )
    rated = adjusted_usage.join(
        broadcast_if_small(monthly_rates.select(*UTILITY_MONTH, "ufe_rate")),
        UTILITY_MONTH,
        "left",
    )
    totals = zone_totals.withColumn("has_total", F.lit(True))
    if "account_id" in totals.columns:
        joined = _with_account_totals(
            rated,
            totals,
            adjusted_usage,
            sketch or HeavyKeySketch(adjusted_usage, ACCOUNT_DAY),
        )
    else:
        joined = _with_totals(rated, totals, "left")
    return joined.withColumns(
        {"settled_kwh": settled_kwh, "settles": is_flat | is_hourly}
    ).drop("has_total")


def _with_account_totals(
    usage: DataFrame, totals: DataFrame, sized_like: DataFrame, sketch: HeavyKeySketch
) -> DataFrame:
    """Left join per-account totals, broadcasting those of heavy account-day keys to avoid shuffling their rows."""
    if not sketch.any_at(ACCOUNT_DAY):
        return _with_totals(
            repartition_by_size(usage, ACCOUNT_DAY, sized_like), totals, "left"
        )
    heavy_keys = sketch.keys_at(ACCOUNT_DAY)
    heavy_rows, light_rows = (
        usage.join(heavy_keys, ACCOUNT_DAY, join_type) for join_type in ("semi", "anti")
    )
    heavy_joined = _with_totals(
        heavy_rows, F.broadcast(totals.join(heavy_keys, ACCOUNT_DAY, "semi")), "left"
    )
    return heavy_joined.union(
        _with_totals(
            repartition_by_size(light_rows, ACCOUNT_DAY, sized_like), totals, "left"
        )
    )


def _with_totals(usage: DataFrame, totals: DataFrame, how: str) -> DataFrame:
    if "account_id" not in totals.columns:
        return usage.join(totals, UTILITY_ZONE_HOUR, how)
    aliases = {
        key: f"total_{key}" for key in dict.fromkeys([*ACCOUNT_DAY, *UTILITY_ZONE_HOUR])
    }
    # Spark shuffles on every equi-join key. A single-value ``between`` preserves the account-day partitioning.
    conditions = (
        (
            F.col(key) == F.col(alias)
            if key in ACCOUNT_DAY
            else F.col(key).between(F.col(alias), F.col(alias))
        )
        for key, alias in aliases.items()
    )
    return usage.join(
        totals.withColumnsRenamed(aliases), reduce(and_, conditions), how
    ).drop(*aliases.values())


def _total_keys(zone_totals: DataFrame) -> list[str]:
    return (
        [*UTILITY_ZONE_HOUR, "account_id"]
        if "account_id" in zone_totals.columns
        else UTILITY_ZONE_HOUR
    )


def _with_hourly_share() -> Column:
    return (
        F.col("adjusted_kwh")
        + safe_divide("adjusted_kwh", "zone_total_kwh") * F.col("ufe_mwh") * KWH_PER_MWH
    )
