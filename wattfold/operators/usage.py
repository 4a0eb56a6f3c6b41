"""Billable readings at the grains required by downstream steps.

A reading is billable from its account's go-live date through the end of the cancellation month, or in
an explicit list of active months. This depends only on the account and date, so readings are aggregated
as far as possible before the join to accounts. Every result includes ``bill_month`` and all columns of
``accounts``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattfold.functions.dates import HOURS_PER_DAY, month_of
from wattfold.operators.accounts import is_active_or_default, not_cancelled_before
from wattfold.operators.crowds import HeavyKeySketch
from wattfold.operators.gathering import (
    repartition_by_size,
    pack,
    decode_fixed_point,
    encode_fixed_point,
    unpack,
)
from wattfold.operators.joins import join_accounts, salted_join
from wattfold.operators.sizing import fits_broadcast
from wattfold.operators.totals import group_totals
from wattfold.sources.schemas import ACCOUNT_DAY, ACCOUNT_HOUR, ACCOUNT_MONTH

ACCOUNT_ATTRIBUTES = ["utility_id", "zone_id", "voltage_level", "service_class"]
READING_DEDUP_KEYS = [*ACCOUNT_HOUR, "usage_kwh"]
INTRADAY_COLUMNS = ["reading_hour", "usage_kwh"]


def is_billable(joined: DataFrame) -> Column:
    """Return a predicate for billable readings, which must already be joined to their accounts."""
    is_active = is_active_or_default(joined, not_cancelled_before(F.col("bill_month")))
    return (F.col("reading_date") >= F.col("go_live_date")) & is_active


def _filter_billable(joined: DataFrame) -> DataFrame:
    return joined.withColumn("bill_month", month_of("reading_date")).where(
        is_billable(joined)
    )


def sketch_heavy_reading_keys(readings: DataFrame) -> HeavyKeySketch:
    """Build a sketch of the accounts, account-days and duplicate readings that make up a large share of the rows."""
    return HeavyKeySketch(readings, ["account_id"], ACCOUNT_DAY, READING_DEDUP_KEYS)


def _with_account(
    readings: DataFrame,
    accounts: DataFrame,
    crowds: HeavyKeySketch,
    distinct: bool = False,
) -> DataFrame:
    aggregator, shuffle = (
        (_count_copies, _count_copies_by_day) if distinct else (None, None)
    )
    # Aggregating shuffles even if accounts are broadcast. Salt buckets colocate an account's hours, aiding compression.
    use_broadcast = fits_broadcast(accounts) and (
        aggregator is None or fits_broadcast(readings)
    )
    # Identical readings share a salt bucket. If they alone cause skew, heavy accounts are scanned separately.
    if use_broadcast or crowds.any_at(READING_DEDUP_KEYS):
        return join_accounts(
            readings,
            accounts,
            fold=aggregator,
            find_heavy=partial(crowds.keys_at, ["account_id"]),
        )
    # A day produces one packed row per bucket it uses, so spread days over all buckets only if an account-day is heavy.
    colocate_by = (
        ["reading_date"] if distinct and not crowds.any_at(ACCOUNT_DAY) else []
    )
    return salted_join(
        readings,
        accounts,
        crowds.lanes_at(["account_id"]),
        READING_DEDUP_KEYS[1:],
        shuffle,
        colocate_by,
    )


def billable_usage(
    readings: DataFrame, accounts: DataFrame, crowds: HeavyKeySketch | None = None
) -> DataFrame:
    """Return all billable readings, including duplicates. Steps can share a :func:`sketch_heavy_reading_keys` result."""
    return _filter_billable(
        _with_account(readings, accounts, crowds or sketch_heavy_reading_keys(readings))
    )


def distinct_billable_usage(
    readings: DataFrame, accounts: DataFrame, crowds: HeavyKeySketch | None = None
) -> DataFrame:
    """Deduplicate billable readings by account, hour and usage value, regardless of meter.

    ``copies`` holds the original reading count, for charges that bill every duplicate.
    """
    # Spark infers this filter for only some downstream joins. Applying it explicitly lets them all reuse one shuffle.
    hourly_readings = readings.where(F.col("reading_hour").isNotNull()).select(
        READING_DEDUP_KEYS
    )
    return _filter_billable(
        _with_account(
            hourly_readings,
            accounts,
            crowds or sketch_heavy_reading_keys(readings),
            distinct=True,
        )
    )


def _count_copies(readings: DataFrame) -> DataFrame:
    return readings.groupBy(readings.columns).agg(F.count("*").alias("copies"))


def _count_copies_by_day(
    readings: DataFrame, keys: list[str], sized_like: DataFrame
) -> list[DataFrame]:
    """Like :func:`_count_copies`, but shuffle packed daily rows by ``keys`` instead of hourly rows.

    A day with a single packed row and no repeated hour has no duplicates. Only the remaining days need
    the hash aggregate, whose hash tables hold every input row and spill when full.
    """
    packed_days = repartition_by_size(
        encode_fixed_point(pack(readings, INTRADAY_COLUMNS), "usage_kwh"),
        keys,
        sized_like,
    )
    is_single_row = F.count("*").over(Window.partitionBy(*keys, "reading_date")) == 1
    has_unique_hours = F.size(F.array_distinct("reading_hour")) == F.size(
        "reading_hour"
    )
    flagged = decode_fixed_point(
        packed_days.withColumn("single", is_single_row & has_unique_hours), "usage_kwh"
    )
    unique, remaining = (
        unpack(flagged.where(predicate).drop("single"), INTRADAY_COLUMNS, keys)
        for predicate in ("single", "NOT single")
    )
    # Adding zero normalizes -0.0 to 0.0, matching groupBy.
    return [
        unique.withColumns({"usage_kwh": F.col("usage_kwh") + 0, "copies": F.lit(1)}),
        _count_copies(remaining),
    ]


def billable_totals(daily_totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join account-day totals to their accounts and keep the billable rows.

    An account's row count is bounded by the number of days, regardless of meter count, so there are no hot keys.
    """
    return _filter_billable(daily_totals.join(accounts, "account_id"))


def load_curves(readings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build 24 hourly ``loads`` starting at ``first_hour`` per billable account and day. Unmeasured hours are null.

    Hour labels outside 1 to 24 produce extra rows. Any portfolio needs just one scan, and only daily rows are shuffled.
    """
    hour = F.col("reading_hour").cast("long")
    indexed = readings.where(F.col("usage_kwh").isNotNull()).withColumn(
        "place", F.pmod(hour - 1, F.lit(HOURS_PER_DAY))
    )
    loads = F.array(
        *(
            F.sum(F.when(F.col("place") == index, F.col("usage_kwh")))
            for index in range(HOURS_PER_DAY)
        )
    )
    curves = indexed.groupBy(
        *ACCOUNT_DAY, (hour - F.col("place")).alias("first_hour")
    ).agg(loads.alias("loads"))
    return billable_totals(curves, accounts)


def explode_load_curves(curves: DataFrame) -> DataFrame:
    """Explode :func:`load_curves` into one row per measured hour, with ``reading_hour`` and ``usage_kwh``."""
    return (
        curves.select("*", F.posexplode("loads").alias("place", "usage_kwh"))
        .where(F.col("usage_kwh").isNotNull())
        .withColumn(
            "reading_hour", (F.col("first_hour") + F.col("place")).try_cast("int")
        )
        .drop("first_hour", "loads", "place")
    )


def hourly_usage(readings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum billable ``usage_kwh`` per account, date and hour, omitting hours without a measured value."""
    return explode_load_curves(load_curves(readings, accounts))


def daily_usage(readings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum billable ``usage_kwh`` per account and date."""
    return billable_totals(
        group_totals(readings, ACCOUNT_DAY, usage_kwh="usage_kwh"), accounts
    )


def monthly_usage(readings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum billable ``usage_kwh`` per account and month, keeping the account attributes that determine rates."""
    return group_totals(
        daily_usage(readings, accounts),
        [*ACCOUNT_MONTH, *ACCOUNT_ATTRIBUTES],
        usage_kwh="usage_kwh",
    )
