"""Line losses: the energy that must be purchased in addition to metered usage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.functions.dates import days_in_month, month_of
from wattfold.functions.numbers import coalesce_to_one
from wattfold.operators.accounts import in_each_month
from wattfold.operators.sizing import broadcast_if_small
from wattfold.sources.schemas import ACCOUNT_MONTH, VOLTAGE_MONTH


def with_special_losses(accounts: DataFrame, account_factors: DataFrame) -> DataFrame:
    """Add ``special_losses``, a map from bill month to the account-specific loss multiplier.

    Denormalizing the factors onto the account row avoids a second join of hourly data by account.
    """
    losses_by_account = (
        account_factors.where(F.col("special_loss_factor").isNotNull())
        .groupBy("account_id")
        .agg(
            F.map_from_entries(
                F.collect_set(F.struct("bill_month", "special_loss_factor"))
            ).alias("special_losses")
        )
    )
    return accounts.join(losses_by_account, "account_id", "left")


def special_loss() -> Column:
    """Look up the bill month's multiplier in the map from :func:`with_special_losses`, defaulting to 1."""
    return coalesce_to_one(F.try_element_at("special_losses", F.col("bill_month")))


def standard_factors(loss_factors: DataFrame) -> DataFrame:
    """Return the distinct standard multipliers per utility, voltage level and month.

    Service class is ignored, so classes with different multipliers produce multiple rows.
    """
    standard = loss_factors.where(F.col("factor_kind") == "standard")
    return standard.select(*VOLTAGE_MONTH, "adjustment_factor").distinct()


def voltage_row_counts(loss_factors: DataFrame) -> DataFrame:
    """Count the voltage loss rows per utility, voltage level and month as ``voltage_rows``."""
    voltage_factors = loss_factors.where(F.col("factor_kind") == "voltage")
    return voltage_factors.groupBy(VOLTAGE_MONTH).agg(
        F.count("*").alias("voltage_rows")
    )


def apply_special_loss(usage: DataFrame) -> DataFrame:
    """Add ``special_kwh``, the usage scaled by the account-specific loss multiplier."""
    return usage.withColumn("special_kwh", F.col("usage_kwh") * special_loss())


def apply_standard_loss(usage: DataFrame, loss_factors: DataFrame) -> DataFrame:
    """Add ``adjusted_kwh``, producing one row per standard multiplier for the reading's voltage level.

    A reading without a multiplier is dropped, and one with two distinct multipliers is counted twice.
    """
    joined = usage.join(
        broadcast_if_small(standard_factors(loss_factors)), VOLTAGE_MONTH
    )
    return joined.withColumn(
        "adjusted_kwh", F.col("adjustment_factor") * F.col("special_kwh")
    )


def derive_special_loss(
    records: DataFrame, until: date, since: date | None = None
) -> DataFrame:
    """Compute one day-weighted multiplier per account and month from effective-dated loss records.

    A record has ``account_id``, ``valid_from``, ``valid_to`` (both inclusive; a null end is open-ended) and
    ``loss_factor``. Days without a record use a multiplier of 1. Where records overlap, the latest start
    date takes precedence, with ties broken by the higher factor. Records that lack a start date or a
    positive factor, or that end before they start, are ignored.

    Each account gets a row for every month, covered or not, from its first record (or ``since``, if later)
    through ``until``. No record can change the end month or add rows to another account.
    """
    valid_records = _filter_valid_records(records)
    # Placeholders have no factor, so they have the lowest precedence and only fill in uncovered months.
    placeholders = valid_records.groupBy("account_id").agg(
        F.min("valid_from").alias("valid_from")
    )
    first_month = month_of(F.greatest("valid_from", F.lit(since)))
    last_month = month_of(F.least("valid_to", F.lit(until)))
    offsets = F.explode(
        F.sequence(F.lit(0), F.months_between(last_month, first_month).cast("int"))
    )
    in_range = valid_records.unionByName(placeholders, allowMissingColumns=True).where(
        first_month <= last_month
    )
    return _weight_by_day(
        in_range.withColumn("step", offsets).withColumn(
            "bill_month", F.add_months(first_month, "step")
        )
    )


def special_loss_in(records: DataFrame, months: Sequence[date]) -> DataFrame:
    """Like :func:`derive_special_loss`, but only for the given months in which an account has a covered day."""
    return _weight_by_day(in_covered_months(records, months))


def in_covered_months(records: DataFrame, months: Sequence[date]) -> DataFrame:
    """Expand each valid loss record into one row per given ``bill_month`` that it overlaps."""
    has_started = F.col("valid_from") <= F.last_day("bill_month")
    not_expired = F.col("valid_to").isNull() | (
        F.col("valid_to") >= F.col("bill_month")
    )
    return in_each_month(_filter_valid_records(records), months).where(
        has_started & not_expired
    )


def _filter_valid_records(records: DataFrame) -> DataFrame:
    has_valid_range = F.col("valid_from") <= F.coalesce("valid_to", "valid_from")
    valid_records = records.where(has_valid_range & (F.col("loss_factor") > 0))
    return valid_records.select("account_id", "valid_from", "valid_to", "loss_factor")


def _weight_by_day(record_months: DataFrame) -> DataFrame:
    first_day = F.day(F.greatest("valid_from", "bill_month")).alias("first_day")
    last_day = F.day(F.least("valid_to", F.last_day("bill_month"))).alias("last_day")
    # A month has fewer than 500 possible day intervals, so the collected list is bounded regardless of record count.
    account_months = (
        record_months.groupBy(*ACCOUNT_MONTH, first_day, last_day)
        .agg(F.max(F.struct("valid_from", "loss_factor")).alias("record"))
        .groupBy(ACCOUNT_MONTH)
        .agg(
            F.collect_list(F.struct("record", "first_day", "last_day")).alias(
                "stretches"
            )
        )
    )

    def get_daily_factor(day: Column) -> Column:
        covering = F.filter(
            "stretches",
            lambda interval: day.between(interval["first_day"], interval["last_day"]),
        )
        return F.array_max(covering)["record"]["loss_factor"]

    num_days = days_in_month("bill_month")
    factor_sum = F.aggregate(
        "factors", F.lit(0.0), lambda acc, factor: acc + coalesce_to_one(factor)
    )
    return account_months.withColumn(
        "factors", F.transform(F.sequence(F.lit(1), num_days), get_daily_factor)
    ).select(
        *ACCOUNT_MONTH,
        num_days.alias("days_in_month"),
        F.size(F.array_compact("factors")).alias("covered_days"),
        (factor_sum / num_days).alias("special_loss_factor"),
    )
