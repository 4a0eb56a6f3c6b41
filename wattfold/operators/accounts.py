"""Monthly account activity, days in service and estimated usage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.functions.dates import days_in_month, month_of
from wattfold.rules import NEW_COHORT, PRIOR_COHORT
from wattfold.sources.schemas import ACCOUNT_MONTH


def not_cancelled_before(day: Column) -> Column:
    """Return whether ``cancel_date`` is null or falls on or after ``day``."""
    return F.col("cancel_date").isNull() | (F.col("cancel_date") >= day)


def in_each_month(df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Replicate each row for every given month, adding ``bill_month``."""
    # Keep a single month as a literal to allow predicate pushdown.
    month = (
        F.lit(months[0])
        if len(months) == 1
        else F.explode(F.lit(list(months)).cast("array<date>"))
    )
    return df.withColumn("bill_month", month)


def join_listed_months(
    accounts: DataFrame, account_months: DataFrame, output_col: str, how: str = "inner"
) -> DataFrame:
    """Join each account to an array of its distinct bill months in ``account_months``."""
    months = account_months.groupBy("account_id").agg(
        F.collect_set("bill_month").alias(output_col)
    )
    return accounts.join(months, "account_id", how)


def is_active_or_default(df: DataFrame, default: Column) -> Column:
    """Return whether ``active_months`` contains ``bill_month``, or ``default`` if ``active_months`` is absent."""
    return (
        F.array_contains("active_months", F.col("bill_month"))
        if "active_months" in df.columns
        else default
    )


def filter_active(account_months: DataFrame) -> DataFrame:
    """Keep accounts listed as active or, by default, those in service on any day of ``bill_month``.

    Adds ``active_days``, ``days_in_month`` and ``capacity_fraction``, the fraction of the month for
    which the account is charged for capacity.
    """
    first_day = F.col("bill_month")
    last_day = F.last_day("bill_month")
    is_active = is_active_or_default(
        account_months,
        (F.col("go_live_date") <= last_day) & not_cancelled_before(first_day),
    )
    overlap_days = (
        F.datediff(
            F.least("cancel_date", last_day), F.greatest("go_live_date", first_day)
        )
        + 1
    )
    active_days = F.greatest(overlap_days, F.lit(0))
    month_days = days_in_month(first_day)
    return account_months.where(is_active).withColumns(
        {
            "active_days": active_days,
            "days_in_month": month_days,
            "capacity_fraction": active_days / month_days,
        }
    )


def classify_cohorts(active_accounts: DataFrame) -> DataFrame:
    """Add ``cohort`` based on whether the account was already live in the same month a year earlier."""
    was_live = F.col("go_live_date") < F.add_months("bill_month", -11)
    return active_accounts.withColumn(
        "cohort", F.when(was_live, PRIOR_COHORT).otherwise(NEW_COHORT)
    )


def estimate_usage(
    cohorts: DataFrame, readings: DataFrame, comparison_values: DataFrame
) -> DataFrame:
    """Add ``usage_kwh``, the account's usage in the same month a year earlier.

    Accounts that were live then use the sum of their readings; new accounts use the utility-reported
    total. Accounts with no history in their cohort's source are dropped, with no fallback.
    """
    metered = (
        readings.groupBy(month_of("reading_date").alias("bill_month"), "account_id")
        .agg(F.sum("usage_kwh").alias("usage_kwh"))
        .withColumn("cohort", F.lit(PRIOR_COHORT))
    )
    reported = comparison_values.select(
        *ACCOUNT_MONTH,
        F.col("original_usage_kwh").alias("usage_kwh"),
        F.lit(NEW_COHORT).alias("cohort")
    )
    history = metered.unionByName(reported).withColumn(
        "bill_month", F.add_months("bill_month", 12)
    )
    return cohorts.join(history, [*ACCOUNT_MONTH, "cohort"])
