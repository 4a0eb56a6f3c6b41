"""Balance daily usage to the utilities' monthly totals while preserving each zone's daily load shape."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.numbers import round_to
from wattfold.operators.joins import join_skewed
from wattfold.operators.sizing import count_fits_broadcast
from wattfold.operators.usage import daily_usage
from wattfold.sources.inputs import Inputs, Source, open_inputs
from wattfold.sources.schemas import ACCOUNT_MONTH, ZONE_MONTH
from wattfold.sources.workspace import materialize

# The query plan grows with every iteration, so truncate its lineage at this interval.
ITERATIONS_PER_PLAN = 5


def balanced_daily_usage(
    spark: SparkSession, source: Source, *, sweeps: int = 10
) -> DataFrame:
    """Scale each account's positive daily usage so that it sums to the utility's monthly total.

    Uses iterative proportional fitting: each iteration scales daily usage to the zone's metered shape,
    then each account to its total. Account factors are derived from the zone's daily factors, so this
    small table is the only state, and no iteration shuffles or rewrites the accounts' daily usage.
    """
    account_months = materialize(_account_months(open_inputs(spark, source)))
    can_broadcast = count_fits_broadcast(account_months.select(ZONE_MONTH).distinct())

    scaled = account_months.withColumn("account_factor", F.lit(1.0))
    for iteration in range(1, sweeps + 1):
        factors = _day_factors(scaled)
        if iteration % ITERATIONS_PER_PLAN == 0 or not can_broadcast:
            factors = materialize(factors)
        scaled = join_skewed(account_months, factors, ZONE_MONTH, small=can_broadcast)
        month_kwh = F.aggregate(
            "days", F.lit(0.0), lambda acc, day: acc + _scaled_by_day(day)
        )
        scaled = scaled.withColumn("account_factor", F.col("target_kwh") / month_kwh)

    day = F.col("day")
    return scaled.withColumn("day", F.explode("days")).select(
        *ACCOUNT_MONTH,
        "zone_id",
        "day.reading_date",
        "day.metered_kwh",
        (_scaled_by_day(day) * F.col("account_factor")).alias("balanced_kwh"),
    )


def _account_months(inputs: Inputs) -> DataFrame:
    """Return one row per account-month with a target and a ``days`` array of up to 31 positive daily totals."""
    targets = inputs.comparison_values.select(
        *ACCOUNT_MONTH, F.col("original_usage_kwh").alias("target_kwh")
    )
    return (
        daily_usage(
            inputs.meter_readings, inputs.accounts.where(F.col("zone_id").isNotNull())
        )
        .withColumn("metered_kwh", round_to(F.col("usage_kwh"), 3))
        .where(F.col("metered_kwh") > 0)
        .groupBy(*ACCOUNT_MONTH, "zone_id")
        .agg(F.collect_list(F.struct("reading_date", "metered_kwh")).alias("days"))
        .join(targets.where(F.col("target_kwh") > 0), ACCOUNT_MONTH)
    )


def _day_factors(scaled: DataFrame) -> DataFrame:
    """Compute the scaling factors that restore each day's metered total, per zone and month.

    The true daily targets are these totals times a constant per zone and month, which cancels out
    when the accounts are scaled.
    """
    factor = F.sum("metered_kwh") / F.sum(
        F.col("metered_kwh") * F.col("account_factor")
    )
    return (
        scaled.select(*ZONE_MONTH, "account_factor", F.inline("days"))
        .groupBy(*ZONE_MONTH, "reading_date")
        .agg(factor.alias("factor"))
        .groupBy(ZONE_MONTH)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("reading_date", "factor"))
            ).alias("day_factors")
        )
    )


def _scaled_by_day(day: Column) -> Column:
    return day["metered_kwh"] * F.col("day_factors")[day["reading_date"]]
