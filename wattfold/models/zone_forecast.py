"""A week-ahead forecast of each zone's hourly load, for day-ahead purchases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattfold.functions.dates import CLOCK_HOURS, is_weekend
from wattfold.functions.numbers import coalesce_to_one
from wattfold.operators.totals import group_totals
from wattfold.operators.usage import billable_usage
from wattfold.rules import DEFAULT_MONTH, DEFAULT_YEAR
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.schemas import ZONE_HOUR
from wattfold.sources.workspace import materialize

DEFAULT_FIRST_DAY = date(DEFAULT_YEAR, DEFAULT_MONTH, 25)
RECENT_DAYS = 7


def zone_load_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = DEFAULT_FIRST_DAY,
    days: int = 7,
    history_days: int = 24
) -> DataFrame:
    """Forecast each zone's hourly ``predicted_kwh`` starting on ``first_day``, using the preceding days.

    The load profile is the historical median by hour and day type (weekday or weekend), which is robust
    to spikes and outages. It is scaled by the last week's median ratio of actual to profile load.
    ``actual_kwh`` and ``baseline_kwh`` (the zone's historical mean) are included for comparison.
    """
    inputs = open_inputs(spark, source)
    start = first_day - timedelta(history_days)
    end = first_day + timedelta(days - 1)
    day = F.col("reading_date")
    billable = billable_usage(
        inputs.meter_readings.where(day.between(start, end)),
        inputs.accounts.where(F.col("zone_id").isNotNull()),
    )
    loads = materialize(group_totals(billable, ZONE_HOUR, actual_kwh="usage_kwh"))
    hourly_grid = (
        loads.where(day < first_day)
        .select("zone_id")
        .distinct()
        .withColumn("reading_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .withColumn("reading_hour", F.explode(F.lit(list(CLOCK_HOURS))))
        .join(loads, ZONE_HOUR, "left")
        .fillna({"actual_kwh": 0.0})
    )

    # Window partitions stay small: each zone has one row per hour of the period, regardless of account count.
    zone_window = Window.partitionBy("zone_id")
    profile_window = Window.partitionBy("zone_id", "reading_hour", is_weekend())
    past_kwh = F.when(day < first_day, F.col("actual_kwh"))
    profile_kwh = F.col("usual_kwh")
    recent_ratio = F.when(
        (day >= first_day - timedelta(RECENT_DAYS))
        & (profile_kwh > 0)
        & (past_kwh > 0),
        past_kwh / profile_kwh,
    )
    predicted = F.coalesce(profile_kwh, "baseline_kwh") * coalesce_to_one(
        F.median(recent_ratio).over(zone_window)
    )
    return (
        hourly_grid.withColumn("baseline_kwh", F.avg(past_kwh).over(zone_window))
        .withColumn("usual_kwh", F.median(past_kwh).over(profile_window))
        .select(
            *ZONE_HOUR,
            "actual_kwh",
            "baseline_kwh",
            F.greatest(predicted, F.lit(0.0)).alias("predicted_kwh")
        )
        .where(day >= first_day)
    )
