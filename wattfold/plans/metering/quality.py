"""Data quality checks for meter readings: gaps, stuck values, spikes and late arrivals.

Windows run over a single meter's current readings. These are deduplicated to one row per hour, so
partition size is bounded by the date range, regardless of resent readings or account size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattfold.functions.dates import (
    date_from_hour_index,
    hour_from_hour_index,
    month_of,
)
from wattfold.operators.gathering import aggregate_by_keys
from wattfold.operators.readings import (
    current_readings_by_meter,
    meter_series,
    meter_window,
)
from wattfold.operators.totals import group_totals
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.schemas import (
    ACCOUNT_MONTH,
    HOUR,
    METER,
    METER_DAY,
    METER_HOUR,
    UTILITY_MONTH,
)


def _interval_columns(start_index: Column, end_index: Column) -> list[Column]:
    return [
        date_from_hour_index(start_index).alias("start_date"),
        hour_from_hour_index(start_index).alias("start_hour"),
        date_from_hour_index(end_index).alias("end_date"),
        hour_from_hour_index(end_index).alias("end_hour"),
    ]


def reading_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the intervals with no valid value between two readings of the same meter and month."""
    slot = F.col("slot")
    next_slot = F.col("following")
    return (
        meter_series(open_inputs(spark, source).meter_readings)
        .withColumn("following", F.lead(slot).over(meter_window().orderBy(*HOUR)))
        .where(
            (next_slot > slot + 1)
            & (date_from_hour_index(next_slot) <= F.last_day("reading_date"))
        )
        .select(
            *METER,
            *_interval_columns(slot + 1, next_slot - 1),
            (next_slot - slot - 1).alias("missing_hours"),
        )
    )


def reading_gap_fill(
    spark: SparkSession, source: Source, *, longest_gap: int = 2
) -> DataFrame:
    """Return all valid current readings, with short gaps linearly interpolated and flagged ``estimated``."""
    window = meter_window().orderBy(*HOUR)
    usage = F.col("usage_kwh")
    hours_to_next = F.col("next_slot") - F.col("slot")
    step = F.col("step")
    hours_to_fill = F.when(
        hours_to_next <= longest_gap + 1, hours_to_next - 1
    ).otherwise(0)
    interpolated = usage + (F.col("next_usage") - usage) * step / hours_to_next
    return (
        meter_series(open_inputs(spark, source).meter_readings)
        .withColumns(
            {
                "next_slot": F.lead("slot").over(window),
                "next_usage": F.lead(usage).over(window),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .select(
            *METER,
            date_from_hour_index(F.col("slot") + step).alias("reading_date"),
            hour_from_hour_index(F.col("slot") + step).alias("reading_hour"),
            F.when(step == 0, usage).otherwise(interpolated).alias("usage_kwh"),
            (step > 0).alias("estimated"),
        )
    )


def stuck_meter_runs(
    spark: SparkSession, source: Source, *, shortest_run: int = 6
) -> DataFrame:
    """Return runs of consecutive hours in which a meter repeats the same non-zero value."""
    window = meter_window().orderBy(*HOUR)
    slot = F.col("slot")
    usage = F.col("usage_kwh")
    start = F.col("first")
    end = F.col("last")
    is_repeated = (
        (F.lead(slot).over(window) == slot + 1)
        & (F.lead(usage).over(window) == usage)
        & (usage != 0)
    )
    # Filter before grouping into runs: only a few rows have the same value as the next hour.
    return (
        meter_series(open_inputs(spark, source).meter_readings)
        .withColumn("repeated", is_repeated)
        .where("repeated")
        .withColumn("run", slot - F.row_number().over(window))
        .groupBy(*METER, "usage_kwh", "run")
        .agg(F.min(slot).alias("first"), (F.max(slot) + 1).alias("last"))
        .select(
            *METER,
            *_interval_columns(start, end),
            (end - start + 1).alias("run_hours"),
            "usage_kwh",
        )
        .where(F.col("run_hours") >= shortest_run)
    )


def usage_spikes(
    spark: SparkSession, source: Source, *, factor: float = 8
) -> DataFrame:
    """Return current readings above ``factor`` times the lower median of positive usage per meter and month."""
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY usage_kwh)")
    return (
        current_readings_by_meter(open_inputs(spark, source).meter_readings)
        .where(F.col("usage_kwh") > 0)
        .select(
            *METER_HOUR,
            "usage_kwh",
            lower_median.over(meter_window(month_of("reading_date"))).alias(
                "median_kwh"
            ),
        )
        .where(F.col("usage_kwh") > factor * F.col("median_kwh"))
    )


def _slots(readings: DataFrame) -> DataFrame:
    """Return one row per meter-hour with its first ``arrival`` date and a ``revised`` flag."""
    non_nulls = F.count("usage_kwh")
    is_revised = (non_nulls > 0) & (
        (non_nulls < F.count("*")) | (F.min("usage_kwh") != F.max("usage_kwh"))
    )
    arrival_date = F.min("received_at").cast("date")
    return readings.groupBy(METER_HOUR).agg(
        arrival_date.alias("arrival"), is_revised.alias("revised")
    )


def reading_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and revised meter-hours by month, utility and days until first arrival.

    ``complete_share`` is the cumulative fraction received within that delay. Unknown accounts have a null utility.
    """
    inputs = open_inputs(spark, source)
    per_account = (
        aggregate_by_keys(inputs.meter_readings, METER_DAY, _slots)
        .withColumns(
            {
                "bill_month": month_of("reading_date"),
                "delay_days": F.datediff("arrival", "reading_date"),
            }
        )
        .groupBy(*ACCOUNT_MONTH, "delay_days")
        .agg(F.count("*").alias("slots"), F.count_if("revised").alias("revised"))
        .join(inputs.accounts, "account_id", "left")
    )
    window = Window.partitionBy(*UTILITY_MONTH)
    cumulative_share = F.sum("slot_count").over(window.orderBy("delay_days")) / F.sum(
        "slot_count"
    ).over(window)
    per_delay = group_totals(
        per_account,
        [*UTILITY_MONTH, "delay_days"],
        slot_count="slots",
        revised_count="revised",
    )
    return per_delay.withColumn("complete_share", cumulative_share)
