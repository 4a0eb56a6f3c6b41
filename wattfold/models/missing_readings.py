"""Imputation of hourly meter readings with null usage."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wattfold.functions.dates import is_clock_hour, is_weekend, month_of
from wattfold.functions.numbers import coalesce_to_one, or_zero, safe_divide
from wattfold.operators.readings import current_readings_by_meter, meter_window
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.schemas import METER, METER_HOUR
from wattfold.sources.workspace import materialize_as_table

# Shrinkage weight of the meter's long-run profile, as a pseudo-count added to the month's readings.
PROFILE_WEIGHT = 2


def missing_reading_model(
    spark: SparkSession, source: Source, *, held_back_day: int | None = 15
) -> DataFrame:
    """Impute ``predicted_kwh`` for each current reading with null usage from the meter's other readings.

    The prediction is the meter's trimmed mean by month, day type (weekday or weekend) and hour, shrunk
    towards its profile over all months. If neither exists, it falls back to the meter's hourly mean, the
    meter's overall mean, then the portfolio's hourly mean. Trimming drops the minimum and maximum;
    groups with one or two values use the untrimmed mean.

    Readings on ``held_back_day`` of every month are held out and also predicted, so the model can be
    evaluated against ``actual_kwh`` and ``baseline_kwh`` (the meter's monthly mean).
    """
    readings = current_readings_by_meter(
        open_inputs(spark, source).meter_readings.where(is_clock_hour())
    )
    is_target = F.col("usage_kwh").isNull() | F.dayofmonth("reading_date").eqNullSafe(
        held_back_day
    )
    hourly_stats = materialize_as_table(_summarise(readings, is_target))
    # Safe to broadcast: one row per hour of the day.
    portfolio_means = F.broadcast(
        hourly_stats.groupBy("reading_hour").agg(
            F.avg("typical").alias("portfolio_kwh")
        )
    )

    def weighted_mean(column: str, window: WindowSpec) -> Column:
        return safe_divide(
            F.sum(F.col(column) * F.col("known")).over(window),
            F.sum("known").over(window),
        )

    month_window = meter_window("bill_month")
    level = F.when(
        weighted_mean("profile", month_window) > 0,
        safe_divide(
            weighted_mean("typical", month_window),
            weighted_mean("profile", month_window),
        ),
    )
    prior = F.col("profile") * coalesce_to_one(level)
    shrunk_mean = (F.col("known") * or_zero("typical") + PROFILE_WEIGHT * prior) / (
        F.col("known") + PROFILE_WEIGHT
    )
    predicted = F.greatest(
        F.coalesce("shrunk", "hour_kwh", "meter_kwh", "portfolio_kwh"), F.lit(0.0)
    )
    return (
        hourly_stats.withColumn("meter_kwh", weighted_mean("typical", meter_window()))
        .withColumn("hour_kwh", weighted_mean("typical", meter_window("reading_hour")))
        .withColumn(
            "profile", weighted_mean("typical", meter_window("reading_hour", "weekend"))
        )
        .withColumns(
            {"shrunk": shrunk_mean, "baseline_kwh": weighted_mean("mean", month_window)}
        )
        .join(portfolio_means, "reading_hour")
        .select(
            *METER,
            "reading_hour",
            "baseline_kwh",
            predicted.alias("predicted_kwh"),
            F.inline("targets")
        )
        .select(*METER_HOUR, "actual_kwh", "baseline_kwh", "predicted_kwh")
    )


def _summarise(readings: DataFrame, is_target: Column) -> DataFrame:
    """Compute observed means and collect up to 23 ``targets`` per meter, month, day type and hour."""
    value = F.when(~is_target, F.col("usage_kwh"))
    count = F.count(value)
    trimmed_mean = F.when(
        count > 2, (F.sum(value) - F.min(value) - F.max(value)) / (count - 2)
    ).otherwise(F.avg(value))
    target = F.when(
        is_target, F.struct("reading_date", F.col("usage_kwh").alias("actual_kwh"))
    )
    group_keys = [
        *METER,
        month_of("reading_date").alias("bill_month"),
        is_weekend().alias("weekend"),
        "reading_hour",
    ]
    return readings.groupBy(group_keys).agg(
        count.alias("known"),
        F.avg(value).alias("mean"),
        trimmed_mean.alias("typical"),
        F.collect_list(target).alias("targets"),
    )
