"""Load analytics: peak demand, load factors, load shapes and usage trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattfold.functions.dates import (
    HOURS_PER_DAY,
    date_from_hour_index,
    days_in_month,
    hour_from_hour_index,
    hour_index,
    is_clock_hour,
    is_weekend,
)
from wattfold.functions.numbers import or_zero, safe_divide, round_to
from wattfold.operators.totals import group_totals
from wattfold.operators.usage import (
    billable_usage,
    daily_usage,
    hourly_usage,
    explode_load_curves,
    load_curves,
)
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.schemas import ACCOUNT_DAY, ACCOUNT_MONTH, HOUR
from wattfold.sources.workspace import materialize

CLASS_MONTH = ["bill_month", "utility_id", "service_class"]


def _filter_measured(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("usage_kwh").isNotNull())


def _with_peak_hour(
    loads: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum ``load_kwh`` per group and the earliest hour in which it occurs."""
    peak = F.max(F.struct("load_kwh", (-hour_index()).alias("earliness"))).alias("peak")
    peak_index = -F.col("peak.earliness")
    return (
        loads.groupBy(keys)
        .agg(*extra_aggs, peak)
        .withColumns(
            {
                "peak_kwh": F.col("peak.load_kwh"),
                "peak_date": date_from_hour_index(peak_index),
                "peak_hour": hour_from_hour_index(peak_index),
            }
        )
        .drop("peak")
    )


def account_load_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's monthly peak hour and load factor: usage / (peak load * hours in the month)."""
    inputs = open_inputs(spark, source)
    hourly = hourly_usage(inputs.meter_readings.where(is_clock_hour()), inputs.accounts)
    monthly = _with_peak_hour(
        hourly.withColumn("load_kwh", round_to(F.col("usage_kwh"), 3)),
        ACCOUNT_MONTH,
        F.count("*").alias("hour_count"),
        F.sum("load_kwh").alias("usage_kwh"),
    )
    full_load_kwh = F.col("peak_kwh") * HOURS_PER_DAY * days_in_month("bill_month")
    return monthly.withColumn(
        "load_factor", F.when(F.col("peak_kwh") > 0, F.col("usage_kwh") / full_load_kwh)
    )


def coincident_peak(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's load in the portfolio's monthly peak hour, the basis for capacity tags.

    Readings are scanned once and materialized as one row per account and day with 24 hourly loads.
    """
    inputs = open_inputs(spark, source)
    curves = load_curves(inputs.meter_readings.where(is_clock_hour()), inputs.accounts)
    daily_curves = materialize(
        curves.select("bill_month", *ACCOUNT_DAY, "first_hour", "loads")
    )
    portfolio = (
        explode_load_curves(daily_curves)
        .groupBy("bill_month", *HOUR)
        .agg(round_to(F.sum("usage_kwh"), 3).alias("load_kwh"))
    )
    # Safe to broadcast: one row per month.
    peaks = F.broadcast(
        _with_peak_hour(portfolio, ["bill_month"]).withColumnRenamed(
            "peak_kwh", "portfolio_kwh"
        )
    )
    load_at_peak = F.when(
        F.col("reading_date") == F.col("peak_date"),
        F.element_at("loads", F.col("peak_hour")),
    )
    keys = [*ACCOUNT_MONTH, "peak_date", "peak_hour", "portfolio_kwh"]
    monthly = group_totals(
        daily_curves.join(peaks, "bill_month"), keys, account_kwh=or_zero(load_at_peak)
    )
    return monthly.withColumn("peak_share", safe_divide("account_kwh", "portfolio_kwh"))


def class_load_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average hourly weekday and weekend load profiles per month, utility and service class."""
    inputs = open_inputs(spark, source)
    profile_keys = [*CLASS_MONTH, "day_type"]
    return (
        hourly_usage(inputs.meter_readings.where(is_clock_hour()), inputs.accounts)
        .withColumn("day_type", F.when(is_weekend(), "weekend").otherwise("weekday"))
        .groupBy(*profile_keys, "reading_hour")
        .agg(F.count("*").alias("load_count"), F.sum("usage_kwh").alias("hour_kwh"))
        .withColumn("mean_kwh", F.col("hour_kwh") / F.col("load_count"))
        .withColumn(
            "hour_share",
            safe_divide(
                "hour_kwh", F.sum("hour_kwh").over(Window.partitionBy(*profile_keys))
            ),
        )
        .drop("hour_kwh")
    )


def daily_usage_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily usage per account with its 7-day rolling mean and the same weekday's usage a year earlier."""
    inputs = open_inputs(spark, source)
    account_window = Window.partitionBy("account_id").orderBy("day_number")
    week_window = account_window.rangeBetween(-6, 0)
    prior_year_window = account_window.rangeBetween(-364, -364)
    return (
        daily_usage(_filter_measured(inputs.meter_readings), inputs.accounts)
        .withColumn("day_number", F.unix_date("reading_date"))
        .select(
            *ACCOUNT_DAY,
            "usage_kwh",
            F.count("*").over(week_window).cast("int").alias("week_days"),
            F.avg("usage_kwh").over(week_window).alias("week_mean_kwh"),
            F.max("usage_kwh").over(prior_year_window).alias("prior_year_kwh"),
        )
    )


def approx_usage_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 2500
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of hourly usage per month, utility and service class.

    Uses mergeable sketches with a rank error of ``1 / accuracy``, which avoids shuffling individual
    readings by class.
    """
    inputs = open_inputs(spark, source)
    percentiles = {"p50_kwh": 0.5, "p90_kwh": 0.9, "p99_kwh": 0.99}
    return (
        billable_usage(_filter_measured(inputs.meter_readings), inputs.accounts)
        .groupBy(CLASS_MONTH)
        .agg(
            F.count("*").alias("reading_count"),
            F.percentile_approx(
                "usage_kwh", list(percentiles.values()), accuracy
            ).alias("quantiles"),
        )
        .select(
            *CLASS_MONTH,
            "reading_count",
            *(F.col("quantiles")[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )
