"""Deduplicate meter readings and resolve corrections."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattfold.functions.dates import hour_index, is_clock_hour
from wattfold.operators.gathering import repartition_by_size
from wattfold.operators.joins import find_heavy_keys
from wattfold.sources.schemas import HOUR, METER_DAY, METER_HOUR

# Aggregates and windows share one sort if they use the same key order. Numeric keys sort faster than strings.
METER_ORDER = ["meter_id", "account_id"]


def reading_version() -> Column:
    """Return the sort key for versions of a meter's hourly reading: arrival time, then usage with nulls first."""
    return F.struct("received_at", "usage_kwh")


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the reading with the highest :func:`reading_version` per meter and hour, even if its usage is null.

    Using a maximum makes the result independent of input order, batching and duplicates.
    """
    latest = readings.groupBy(*METER_ORDER, *HOUR).agg(
        F.max(reading_version()).alias("latest")
    )
    return latest.select(*METER_HOUR, "latest.usage_kwh", "latest.received_at")


def current_readings_by_meter(readings: DataFrame) -> DataFrame:
    """Return :func:`current_readings` partitioned by meter, so per-meter steps need no further shuffle.

    Meters skewed by duplicates are reduced to one row per hour before repartitioning.
    """
    heavy_meters = find_heavy_keys(readings, METER_ORDER)
    deduplicated = current_readings(readings.join(heavy_meters, METER_ORDER, "semi"))
    balanced = readings.join(heavy_meters, METER_ORDER, "anti").unionByName(
        deduplicated
    )
    return current_readings(
        repartition_by_size(balanced, METER_ORDER, sized_like=readings)
    )


def meter_window(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by meter, account and any additional ``keys``."""
    return Window.partitionBy(*METER_ORDER, *keys)


def meter_series(readings: DataFrame) -> DataFrame:
    """Return each meter's valid current readings, with ``slot`` as a consecutive clock-hour index."""
    current = current_readings_by_meter(readings.where(is_clock_hour()))
    return current.where(F.col("usage_kwh").isNotNull()).withColumn(
        "slot", hour_index()
    )


def extra_readings_per_day(readings: DataFrame) -> DataFrame:
    """Count the readings beyond the first for each hour as ``extra_readings``, per meter and day.

    Distinct hours are tracked in a bitmask, so daily rather than hourly rows are shuffled. Hour labels
    in different 64-bit blocks produce separate rows, which must be summed for the daily total.
    """
    distinct_hours = F.bit_count(F.bit_or(F.expr("shiftleft(1L, reading_hour)")))
    return (
        readings.groupBy(
            *METER_DAY, F.shiftright("reading_hour", 6).alias("hour_block")
        )
        .agg((F.count("*") - distinct_hours).alias("extra_readings"))
        .drop("hour_block")
    )
