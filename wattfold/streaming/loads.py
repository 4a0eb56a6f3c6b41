"""Streaming jobs for hourly loads that are updated by late or corrected readings.

Both jobs maintain a log of readings and scan only the parts of it that a batch affects.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.functions.dates import month_of
from wattfold.functions.numbers import or_zero, round_to
from wattfold.operators.capacity import ACCOUNT_YEAR, capability_year
from wattfold.operators.gathering import aggregate_by_keys
from wattfold.operators.joins import join_accounts
from wattfold.operators.readings import reading_version
from wattfold.operators.sizing import materialize_if_large
from wattfold.operators.totals import group_totals
from wattfold.sources.schemas import (
    ACCOUNT_DAY,
    ACCOUNT_HOUR,
    HOUR,
    METER_DAY,
    METER_HOUR,
    UTILITY_ZONE_HOUR,
)
from wattfold.sources.workspace import materialize_as_table
from wattfold.streaming.jobs import StreamJob, add_to_totals
from wattfold.streaming.log import append_to_log, read_log_for_days, union_with_logged

# Values are summed as decimals, so retracting even an extreme outlier leaves no rounding error. Each is first
# divided by the nearest power of this unit, and each power is summed separately, so every finite double fits.
MAGNITUDE_UNIT = 2.0**26
SCALED_KWH = "decimal(38,21)"
# Casting double to decimal is slow, so exact multiples of one millionth are first summed as integers.
MILLIONTHS = 10**6


def _sum_deltas(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Sum ``readings`` and ``scaled_kwh`` (``kwh`` normalized by its magnitude) by ``keys`` and ``magnitude``."""
    kwh, scaled = F.col("kwh"), F.col("scaled")
    with_magnitude = deltas.withColumn(
        "magnitude", or_zero(F.rint(F.log(MAGNITUDE_UNIT, F.abs(kwh))).try_cast("int"))
    )
    millionths = F.rint(scaled * MILLIONTHS)
    is_whole_millionths = millionths / MILLIONTHS == scaled
    sums = group_totals(
        with_magnitude.withColumn("scaled", kwh / F.pow(MAGNITUDE_UNIT, "magnitude")),
        [*keys, "magnitude"],
        readings="readings",
        millionths=F.when(is_whole_millionths, millionths.try_cast("long")),
        others=F.when(~is_whole_millionths, scaled.try_cast(SCALED_KWH)),
    )
    exact_sum = (or_zero("millionths").cast("decimal(19,0)") / MILLIONTHS).cast(
        SCALED_KWH
    )
    # Emit the two sums as separate rows, since adding decimal columns at maximum precision would lose a decimal place.
    partial_sums = F.stack(
        F.lit(2), "readings", exact_sum, F.lit(0).cast("long"), "others"
    )
    return sums.select(*keys, "magnitude", partial_sums.alias("readings", "scaled_kwh"))


class CorrectedZoneLoad(StreamJob):
    """Aggregate hourly load per zone from current readings, retracting values replaced by corrections.

    Usage that is null or not finite counts as 0.
    """

    def apply(self, batch: DataFrame, label: str) -> None:
        log = self.table("reading_changes")
        if label not in log:
            append_to_log(
                log,
                aggregate_by_keys(
                    union_with_logged(batch, log, METER_DAY), METER_DAY, self._changes
                ),
                label,
            )

        addition = F.struct(
            F.col("usage_kwh").alias("kwh"),
            F.col("is_first").cast("long").alias("readings"),
        )
        retraction = F.struct(
            (-F.col("replaced_kwh")).alias("kwh"),
            F.lit(0).cast("long").alias("readings"),
        )
        row_deltas = F.when(F.isnull("replaced_kwh"), F.array(addition)).otherwise(
            F.array(addition, retraction)
        )
        zones = materialize_if_large(
            self.inputs().accounts.select("account_id", "utility_id", "zone_id")
        )
        keys = ["bill_month", *UTILITY_ZONE_HOUR]
        deltas = _sum_deltas(
            join_accounts(log.added_by(label), zones).select(
                *keys, F.inline(row_deltas)
            ),
            keys,
        )
        add_to_totals(
            self.table("zone_loads"),
            deltas,
            label,
            [*keys, "magnitude"],
            readings=F.sum,
            scaled_kwh=F.sum,
        )

    @staticmethod
    def _changes(readings: DataFrame) -> DataFrame:
        """Return the meter hours whose current reading the batch inserts or updates, with any previous value."""
        previous_version = F.max(F.when(F.col("logged"), reading_version()))
        return (
            readings.groupBy("meter_id", *HOUR, "account_id")
            .agg(
                F.max(reading_version()).alias("after"),
                previous_version.alias("before"),
            )
            .where(~F.col("after").eqNullSafe(F.col("before")))
            .select(
                *METER_HOUR,
                "after.*",
                F.col("before").isNull().alias("is_first"),
                F.col("before.usage_kwh").alias("replaced_kwh"),
            )
        )

    def result(self) -> DataFrame:
        usage = F.col("scaled_kwh").cast("double") * F.pow(MAGNITUDE_UNIT, "magnitude")
        loads = self.table("zone_loads").read()
        return group_totals(
            loads, UTILITY_ZONE_HOUR, reading_count="readings", usage_kwh=usage
        )


class PeakAlerts(StreamJob):
    """Flag the days on which an account's hourly load exceeded its billed peak capacity.

    Hourly load is the sum of each meter's maximum value for the hour. Every day affected by a batch
    is recomputed, because a late negative reading can also clear an alert.
    """

    def apply(self, batch: DataFrame, label: str) -> None:
        log = self.table("readings")
        alerts = self.table("alerts")
        if label in alerts:
            return
        if label not in log:
            append_to_log(
                log,
                batch.dropna(subset="usage_kwh").select(*METER_HOUR, "usage_kwh"),
                label,
            )

        peaks = self.inputs().peaks.where(F.col("peak_kw") > 0)
        day_limits = materialize_as_table(
            log.added_by(label)
            .select(*ACCOUNT_DAY, "bill_month")
            .distinct()
            .withColumns(capability_year("reading_date"))
            .join(
                peaks.groupBy(ACCOUNT_YEAR).agg(F.max("peak_kw").alias("limit_kw")),
                ACCOUNT_YEAR,
            )
            .select(*ACCOUNT_DAY, "bill_month", "limit_kw")
        )
        affected_months = alerts.dates_in(day_limits)
        updated_alerts = aggregate_by_keys(
            read_log_for_days(log, day_limits, ACCOUNT_DAY),
            ACCOUNT_DAY,
            partial(self._alerts, day_limits),
        )
        if alerts.version:
            updated_alerts = updated_alerts.unionByName(
                alerts.read(affected_months).join(day_limits, ACCOUNT_DAY, "anti")
            )
        alerts.replace(updated_alerts, affected_months, [label])

    @staticmethod
    def _alerts(day_limits: DataFrame, readings: DataFrame) -> DataFrame:
        return (
            readings.groupBy(METER_HOUR)
            .agg(F.max("usage_kwh").alias("usage_kwh"))
            .groupBy(ACCOUNT_HOUR)
            .agg(round_to(F.sum("usage_kwh"), 3).alias("load_kwh"))
            .join(day_limits.hint("shuffle_hash"), ACCOUNT_DAY)
            .where(F.col("load_kwh") > F.col("limit_kw"))
            .groupBy(*ACCOUNT_DAY, "limit_kw")
            .agg(
                F.count("*").cast("int").alias("hours_over"),
                F.min("reading_hour").alias("first_hour"),
                F.max("load_kwh").alias("highest_kwh"),
            )
            .withColumn("bill_month", month_of("reading_date"))
        )

    def result(self) -> DataFrame:
        return self.table("alerts").read().drop("bill_month")
