"""Streaming jobs that monitor incoming meter readings with running aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.functions.dates import is_clock_hour, month_of
from wattfold.operators.accounts import not_cancelled_before
from wattfold.operators.joins import join_accounts
from wattfold.sources.schemas import ACCOUNT_MONTH, METER
from wattfold.streaming.jobs import StreamJob, add_to_totals


class MonthlyUsage(StreamJob):
    """Aggregate metered usage per account and month. As in the initial bill, rows are not deduplicated or filtered."""

    def apply(self, batch: DataFrame, label: str) -> None:
        readings = batch.withColumns(
            {
                "bill_month": month_of("reading_date"),
                "reading_count": F.lit(1),
                "last_reading_date": F.col("reading_date"),
            }
        )
        aggregations = {
            "reading_count": F.sum,
            "usage_kwh": F.sum,
            "last_reading_date": F.max,
        }
        add_to_totals(
            self.table("monthly_usage"), readings, label, ACCOUNT_MONTH, **aggregations
        )

    def result(self) -> DataFrame:
        return self.table("monthly_usage").read()


class DeliveryMonitor(StreamJob):
    """Count total, late and unusable readings per utility and arrival hour.

    A reading is late if it arrives after the following day. Unknown accounts have a null utility.
    """

    def apply(self, batch: DataFrame, label: str) -> None:
        arrival_day = F.col("received_at").cast("date")
        # Avoid ``date_trunc``, which would convert through the session time zone.
        arrival_hour = arrival_day.cast("timestamp_ntz") + F.make_dt_interval(
            hours=F.hour("received_at")
        )
        delivery_stats = (
            batch.groupBy("account_id", arrival_hour.alias("window_start"))
            .agg(
                F.count("*").alias("reading_count"),
                F.count_if(F.datediff(arrival_day, "reading_date") > 1).alias(
                    "late_count"
                ),
                F.count_if(F.col("usage_kwh").isNull() | ~is_clock_hour()).alias(
                    "unusable_count"
                ),
                F.min("reading_date").alias("oldest_reading_date"),
            )
            .join(self.inputs().accounts, "account_id", "left")
            .withColumn("arrival_month", month_of(F.col("window_start").cast("date")))
        )
        aggregations = {
            "reading_count": F.sum,
            "late_count": F.sum,
            "unusable_count": F.sum,
            "oldest_reading_date": F.min,
        }
        keys = ["arrival_month", "window_start", "utility_id"]
        add_to_totals(
            self.table("deliveries", "arrival_month"),
            delivery_stats,
            label,
            keys,
            **aggregations
        )

    def result(self) -> DataFrame:
        return self.table("deliveries", "arrival_month").read().drop("arrival_month")


class SilentMeters(StreamJob):
    """Track the last non-null reading date per meter of known accounts, and flag overdue meters on active accounts.

    Inactivity is measured against the latest reading date in the stream (event time), not wall-clock time.
    """

    allowed_days = 7

    def apply(self, batch: DataFrame, label: str) -> None:
        readings = batch.where(F.col("usage_kwh").isNotNull()).withColumnRenamed(
            "reading_date", "last_reading_date"
        )
        add_to_totals(
            self.table("meters", None), readings, label, METER, last_reading_date=F.max
        )

    def result(self) -> DataFrame:
        meters = join_accounts(
            self.table("meters", None).read(), self.inputs().accounts
        )
        latest_date = F.lit(meters.agg(F.max("last_reading_date")).first()[0]).cast(
            "date"
        )
        silent_days = F.datediff(latest_date, "last_reading_date")
        is_overdue = (silent_days > self.allowed_days) & not_cancelled_before(
            latest_date
        )
        return meters.select(
            *METER,
            "last_reading_date",
            silent_days.alias("silent_days"),
            is_overdue.alias("overdue")
        )
