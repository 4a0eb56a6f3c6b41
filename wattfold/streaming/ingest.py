"""Streaming ingestion of meter files into the readings table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.functions.dates import is_clock_hour, month_of
from wattfold.operators.joins import mark_unknown_accounts
from wattfold.sources.meter_files import parse_meter_lines
from wattfold.sources.schemas import SCHEMAS
from wattfold.sources.workspace import materialize_as_table
from wattfold.streaming.jobs import StreamJob

ACCEPTED = "accepted"


class MeterFileIngest(StreamJob):
    """Parse meter files into the typed ``meter_readings`` table, ingesting each file exactly once.

    Invalid lines go to the ``quarantine`` table with their raw text and the first matching rejection
    reason: ``malformed``, ``bad_usage``, ``bad_hour`` or ``unknown_account``. Duplicate lines and
    negative usage are accepted.
    """

    def apply(self, batch: DataFrame, label: str) -> None:
        readings = self.table("meter_readings")
        quarantine = self.table("quarantine")
        if label in quarantine:
            return
        rejection_reason = (
            F.when(~F.col("well_formed"), "malformed")
            .when(F.col("usage_kwh").isNull(), "bad_usage")
            .when(~is_clock_hour().eqNullSafe(True), "bad_hour")
            .when(F.col("unknown_account"), "unknown_account")
        )
        rejected = F.col("reason").isNotNull()
        lines = materialize_as_table(
            mark_unknown_accounts(parse_meter_lines(batch), self.inputs().accounts)
            .withColumns(
                {"bill_month": month_of("reading_date"), "reason": rejection_reason}
            )
            .select(
                *SCHEMAS["meter_readings"],
                "bill_month",
                "reason",
                F.when(rejected, F.col("line")).alias("line")
            )
        )
        if label not in readings:
            readings.append(lines.where(~rejected).drop("reason", "line"), [label])
        quarantine.append(lines.where(rejected), [label])

    def result(self) -> DataFrame:
        """Return the line count, distinct account count and total usage across both tables, by month and outcome."""
        columns = ["bill_month", "account_id", "usage_kwh"]
        accepted = (
            self.table("meter_readings")
            .read()
            .select(*columns, F.lit(ACCEPTED).alias("outcome"))
        )
        return (
            accepted.union(self.table("quarantine").read().select(*columns, "reason"))
            .groupBy("bill_month", "outcome")
            .agg(
                F.count("*").alias("line_count"),
                F.count_distinct("account_id").alias("account_count"),
                F.sum("usage_kwh").alias("usage_kwh"),
            )
        )
