"""Streaming deduplication of meter readings."""

from pyspark.sql import DataFrame

from wattfold.sources.schemas import METER_DAY, METER_HOUR
from wattfold.streaming.jobs import StreamJob
from wattfold.streaming.log import append_unseen_readings

READING_DEDUP_KEYS = [*METER_HOUR, "usage_kwh"]


class DistinctReadings(StreamJob):
    """Deduplicate readings, however late a duplicate arrives. A corrected value counts as a new reading."""

    def apply(self, batch: DataFrame, label: str) -> None:
        append_unseen_readings(
            self.table("distinct_readings"),
            batch.select(READING_DEDUP_KEYS),
            METER_DAY,
            label,
        )

    def result(self) -> DataFrame:
        return self.table("distinct_readings").read().select(READING_DEDUP_KEYS)
