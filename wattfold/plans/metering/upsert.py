"""Incrementally upsert deliveries of meter readings into a table of current readings."""

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.dates import month_of
from wattfold.operators.gathering import aggregate_by_keys
from wattfold.operators.key_filter import KeyBloomFilter
from wattfold.operators.readings import current_readings
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.schemas import METER_DAY
from wattfold.sources.tables import VersionedTable
from wattfold.sources.workspace import output_folder


def _with_month(readings: DataFrame) -> DataFrame:
    return readings.withColumn("bill_month", month_of("reading_date"))


def _latest_readings(readings: DataFrame) -> DataFrame:
    return _with_month(aggregate_by_keys(readings, METER_DAY, current_readings))


def _upsert(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery, skipping the shuffle for stored rows ruled out by a Bloom filter on its meter-days."""
    bloom = KeyBloomFilter(delivery, METER_DAY)
    return _latest_readings(bloom.passing(stored).unionByName(delivery)).unionByName(
        bloom.failing(stored)
    )


def merge_delivery(
    table: VersionedTable, delivery: DataFrame, name: str, *more_labels: str
) -> None:
    """Atomically upsert a delivery, inserting new meter-hours and updating corrected ones.

    The table is partitioned by ``bill_month`` or ``reading_date``, and only the affected partitions
    are rewritten. The merge is idempotent: an already committed ``name`` is skipped, and merging the
    same rows under another name leaves the data unchanged.
    """
    if table.version == 0:
        table.append(_latest_readings(delivery), [name, *more_labels])
    elif name not in table:
        table.merge(_with_month(delivery), _upsert, [name, *more_labels])


def _timestamp_literal(value: date | datetime) -> Column:
    # Cast from a string, since a plain literal would be converted using the session time zone.
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def split_by_arrival(
    readings: DataFrame, num_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split readings by arrival time into exactly ``num_batches`` named deliveries of roughly equal size.

    Rows with the same timestamp stay together, so a delivery is empty only if there are fewer distinct
    timestamps than batches.
    """
    if num_batches < 1:
        raise ValueError("readings need at least one delivery")
    arrival = F.col("received_at")
    row_count, min_ts, max_ts = readings.agg(
        F.count("*"), F.min(arrival), F.max(arrival)
    ).first()
    latest_times = [
        ts
        for (ts,) in readings.select(arrival)
        .distinct()
        .orderBy(arrival.desc())
        .take(num_batches)
    ]
    for i in range(num_batches):
        remaining = min(num_batches, len(latest_times)) - i
        delivery = readings
        if remaining > 1:
            # Most rows may share one timestamp, so cap the cutoff to leave a timestamp for each later delivery.
            cutoff = min(
                readings.agg(F.percentile_approx(arrival, 1 / remaining)).first()[0],
                latest_times[remaining - 1],
            )
            delivery, readings = readings.where(
                arrival <= _timestamp_literal(cutoff)
            ), readings.where(arrival > _timestamp_literal(cutoff))
        else:
            cutoff, readings = max_ts, readings.limit(0)
        yield f"{row_count} rows received {min_ts} to {max_ts}, part {i + 1} of {num_batches}, up to {cutoff}", delivery


def _unmerged_days(table: VersionedTable, readings: DataFrame) -> dict[date, str]:
    """Map each arrival date that is new or has gained rows to the label that will mark it as merged."""
    counts = readings.groupBy(F.col("received_at").cast("date")).count().collect()
    merged_labels = table.labels()
    labels = {
        day: f"all {row_count} rows received on {day}" for day, row_count in counts
    }
    return {day: label for day, label in labels.items() if label not in merged_labels}


def meter_reading_upsert(
    spark: SparkSession,
    source: Source,
    *,
    deliveries: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert all received readings into the current readings table and return its contents.

    Each meter-hour keeps the latest row received, even if its usage is null; ties are broken by highest
    usage. Only arrival dates that are new or have gained rows since the last run are merged, in
    ``deliveries`` batches. Rerunning an interrupted call resumes from the next batch.
    """
    table = VersionedTable(
        spark, f"{output_folder(spark, output_dir, 'readings')}/current_readings"
    )
    readings = open_inputs(spark, source).meter_readings
    if day_labels := _unmerged_days(table, readings):
        arrival = F.col("received_at")
        pending = readings.where(
            (arrival >= _timestamp_literal(min(day_labels)))
            & arrival.cast("date").isin(list(day_labels))
        )
        for batch_number, (name, delivery) in enumerate(
            split_by_arrival(pending, deliveries), 1
        ):
            merge_delivery(
                table,
                delivery,
                name,
                *(day_labels.values() if batch_number == deliveries else ()),
            )
    elif table.version == 0:
        merge_delivery(table, readings, "no rows received")
    return table.read().drop("bill_month")
