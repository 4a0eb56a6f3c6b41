"""Shared streaming utilities: file sources, safe restarts and incremental aggregation.

Readings can arrive months late and must never be dropped, so watermarks are not used. Totals are
therefore stored in tables partitioned by month instead of in the state store, and each micro-batch
rewrites only the months it affects. Each table commits its latest batch label together with the
data, so writes are idempotent when Spark replays a batch after a restart.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattfold.session import lend_settings
from wattfold.sources.files import Folder
from wattfold.sources.inputs import Inputs, Source, open_inputs
from wattfold.sources.schemas import SCHEMAS, ddl
from wattfold.sources.tables import VersionedTable
from wattfold.sources.workspace import materialize

# Stateful ``prepare`` steps keep state on disk in RocksDB. Changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory using the given input table's schema."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return (
        spark.readStream.schema(ddl(table))
        .options(**options)
        .parquet(str(folder))
        .select(*SCHEMAS[table])
    )


class StreamJob(ABC):
    """Base class for jobs that process a stream of readings and store their tables and checkpoint in ``folder``.

    ``source`` provides the static input tables, and ``own_records`` any overrides of the defaults. Directories
    are reloaded for every micro-batch, so the job picks up changes to accounts and rates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: Source | None = None,
        own_records: str | None = None,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.source = source
        self.own_records = own_records

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 hour"``, or with ``availableNow`` if none is given."""
        self._require_progress()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(
                lambda batch, batch_id: self.apply(batch, f"batch {batch_id}")
            )
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        # The query copies the session config on start, so the settings can be restored afterwards.
        with lend_settings(self.spark, STATE_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def prepare(self, readings: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to :meth:`apply`."""
        return readings

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch to the job's tables. Must be idempotent for a given label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def table(
        self, name: str, partition_by: str | None = "bill_month"
    ) -> VersionedTable:
        """Open one of the job's tables. Spark replays only the latest batch, so earlier labels are not retained."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", partition_by, latest_labels_only=True
        )

    def inputs(self) -> Inputs:
        """Open the static input tables in their current state."""
        if self.source is None:
            raise ValueError(
                f"{type(self).__name__} needs the input tables as its source"
            )
        return open_inputs(self.spark, self.source, self.own_records)

    def _require_progress(self) -> None:
        """Fail if tables exist without a checkpoint, as batch IDs would restart at 0 and be skipped as committed."""
        folder = Folder(self.spark, self.folder)
        if not folder.has("progress") and any(
            self.table(name).version for name in folder.names()
        ):
            raise FileNotFoundError(
                f"{self.folder} holds tables but no progress; restore it or use a new folder"
            )


def add_to_totals(
    table: VersionedTable,
    rows: DataFrame,
    label: str,
    keys: Sequence[str],
    **aggregates: Callable[[str], Column],
) -> None:
    """Aggregate a micro-batch and merge it into the stored totals, once per label.

    ``aggregates`` maps each column to an aggregate function, such as ``F.sum`` or ``F.max``, that can
    also merge its own partial results.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
        )

    if label not in table:
        table.merge(
            materialize(aggregate(rows)),
            lambda existing, new: aggregate(existing.unionByName(new)),
            [label],
        )
