"""Versioned Parquet tables with atomic commits and time travel."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattfold.session import lend_settings
from wattfold.sources.files import Folder

# Concurrent writers keep one file open per partition, so tasks avoid sorting by partition and spilling.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

Notes = Mapping[date, dict]


def _file_name(version: int) -> str:
    return f"{version:010}.json"


class VersionedTable:
    """A single-writer Parquet table, usually partitioned by a date column (``divided_by``).

    Each write goes to its own directory, ``_data/write=<id>/<column>=<date>/``. A small manifest
    in ``_versions/`` then lists the directories that make up the table. A job that stops before
    writing the manifest leaves the table unchanged, and files are never overwritten or deleted. Both
    directories are hidden, so a plain Parquet read fails instead of combining all versions.

    A commit may have labels, such as a batch ID. They are committed in the same manifest as the
    data, so ``label in table`` tells a restarted job exactly which work is complete. With
    ``latest_labels_only``, new labels replace earlier ones instead of accumulating. A partition may also
    have metadata (``notes``), which is retained until the partition is overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        divided_by: str | None = "bill_month",
        *,
        latest_labels_only: bool = False,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.divided_by = divided_by
        self._latest_labels_only = latest_labels_only
        self._data = f"{self.path}/_data"
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._version = max(
            (int(name.removesuffix(".json")) for name in self._versions.names()),
            default=0,
        )

    @property
    def version(self) -> int:
        """The latest version number, or 0 before the first commit."""
        # Versions are consecutive, so after the initial listing it is enough to check for the next manifest.
        while self._versions.has(_file_name(self._version + 1)):
            self._version += 1
        return self._version

    def labels(self) -> dict[str, int]:
        """Return a mapping from each recorded label to the version that committed it."""
        return self._record(self.version)["labels"]

    def notes(self) -> dict[date, dict]:
        """Return the metadata of each partition that has any."""
        return {
            date.fromisoformat(day): note
            for day, note in self._record(self.version).get("notes", {}).items()
        }

    def __contains__(self, label: str) -> bool:
        return label in self.labels()

    def read(
        self, dates: Sequence[date] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) at the given version (default: latest)."""
        manifest = self._record(self.version if version is None else version)
        return self._scan(manifest, self._folders_of(manifest["folders"], dates))

    def added_by(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label."""
        version = self.labels()[label]
        manifest = self._record(version)
        return self._scan(
            manifest,
            set(manifest["folders"]) - set(self._record(version - 1)["folders"]),
        )

    def append(self, rows: DataFrame, labels: Iterable[str] = ()) -> None:
        """Append rows to the table."""
        self._commit(self.version, rows, self._write(rows), [], labels, {})

    def replace(
        self,
        rows: DataFrame,
        dates: Sequence[date] | None = None,
        labels: Iterable[str] = (),
        notes: Notes | None = None,
    ) -> None:
        """Overwrite the given partitions (default: all) with ``rows``. Any that receive no rows become empty."""
        base_version = self.version
        new_folders = self._write(rows)
        if unexpected_folders := new_folders - self._folders_of(new_folders, dates):
            raise ValueError(
                f"rows lie outside the divisions being replaced: {sorted(unexpected_folders)}"
            )
        self._commit(base_version, rows, new_folders, dates, labels, notes or {})

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        labels: Iterable[str] = (),
    ) -> None:
        """Overwrite only the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        ``changes`` must have the table's columns and is evaluated twice.
        """
        if self.version == 0:
            self.append(merge_fn(changes.limit(0), changes), labels)
        else:
            dates = self.dates_in(changes)
            self.replace(merge_fn(self.read(dates), changes), dates, labels)

    def compact(
        self, dates: Sequence[date] | None = None, cluster_by: Sequence[str] = ()
    ) -> None:
        """Compact the small files left by appends in the given partitions (default: all). The data is unchanged.

        Rows are clustered by ``cluster_by``, so filters on those columns can skip most files.
        """
        keys = [name for name in (self.divided_by, *cluster_by) if name]
        # Unlike ``repartition``, the rebalance hint splits a skewed key across tasks.
        rows = self.read(dates).hint("rebalance", *keys)
        self.replace(
            rows.sortWithinPartitions(keys) if keys else rows, dates, notes=self.notes()
        )

    def dates_in(self, rows: DataFrame) -> list[date] | None:
        """Return the distinct partition dates in ``rows``. Dates have low cardinality, so collecting is safe."""
        if self.divided_by is None:
            return None
        return [day for (day,) in rows.select(self.divided_by).distinct().collect()]

    def unused_folders(self) -> list[str]:
        """List directories used only by earlier versions or uncommitted writes. Call only while no job is writing."""
        on_disk = {
            folder
            for name in Folder(self.spark, self._data).names()
            for folder in self._folders_in(name)
        }
        return [
            f"{self._data}/{folder}"
            for folder in sorted(on_disk - set(self._record(self.version)["folders"]))
        ]

    def _record(self, version: int) -> dict:
        if version == 0:
            return {"schema": None, "folders": [], "labels": {}}
        return json.loads(self._versions.read_text(_file_name(version)))

    def _folders_of(
        self, folders: Iterable[str], dates: Sequence[date] | None
    ) -> set[str]:
        if dates is None:
            return set(folders)
        partition_suffixes = tuple(
            f"/{self.divided_by}={day.isoformat()}" for day in dates
        )
        return {folder for folder in folders if folder.endswith(partition_suffixes)}

    def _commit(
        self,
        base_version: int,
        rows: DataFrame,
        new_folders: set[str],
        replaced: Sequence[date] | None,
        labels: Iterable[str],
        notes: Notes,
    ) -> None:
        """Commit the version after ``base_version``. Fail if a concurrent writer has already committed it."""
        previous = self._record(base_version)
        retained_folders = set(previous["folders"]) - self._folders_of(
            previous["folders"], replaced
        )
        labels = dict.fromkeys(labels, base_version + 1)
        retained_notes = {
            day: note
            for day, note in self.notes().items()
            if replaced is not None and day not in replaced
        }
        manifest = {
            "schema": rows.schema.jsonValue(),
            "folders": sorted(retained_folders | new_folders),
            "labels": (
                labels
                if labels and self._latest_labels_only
                else previous["labels"] | labels
            ),
            "notes": {
                day.isoformat(): note
                for day, note in {**retained_notes, **notes}.items()
            },
        }
        self._versions.create_text(_file_name(base_version + 1), json.dumps(manifest))

    def _write(self, rows: DataFrame) -> set[str]:
        write_dir = f"write=w{uuid4().hex}"
        with lend_settings(rows.sparkSession, WRITE_SETTINGS):
            rows.write.parquet(f"{self._data}/{write_dir}", partitionBy=self.divided_by)
        return self._folders_in(write_dir)

    def _folders_in(self, write_dir: str) -> set[str]:
        if self.divided_by is None:
            return {write_dir}
        return {
            f"{write_dir}/{partition}"
            for partition in Folder(self.spark, f"{self._data}/{write_dir}").names()
        }

    def _scan(self, manifest: dict, folders: set[str]) -> DataFrame:
        return self._scan_under(self._data, manifest, folders)

    def _scan_under(
        self, base_path: str, manifest: dict, folders: set[str]
    ) -> DataFrame:
        if manifest["schema"] is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(manifest["schema"]).toNullable()
        paths = [f"{base_path}/{folder}" for folder in sorted(folders)]
        options = {"basePath": base_path} if paths else {}
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .select(schema.names)
        )
