"""Detection of heavy keys that would skew shuffle partitions, without a full scan of large tables."""

from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.operators.sizing import file_count

# A key is heavy if its row count exceeds the average shuffle partition's row count divided by this value.
HEAVY_KEYS_PER_PARTITION = 4
# Sample one in N files, using the first N in FILE_STEPS that yields at least ENOUGH_FILES non-empty files.
FILE_STEPS, ENOUGH_FILES = (16, 4), 32
# Fraction of rows sampled from those files. Partitions hold millions, so a heavy key still appears hundreds of times.
ROW_SAMPLE_FRACTION = 1 / 64
# Keys with fewer sampled rows are sampling noise or too small to matter.
MIN_SAMPLE_COUNT = 8


def max_heavy_keys(rows: DataFrame) -> int:
    """Return the maximum number of heavy keys, the reciprocal of the row fraction that makes a key heavy."""
    return HEAVY_KEYS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


class HeavyKeySketch:
    """A sketch of a DataFrame's heavy keys at each of the given ``grains`` (sets of key columns).

    It is computed lazily by sampling files and then rows, and is cached. It only affects how rows
    are distributed across tasks, never query results.
    """

    def __init__(self, rows: DataFrame, *grains: Sequence[str]):
        self._rows = rows
        self._grains = [["file"], *map(list, grains)]
        self._columns = list(
            dict.fromkeys(name for grain in self._grains for name in grain)
        )

    def any_at(self, grain: Sequence[str]) -> bool:
        """Return whether the grain has any heavy keys."""
        return len(self._of_grain(self._sketch, grain)) > 0

    def lanes_at(self, grain: Sequence[str]) -> DataFrame:
        """Return the grain's heavy keys and the number of salt buckets (``lanes``) each needs, with a broadcast hint."""
        heavy_keys = self._of_grain(self._sketch, grain).select([*grain, "lanes"])
        return F.broadcast(self._rows.sparkSession.createDataFrame(heavy_keys))

    def keys_at(self, grain: Sequence[str]) -> DataFrame:
        """Return the grain's heavy keys without their salt bucket counts."""
        return self.lanes_at(grain).drop("lanes")

    @cached_property
    def _sketch(self) -> pa.Table:
        for file_sample in self._file_samples():
            sketch = self._count(file_sample)
            if len(self._of_grain(sketch, ["file"])) >= ENOUGH_FILES:
                return sketch
        return self._count(self._rows.withColumn("file", F.lit(0)))

    def _file_samples(self) -> Iterator[DataFrame]:
        """Yield progressively larger file samples if the input is a plain file scan. Spark prunes the other files."""
        num_files = file_count(self._rows)
        with suppress(AnalysisException):
            for step in (
                step for step in FILE_STEPS if num_files >= step * ENOUGH_FILES
            ):
                file_hash = F.xxhash64(
                    self._rows.metadataColumn("_metadata")["file_path"]
                )
                yield self._rows.withColumn("file", file_hash).where(
                    F.col("file") % step == 0
                )

    def _count(self, rows: DataFrame) -> pa.Table:
        """Count sampled rows by key, returning one row per file and at most :func:`max_heavy_keys` rows per grain."""
        grouped = (
            rows.select(self._columns)
            .sample(ROW_SAMPLE_FRACTION, seed=0)
            .groupingSets(self._grains, *self._columns)
        )
        counts = grouped.agg(F.grouping_id().alias("grain"), F.count("*").alias("seen"))
        threshold = (
            counts.agg(F.sum("seen")).scalar()
            / len(self._grains)
            / max_heavy_keys(rows)
        )
        is_heavy = (F.col("seen") > threshold) & (F.col("seen") >= MIN_SAMPLE_COUNT)
        filtered_counts = counts.where(
            is_heavy | (F.col("grain") == self._number(["file"]))
        )
        return filtered_counts.withColumn(
            "lanes", F.ceil(F.col("seen") / threshold).cast("int")
        ).toArrow()

    def _number(self, grain: Sequence[str]) -> int:
        """Return Spark's ``grouping_id`` for the grain, a bitmask with one bit set per excluded column."""
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(self._columns))
            if name not in grain
        )

    def _of_grain(self, sketch: pa.Table, grain: Sequence[str]) -> pa.Table:
        return sketch.filter(pc.equal(sketch["grain"], self._number(grain)))
