"""Recommended Spark settings for these jobs. None of them affect results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import SparkSession

JOIN_SETTINGS = {
    # Let AQE use a shuffled hash join when every accounts partition is small, to avoid sorting the hourly rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only to the stage that reads the hourly rows twice. Nearly every reading has an account and a price, so
# runtime Bloom filters would prune nothing, but would make the two subplans differ and prevent exchange reuse.
HOURLY_JOIN_SETTINGS = {
    **JOIN_SETTINGS,
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}

SETTINGS = {
    **JOIN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A monthly close generates more classes than the codegen cache's default of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Readings compress well: this much Parquet is a few million rows, which fit in a task's memory.
STORED_BYTES_PER_PARTITION = 16 * 1024 * 1024
# Beyond this many partitions, tracking shuffle blocks costs more than letting tasks spill.
MAX_PARTITIONS = 100_000

# The number of active lend_settings contexts that use each (session, config key) pair.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def shuffle_settings(stored_bytes: int, cores: int) -> dict[str, str]:
    """Derive the shuffle partition setting from the readings' size on disk. AQE coalesces small partitions."""
    num_partitions = max(
        cores, min(ceil(stored_bytes / STORED_BYTES_PER_PARTITION), MAX_PARTITIONS)
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured with ``SETTINGS`` and any overrides in ``settings``."""
    builder = SparkSession.builder.appName("wattfold").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def lend_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are explicitly set on the session.

    Settings are reference counted, so when contexts overlap across threads, each stays set until the last one exits.
    """
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _setting_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
