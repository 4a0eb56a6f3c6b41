"""Spark session setup for running this package's Python UDFs on workers."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Limit Arrow batches by bytes: text lengths vary too much for a row limit to bound memory usage.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless already configured, and make the library importable by local workers.

    On a cluster the library must be installed on the executors or passed with ``--py-files``.
    """
    for key, value in BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    sc = spark.sparkContext
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.partition("[")[0] == "local" and LIBRARY_ROOT not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, LIBRARY_ROOT])
        )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit partition count so AQE does not coalesce small but compute-heavy data."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)
