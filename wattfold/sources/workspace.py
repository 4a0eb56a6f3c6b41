"""Shared scratch storage for intermediate results."""

import logging
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@cache
def _local_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="wattfold-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset; it then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_folder().name


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given; otherwise log and return a new scratch path for a trial run."""
    if output_dir is None:
        output_dir = new_folder(spark, prefix)
        logging.getLogger(__name__).warning(
            "no output_dir given: writing to the scratch folder %s", output_dir
        )
    return str(output_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it is computed once and survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet so the optimizer gets accurate size statistics.

    A checkpoint inherits its plan's size estimate, which is far too high after several joins. In
    iterative self-joins, the number of digits in the estimate multiplies until query planning stalls.
    """
    spark = df.sparkSession
    path = new_folder(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
