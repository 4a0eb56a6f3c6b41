"""Intermediate tables written to shared storage so that they survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from wattfold.session import lend_settings
from wattfold.sources.workspace import new_folder

# A step's shuffle files are no longer needed once its output is materialized.
STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# A single row can be several megabytes, so limit pages and row groups by size and check from the first row.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


class ScratchTables:
    """Tracks the intermediate tables of one operator run so they can be deleted when no longer needed."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back, truncating its lineage."""
        path = new_folder(self._spark, "corpus")
        with lend_settings(self._spark, STEP_SETTINGS):
            df.write.options(**WRITE_OPTIONS).parquet(path)
        stored_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[stored_df] = path
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. No result may still depend on them."""
        sc = self._spark.sparkContext
        for table in tables:
            path = sc._jvm.org.apache.hadoop.fs.Path(self._paths.pop(table))
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a result will keep reading, without tracking it for release."""
    return ScratchTables(df.sparkSession).store(df)
