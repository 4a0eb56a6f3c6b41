"""CSV reader and writer that round-trip reports losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Escape quotes by doubling and preserve whitespace. Null is written as an empty field and an empty string as "".
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_ordered_csv(
    df: DataFrame, path: str, sort_column: str, lines_per_file: int = 1_000_000
) -> None:
    """Write CSV files to a new directory, sorted by ascending ``sort_column`` when read in file name order.

    Files with quoted line breaks are not splittable, so the number of records per file is capped.
    """
    df.orderBy(sort_column).write.options(
        **DIALECT, maxRecordsPerFile=lines_per_file
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_ordered_csv`, failing on a header mismatch or a malformed record."""
    # Spark reads "" as null, so map it to a sentinel on read and restore it afterwards.
    sentinel = uuid4().hex
    options = {
        **DIALECT,
        "multiLine": True,
        "emptyValue": sentinel,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    df = spark.read.schema(schema).options(**options).csv(path)
    return df.withColumns(
        {
            name: F.when(F.col(name) == sentinel, "").otherwise(F.col(name))
            for name in string_columns
        }
    )
