"""Read and write utility CSV files of hourly readings: one reading per line, no header."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.sources.schemas import SCHEMAS

DATE_FORMAT = "M/d/yyyy"

# Whitespace is significant in account IDs, and quotes are escaped by doubling.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Percent-encode these characters in account IDs. This keeps every reading on one line, so large
# files stay splittable, and preserves characters that readers would otherwise drop.
ID_ESCAPES = {
    "%": "%25",
    "\n": "%0A",
    "\r": "%0D",
    "\0": "%00",
    "\N{ZERO WIDTH NO-BREAK SPACE}": "%EF%BB%BF",
}

# Read fields as strings and cast them individually, so an invalid field does not affect the others.
LINE_SCHEMA = ", ".join(
    f"{name} string" for name in [*SCHEMAS["meter_readings"], "misshapen"]
)

# Gzip files are not splittable, so cap the number of records per file.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "1000000",
}


def write_meter_files(
    readings: DataFrame, folder: str, *, gzipped: bool = True
) -> None:
    """Write readings to a new directory in the utility CSV format, with nulls written as ``n/a``.

    Adjacent lines are highly repetitive, so uncompressed files are much larger. Both formats are read the same way.
    """
    formatted_columns = {
        "account_id": _apply_replacements(F.col("account_id"), ID_ESCAPES.items()),
        "reading_date": F.concat_ws(
            "/", F.month("reading_date"), F.day("reading_date"), F.year("reading_date")
        ),
        "received_at": F.col("received_at").cast("string"),
    }
    lines = readings.select(*SCHEMAS["meter_readings"]).withColumns(formatted_columns)
    lines.write.options(
        **DIALECT, **(GZIP_OPTIONS if gzipped else {}), nullValue="n/a"
    ).csv(str(folder))


def read_meter_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream meter files from a landing directory as raw text in a ``line`` column."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.options(**options).text(str(folder)).toDF("line")


def parse_meter_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add the typed reading columns. Unparseable fields become null.

    ``well_formed`` is false if the field count is wrong, or if ``meter_id``, ``reading_date`` or
    ``received_at`` cannot be parsed.
    """
    fields = F.from_csv(
        "line", LINE_SCHEMA, {**DIALECT, "columnNameOfCorruptRecord": "misshapen"}
    )
    usage = F.col("fields.usage_kwh").try_cast("double")
    unescapes = [
        (escape, character) for character, escape in reversed(ID_ESCAPES.items())
    ]
    parsed = lines.withColumn("fields", fields).select(
        "line",
        _apply_replacements(
            F.coalesce("fields.account_id", F.lit("")), unescapes
        ).alias("account_id"),
        F.col("fields.meter_id").try_cast("bigint").alias("meter_id"),
        F.try_to_date("fields.reading_date", DATE_FORMAT).alias("reading_date"),
        F.col("fields.reading_hour").try_cast("int").alias("reading_hour"),
        F.when(F.abs(usage) < float("inf"), usage).alias("usage_kwh"),
        F.col("fields.received_at").try_cast("timestamp_ntz").alias("received_at"),
        F.col("fields.misshapen").isNull().alias("well_formed"),
    )
    has_required = (
        F.col("meter_id").isNotNull()
        & F.col("reading_date").isNotNull()
        & F.col("received_at").isNotNull()
    )
    return parsed.withColumn("well_formed", F.col("well_formed") & has_required)


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
