"""Row-level data quality checks for the input tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.dates import (
    capability_year_end,
    capability_year_start,
    is_clock_hour,
)
from wattfold.operators.joins import join_skewed, mark_unknown_accounts
from wattfold.operators.key_filter import KeyBloomFilter
from wattfold.operators.readings import extra_readings_per_day
from wattfold.operators.sizing import broadcast_if_small, materialized_fits_broadcast
from wattfold.operators.totals import group_totals
from wattfold.operators.validation import UNIQUE_KEYS, key_columns
from wattfold.rules import SETTLED_UTILITIES
from wattfold.sources.inputs import Inputs, Source, open_inputs
from wattfold.sources.schemas import METER_DAY, METER_HOUR, SCHEMAS
from wattfold.sources.workspace import materialize, output_folder

CHECKED_KEYS = {
    "accounts": UNIQUE_KEYS["accounts"],
    "meter_readings": METER_HOUR,
    "peaks": ["account_id", "date_start", "date_end"],
    "comparison_values": UNIQUE_KEYS["comparison_values"],
    "account_factors": UNIQUE_KEYS["account_factors"],
    "utility_monthly_rates": UNIQUE_KEYS["utility_monthly_rates"],
    "market_bills": UNIQUE_KEYS["market_bills"],
}


def _row_checks() -> dict[str, dict[str, Column]]:
    """Return the predicates that match invalid rows, keyed by table and check name."""
    unknown_account = {"unknown_account": F.col("unknown_account")}
    start = capability_year_start("date_start")
    end = capability_year_end("date_start")
    return {
        "accounts": {
            "null_id": F.col("account_id").isNull(),
            "unknown_utility": F.col("utility_id").isNull()
            | ~F.col("utility_id").isin(SETTLED_UTILITIES),
            "unknown_zone": F.col("known_zone").isNull(),
            "bad_dates": F.col("go_live_date").isNull()
            | (F.col("go_live_date") > F.col("cancel_date")),
        },
        "meter_readings": {
            **unknown_account,
            "bad_hour": ~is_clock_hour(),
            "null_usage": F.col("usage_kwh").isNull(),
            "negative_usage": F.col("usage_kwh") < 0,
        },
        "peaks": {
            **unknown_account,
            "bad_bounds": (F.col("date_start") != start) | (F.col("date_end") != end),
        },
        "comparison_values": unknown_account,
        "account_factors": unknown_account,
    }


def _failing_rows(inputs: Inputs, table: str, checks: dict[str, Column]) -> DataFrame:
    """Return a table's invalid rows, with one finding per failed check."""
    if table == "accounts":
        zones = inputs.zones.select(
            "zone_id", F.lit(True).alias("known_zone")
        ).distinct()
        rows = inputs.accounts.join(broadcast_if_small(zones), "zone_id", "left")
    else:
        rows = mark_unknown_accounts(inputs.table(table), inputs.accounts)
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    invalid_rows = rows.where(reduce(or_, checks.values()))
    return _format_findings(
        table,
        invalid_rows.withColumn("check_name", F.explode(failed_checks)).withColumn(
            "copies", F.lit(1)
        ),
    )


def _duplicate_candidates(readings: DataFrame) -> DataFrame:
    """Count identical readings on meter-days with duplicates, limiting the hourly shuffle to that small subset."""
    duplicate_days = materialize(
        extra_readings_per_day(readings)
        .where(F.col("extra_readings") > 0)
        .select(METER_DAY)
    )
    can_broadcast = materialized_fits_broadcast(duplicate_days)
    prefiltered = (
        readings
        if can_broadcast
        else KeyBloomFilter(duplicate_days, METER_DAY).passing(readings)
    )
    candidates = join_skewed(
        prefiltered, duplicate_days, METER_DAY, "semi", small=can_broadcast
    )
    return materialize(
        candidates.groupBy(readings.columns).agg(F.count("*").alias("copies"))
    )


def _duplicate_rows(inputs: Inputs, table: str) -> DataFrame:
    """Return all rows except the first for each key. Uses only aggregations, so hot keys stay cheap."""
    rows = inputs.table(table)
    with_counts = (
        _duplicate_candidates(rows)
        if table == "meter_readings"
        else rows.withColumn("copies", F.lit(1))
    )
    first_rows = with_counts.groupBy(key_columns(CHECKED_KEYS[table])).agg(
        F.min(F.struct(*rows.columns)).alias("row")
    )
    duplicate_counts = group_totals(
        with_counts.union(first_rows.select("row.*", F.lit(-1))),
        rows.columns,
        copies="copies",
    )
    return _format_findings(
        table,
        duplicate_counts.where(F.col("copies") > 0).withColumn(
            "check_name", F.lit("repeated_key")
        ),
    )


def _format_findings(table: str, rows: DataFrame) -> DataFrame:
    record = F.to_json(
        F.struct(*SCHEMAS[table]), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return rows.select(
        F.lit(table).alias("table_name"), "check_name", record.alias("record"), "copies"
    )


def input_validation(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Validate input keys, referential integrity and values, and flag findings that block settlement.

    Raises ``InputError`` if a column is missing or has the wrong type. Invalid rows are written to the
    new directory ``output_dir`` as JSON records in Parquet, with their check and number of ``copies``.
    Returns one row per table and check, marked ``fatal`` if it would prevent a report from running.
    """
    inputs = open_inputs(spark, source)
    inputs.require_schemas([*CHECKED_KEYS, "zones"])
    row_checks = _row_checks()
    findings = reduce(
        DataFrame.union,
        [_failing_rows(inputs, table, checks) for table, checks in row_checks.items()]
        + [_duplicate_rows(inputs, table) for table in CHECKED_KEYS],
    )
    path = output_folder(spark, output_dir, "findings")
    findings.write.partitionBy("table_name").parquet(path)

    def list_table_checks(table: str) -> DataFrame:
        check_names = F.explode(F.lit(["repeated_key", *row_checks.get(table, ())]))
        row_count = inputs.table(table).agg(F.count("*").alias("row_count"))
        return row_count.select(
            F.lit(table).alias("table_name"),
            check_names.alias("check_name"),
            "row_count",
        )

    keys = ["table_name", "check_name"]
    violations = group_totals(
        spark.read.schema(findings.schema).parquet(path), keys, violations="copies"
    )
    is_unique_key_check = (F.col("check_name") == "repeated_key") & F.col(
        "table_name"
    ).isin(*UNIQUE_KEYS)
    return (
        reduce(DataFrame.union, map(list_table_checks, CHECKED_KEYS))
        .join(violations, keys, "left")
        .fillna({"violations": 0})
        .withColumn(
            "fatal",
            (F.col("violations") > 0)
            & (is_unique_key_check | (F.col("check_name") == "null_id")),
        )
    )
