"""Restartable jobs that publish all three reports, for one month or for every billed month.

Each published month is stored with its input fingerprints and close revision. This lets an
interrupted job resume only the remaining work, and lets a rerun with changed inputs resettle
the reports that depend on them.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.numbers import or_zero
from wattfold.operators.totals import group_totals
from wattfold.plans.settlement.publication import (
    MONTHS_PER_PASS,
    Publication,
    current_bases,
)
from wattfold.plans.settlement.reports import INITIAL, REPORTS, TRUE_UP, UTILITY
from wattfold.plans.settlement.run import collect_bill_months
from wattfold.rules import DEFAULT_MONTH, DEFAULT_YEAR
from wattfold.sources.inputs import InputError, Source, open_inputs
from wattfold.sources.schemas import ACCOUNT_MONTH
from wattfold.sources.workspace import output_folder


def completed_reports(
    spark: SparkSession, output_dir: str, *, year: int, month: int
) -> list[str]:
    """Return the names of the reports that a month's latest close fully published or did not need to update."""
    publication = Publication(spark, output_dir)
    month_start = date(year, month, 1)
    state = publication.states([month_start])[month_start]
    visible = (
        table.name
        for table in publication.tables.values()
        if month_start not in table.months_not_shown()
    )
    return [
        name
        for name in visible
        if state.editions[name].revision and name not in state.unfinished
    ]


def month_close(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    revision: int = 1,
    own_records: str | None = None,
) -> DataFrame:
    """Validate and publish a month's three reports, and return their control totals per zone.

    A missing column, type mismatch or duplicate key fails the job before anything is published. A rerun
    completes unfinished work and replaces reports whose input tables or override records have changed.
    Reports below ``revision`` are resettled even if their inputs are unchanged.
    ``own_records`` is a directory of records that override the defaults, as for a single report.
    """
    output_dir = output_folder(spark, output_dir, "reports")
    inputs = open_inputs(spark, source, own_records)
    months = [date(year, month, 1)]
    fingerprints = current_bases(inputs, dict.fromkeys(months, REPORTS))
    Publication(spark, output_dir).update(inputs, fingerprints, least_revision=revision)
    report_dfs = (
        report.table(spark, output_dir)
        .read(months)
        .select(
            F.lit(report.name).alias("report"),
            "zone_id",
            "account_id",
            or_zero(report.amount()).alias("amount"),
        )
        for report in REPORTS
    )
    return (
        reduce(DataFrame.union, report_dfs)
        .groupBy("report", "zone_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("account_id").alias("account_count"),
            F.sum("amount").alias("amount"),
        )
    )


def settlement_backfill(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    revision: int = 1,
    months_per_pass: int = MONTHS_PER_PASS,
    own_records: str | None = None,
) -> DataFrame:
    """Close every billed month and return the three report amounts per account and month.

    Months in the same pass share scans and shuffles; ``months_per_pass`` limits the work lost to an
    interruption. Months already published from the same inputs, at ``revision`` or later, are skipped.
    That check scans only the meter reading files added since the last run.
    """
    inputs = open_inputs(spark, source, own_records)
    output_dir = output_folder(spark, output_dir, "reports")
    months = collect_bill_months(inputs.market_bills)
    if not months:
        raise InputError("market_bills holds no month to settle")
    publication = Publication(spark, output_dir)
    fingerprints = publication.bases(inputs, dict.fromkeys(months, REPORTS))
    publication.update(
        inputs, fingerprints, least_revision=revision, months_per_pass=months_per_pass
    )

    reports_by_column = {
        "initial_amount": INITIAL,
        "true_up_amount": TRUE_UP,
        "utility_amount": UTILITY,
    }
    report_dfs = (
        report.table(spark, output_dir)
        .read(months)
        .select(*ACCOUNT_MONTH, report.amount().alias(name))
        for name, report in reports_by_column.items()
    )
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), report_dfs
    )
    return group_totals(
        combined, ACCOUNT_MONTH, **{name: name for name in reports_by_column}
    )
