"""Append-only ledger of each account's charges and credits, rounded to cents, as months are resettled.

A report shows only a month's current cost, but earlier amounts have already been invoiced.
Each entry is the current amount minus the total previously posted, so the entries for an account and
month sum exactly to the published amount, and superseded report versions are not needed.
"""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.numbers import or_zero
from wattfold.operators.totals import group_totals
from wattfold.plans.settlement.editions import Edition
from wattfold.plans.settlement.publication import Publication
from wattfold.plans.settlement.reports import Report
from wattfold.plans.settlement.resettlement import resettle
from wattfold.sources.inputs import Source
from wattfold.sources.published import PublishedTable
from wattfold.sources.schemas import ACCOUNT_MONTH
from wattfold.sources.tables import Notes
from wattfold.sources.workspace import output_folder

LEDGER = "adjustment_ledger"
AMOUNT_TYPE = "decimal(19,2)"
ENTRIES_SCHEMA = (
    f"posting int, report string, bill_month date, account_id string, kind string, adjustment {AMOUNT_TYPE}, "
    f"balance {AMOUNT_TYPE}, revision int, changed_inputs array<string>"
)
CAUSES_SCHEMA = (
    "report string, bill_month date, revision int, changed_inputs array<string>"
)

UnpostedEditions = Mapping[tuple[Report, date], Edition]


def adjustment_ledger(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    after_posting: int = 0,
    own_records: str | None = None,
) -> DataFrame:
    """Resettle all stale months, post the resulting adjustments, and return the entries to bill or credit.

    Runs :func:`resettle` followed by :func:`post_adjustments`. A billing system passes the last ``posting``
    it consumed as ``after_posting`` to receive each entry exactly once, even across restarts.
    """
    output_dir = output_folder(spark, output_dir, "reports")
    resettle(spark, source, output_dir, own_records=own_records)
    return post_adjustments(spark, output_dir).where(F.col("posting") > after_posting)


def post_adjustments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Post the published reports to the ``adjustment_ledger`` table in ``output_dir`` and return all its entries.

    An account gets an entry for a report and month if its amount, rounded to cents with null as 0,
    differs from the posted total. ``adjustment`` is the difference and ``balance`` is the new amount.
    ``kind`` is ``charge`` for its first entry, ``reversal`` if it is no longer in the report, and otherwise
    ``correction``. ``changed_inputs`` lists the inputs whose fingerprints changed since the last posting.

    Postings are atomic and have increasing numbers, and entries are immutable. A month with an interrupted
    close is skipped until that close completes. Months known to be fully posted are not read.
    """
    publication = Publication(spark, output_dir)
    ledger = PublishedTable(spark, output_dir, LEDGER)
    ledger.show_latest()
    posted = ledger.notes()
    empty_df = spark.createDataFrame([], ENTRIES_SCHEMA)
    if unposted := _find_unposted_editions(publication, posted):
        notes = {month: dict(posted.get(month, {})) for _, month in unposted}
        for (report, month), edition in unposted.items():
            notes[month][report.name] = asdict(edition)
        months = sorted(notes)
        existing = ledger.read(months) if ledger.version else empty_df
        entries = _compute_adjustments(publication, unposted, existing).withColumn(
            "posting", F.lit(ledger.version + 1)
        )
        # The causes are small enough to broadcast: one row per report and month.
        entries = entries.join(
            F.broadcast(_adjustment_causes(spark, unposted, posted)),
            ["report", "bill_month"],
        )
        ledger.replace(existing.unionByName(entries), months, notes=notes)
    return ledger.read() if ledger.version else empty_df


def _find_unposted_editions(
    publication: Publication, posted: Notes
) -> UnpostedEditions:
    """Return the editions that may differ from the ledger, including any with missing fingerprints."""
    published = {report: table.notes() for report, table in publication.tables.items()}
    states = publication.states(
        sorted({month for months in published.values() for month in months})
    )
    unposted = {}
    for report, months in published.items():
        for month in (month for month in months if not states[month].unfinished):
            edition = states[month].editions[report.name]
            if edition != _last_posted_edition(
                posted, report, month
            ) or not edition.basis.keys() >= set(report.tables):
                unposted[report, month] = edition
    return unposted


def _last_posted_edition(posted: Notes, report: Report, month: date) -> Edition:
    return Edition(**posted.get(month, {}).get(report.name, {}))


def _adjustment_causes(
    spark: SparkSession, unposted: UnpostedEditions, posted: Notes
) -> DataFrame:
    causes = []
    for (report, month), edition in unposted.items():
        previous = _last_posted_edition(posted, report, month)
        # Override records can be added or removed, but a table with no fingerprint is not known to have changed.
        unknown = set(report.tables) - (previous.basis.keys() & edition.basis.keys())
        changed_inputs = (
            previous.changes(edition.basis)
            if report.name in posted.get(month, {})
            else []
        )
        causes.append(
            (
                report.name,
                month,
                edition.revision,
                [name for name in changed_inputs if name not in unknown],
            )
        )
    return spark.createDataFrame(causes, CAUSES_SCHEMA)


def _compute_adjustments(
    publication: Publication, unposted: UnpostedEditions, existing: DataFrame
) -> DataFrame:
    """Compute published minus posted amounts in a single aggregation, with a map-side combine per account."""
    report_dfs = (
        table.read(months).select(
            F.lit(report.name).alias("report"),
            *ACCOUNT_MONTH,
            or_zero(report.amount()).alias("amount"),
        )
        for report, table in publication.tables.items()
        if (
            months := [
                month
                for unposted_report, month in unposted
                if unposted_report is report
            ]
        )
    )
    combined = reduce(DataFrame.union, report_dfs).unionByName(
        existing.select("report", *ACCOUNT_MONTH, "adjustment"),
        allowMissingColumns=True,
    )
    totals = group_totals(
        combined, ["report", *ACCOUNT_MONTH], amount="amount", booked="adjustment"
    )
    balance = or_zero("amount").cast(AMOUNT_TYPE)
    kind = (
        F.when(F.isnull("booked"), "charge")
        .when(F.isnull("amount"), "reversal")
        .otherwise("correction")
    )
    return totals.select(
        "report",
        *ACCOUNT_MONTH,
        kind.alias("kind"),
        (balance - or_zero("booked")).cast(AMOUNT_TYPE).alias("adjustment"),
        balance.alias("balance"),
    ).where(F.col("adjustment") != 0)
