"""SQL views over the published reports."""

from pyspark.sql import DataFrame, SparkSession

from wattfold.plans.settlement.publication import Publication
from wattfold.plans.settlement.reports import REPORTS
from wattfold.plans.settlement.run import TRUE_UP_CHARGES, collect_bill_months
from wattfold.sources.files import Folder
from wattfold.sources.inputs import InputError, Source, open_inputs
from wattfold.sources.workspace import output_folder

VIEWS_FILE = "reports.sql"

_LINE_COLUMNS = "bill_month, zone_id, account_id, account_name"
REPORT_LINES_SQL = f"""
    SELECT report, {_LINE_COLUMNS}, agency_code, amount
    FROM (
        SELECT 'initial_settlement' AS report, {_LINE_COLUMNS}, initial_settlement AS amount FROM initial_settlement
        UNION ALL
        SELECT 'true_up_settlement', {_LINE_COLUMNS}, {" + ".join(f"coalesce({name}, 0)" for name in TRUE_UP_CHARGES)}
        FROM true_up_settlement
        UNION ALL
        SELECT 'utility_cost', {_LINE_COLUMNS}, cost FROM utility_cost
    )
    LEFT JOIN (SELECT account_id, agency_code FROM {{accounts}}) USING (account_id)
"""


def register_reports(
    spark: SparkSession, output_dir: str, database: str | None = None
) -> None:
    """Register the three reports as temporary views, and also as permanent views in ``database`` if given.

    The views always read the current data. Their DDL is also written to ``reports.sql`` next to the
    tables, for sessions that have neither this library nor a shared catalog.
    """
    tables = [report.table(spark, output_dir) for report in REPORTS]
    for table in tables:
        for target_database in {None, database}:
            spark.sql(table.view_sql(target_database))
    if not (folder := Folder(spark, output_dir)).has(VIEWS_FILE):
        folder.create_text(
            VIEWS_FILE, "".join(f"{table.view_sql()};\n" for table in tables)
        )


def reports_in_sql(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Publish every billed month for SQL clients, and return the report lines queried through the views.

    Earlier months are overwritten only if their inputs have changed. The latest month is then always
    republished: a call either completes the revision of an interrupted run or creates the next one.
    """
    inputs = open_inputs(spark, source)
    output_dir = output_folder(spark, output_dir, "reports")
    months = collect_bill_months(inputs.market_bills)
    if not months:
        raise InputError("market_bills holds no month to settle")
    publication = Publication(spark, output_dir)
    latest_month = months[-1]
    bases = publication.bases(inputs, dict.fromkeys(months, REPORTS))
    # Revision 1 is a month's initial publication, so republishing starts at revision 2.
    revision = max(publication.states([latest_month])[latest_month].next_revision, 2)
    publication.update(inputs, bases)
    publication.update(
        inputs, {latest_month: bases[latest_month]}, least_revision=revision
    )
    register_reports(spark, output_dir, database)
    return spark.sql(REPORT_LINES_SQL, accounts=inputs.accounts)
