"""Report export for consumers outside the cluster."""

from pyspark.sql import DataFrame, SparkSession

from wattfold.operators.ordering import with_row_number
from wattfold.plans.settlement.reports import REPORT_ORDER
from wattfold.plans.settlement.run import Settlement
from wattfold.rules import DEFAULT_MONTH, DEFAULT_YEAR
from wattfold.sources.csv_reports import read_csv, write_ordered_csv
from wattfold.sources.inputs import Source
from wattfold.sources.workspace import output_folder


def ordered_report_export(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the utility cost report as CSV files with line numbers, and read them back as a DataFrame.

    ``output_dir`` must not exist yet, so an export is never mixed with an earlier one.
    """
    report = Settlement.of_month(
        spark, source, year=year, month=month
    ).utility_cost.drop("bill_month")
    numbered_report = with_row_number(report, [], REPORT_ORDER, "line_number").select(
        "line_number", *report.columns
    )
    path = output_folder(spark, output_dir, "export")
    write_ordered_csv(numbered_report, path, "line_number")
    return read_csv(spark, path, numbered_report.schema)
