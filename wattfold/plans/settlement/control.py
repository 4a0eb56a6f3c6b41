"""Run a month close and all its downstream jobs against the same inputs and override records."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.numbers import or_zero
from wattfold.operators.totals import group_totals
from wattfold.plans.audits.reports import bill_reconciliation
from wattfold.plans.settlement.closing import month_close
from wattfold.plans.settlement.peaks import peak_capacity
from wattfold.plans.settlement.reports import REPORTS
from wattfold.plans.settlement.revisions import (
    comparison_values_merge,
    true_up_restatement,
)
from wattfold.plans.statements.balances import agency_statement
from wattfold.rules import DEFAULT_MONTH, DEFAULT_YEAR
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.workspace import output_folder


def close_with_control_totals(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Close, restate, book and reconcile a month, and return each job's ``amount`` per ``item`` as control totals.

    An item is an account, an agency in the agency statement, or a charge in the reconciliation.
    Report amounts are read as of the close, before the restatement. Nulls are treated as 0.
    """
    inputs = open_inputs(spark, source).sharing_totals()
    month_start = date(year, month, 1)
    period = {"year": year, "month": month}
    job_kwargs = {**period, "output_dir": output_folder(spark, output_dir, "reports")}
    month_close(spark, inputs, **job_kwargs)
    tables = {
        report: report.table(spark, job_kwargs["output_dir"]) for report in REPORTS
    }
    versions_at_close = {report: table.version for report, table in tables.items()}

    restated = true_up_restatement(spark, inputs, **job_kwargs)
    comparison_values = comparison_values_merge(spark, inputs, **job_kwargs).where(
        F.col("bill_month") == month_start
    )
    agency_totals = agency_statement(spark, inputs, **job_kwargs).where(
        F.col("total_level") == "agency"
    )
    job_outputs = [
        *(
            (
                r.name,
                tables[r].read([month_start], versions_at_close[r]),
                "account_id",
                r.amount(),
            )
            for r in REPORTS
        ),
        ("peak_capacity", peak_capacity(spark, inputs, **period), "account_id", "cost"),
        ("true_up_restatement", restated, "account_id", "restated_amount"),
        (
            "comparison_values_merge",
            comparison_values,
            "account_id",
            "initial_energy_cost",
        ),
        ("agency_statement", agency_totals, "agency_code", "total_cost"),
        (
            "bill_reconciliation",
            bill_reconciliation(spark, inputs, **period),
            "charge",
            "allocated",
        ),
    ]
    amount_dfs = (
        df.select(F.lit(job_name), item_col, or_zero(amount_col).cast("double")).toDF(
            "job", "item", "amount"
        )
        for job_name, df, item_col, amount_col in job_outputs
    )
    return group_totals(
        reduce(DataFrame.union, amount_dfs), ["job", "item"], amount="amount"
    )
