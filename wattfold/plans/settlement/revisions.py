"""Jobs that revise stored results after a month has been settled."""

import json
from datetime import date, datetime, time, timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.dates import shift_month
from wattfold.functions.numbers import or_zero, round_to
from wattfold.operators.totals import group_totals
from wattfold.operators.usage import daily_usage
from wattfold.plans.settlement.basis import RULES, fingerprint_inputs
from wattfold.plans.settlement.reports import TRUE_UP, check_inputs, editions_of
from wattfold.plans.settlement.run import Settlement, true_up_amount
from wattfold.rules import DEFAULT_MONTH, DEFAULT_YEAR
from wattfold.sources.inputs import InputError, Source, open_inputs
from wattfold.sources.published import PublishedTable
from wattfold.sources.schemas import ACCOUNT_MONTH, MONEY
from wattfold.sources.workspace import materialize, output_folder

# Relative tolerance for floating-point error when the same doubles are summed in a different order.
SUMMATION_TOLERANCE = 1e-12


def true_up_restatement(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    grace: timedelta = timedelta(days=7),
    output_dir: str | None = None,
    own_records: str | None = None,
) -> DataFrame:
    """Resettle a month with late-arriving readings and return the change in each account's amount.

    The original settlement uses the readings received within ``grace`` of the month's end. The
    restatement supersedes it as a new version of the true-up table; the original version stays readable.
    Rerunning with unchanged inputs writes nothing. A month must be restated with the same override
    records and market rules it was published with, or the job fails before writing. To change them,
    rerun the month close.
    """
    inputs = open_inputs(spark, source, own_records)
    month_start = date(year, month, 1)
    cutoff = F.lit(
        (datetime.combine(shift_month(month_start, 1), time()) + grace).isoformat()
    ).cast("timestamp_ntz")
    full_run = Settlement(inputs, [month_start])
    on_time = inputs.replace(
        meter_readings=full_run.inputs.meter_readings.where(
            F.col("received_at") < cutoff
        )
    )
    check_inputs(full_run, TRUE_UP)
    fingerprints = fingerprint_inputs(inputs, TRUE_UP.reads(month_start))
    basis = TRUE_UP.basis(month_start, fingerprints)
    original_basis = TRUE_UP.basis(
        month_start,
        fingerprints | fingerprint_inputs(on_time, [("meter_readings", month_start)]),
    )

    table = TRUE_UP.table(spark, output_folder(spark, output_dir, "reports"))
    published = editions_of(table).get(month_start)
    if published and (
        changed := [
            name for name in published.changes(basis) if name in TRUE_UP.records
        ]
    ):
        raise InputError(
            f"{table.name} of {month_start:%Y-%m} cannot be restated with other own records: {changed}"
        )
    if published and published.basis.get(RULES, basis[RULES]) != basis[RULES]:
        raise InputError(
            f"{table.name} of {month_start:%Y-%m} cannot be restated under other market rules"
        )
    table.show_latest()
    original_label = f"{month_start:%Y-%m} first settled from {sha256(json.dumps(original_basis).encode()).hexdigest()}"
    if original_label not in table:
        TRUE_UP.publish_alone(
            Settlement(on_time, [month_start]), table, original_basis, [original_label]
        )
    if editions_of(table)[month_start].changes(basis):
        TRUE_UP.publish_alone(full_run, table, basis)

    def read_amounts(alias: str, version: int) -> DataFrame:
        return table.read([month_start], version).select(
            "account_id", or_zero(true_up_amount()).alias(alias)
        )

    original = read_amounts("first", table.labels()[original_label])
    restated = read_amounts("restated", table.version)
    combined = original.unionByName(restated, allowMissingColumns=True)
    return group_totals(
        combined, ["account_id"], first_amount="first", restated_amount="restated"
    ).withColumn(
        "amount_change",
        round_to(or_zero("restated_amount") - or_zero("first_amount"), 2),
    )


def comparison_values_merge(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    output_dir: str | None = None,
    own_records: str | None = None,
) -> DataFrame:
    """Upsert a month's metered usage and initial energy cost for use in later settlements.

    The target is a stored copy of ``comparison_values``. Only the given month is rewritten, and
    existing values are kept where it provides no new ones. Returns the full table, with
    ``merge_action`` indicating whether this run inserted, updated or kept each row.
    """
    inputs = open_inputs(spark, source, own_records)
    run = Settlement.of_month(spark, inputs, year=year, month=month)
    table = PublishedTable(
        spark, output_folder(spark, output_dir, "comparison"), "comparison_values"
    )
    if table.version == 0:
        table.replace(inputs.comparison_values)

    usage = daily_usage(run.inputs.meter_readings, inputs.accounts).select(
        *ACCOUNT_MONTH, "usage_kwh"
    )
    energy_costs = run.initial_settlement.select(
        *ACCOUNT_MONTH, (F.col("zone_energy_bill") * F.col("zone_share")).alias("cost")
    )
    updates = group_totals(
        usage.unionByName(energy_costs, allowMissingColumns=True),
        ACCOUNT_MONTH,
        usage_kwh="usage_kwh",
        cost="cost",
    )

    old_usage = F.col("original_usage_kwh")
    new_usage = F.col("usage_kwh")
    usage_unchanged = F.abs(new_usage - old_usage) <= SUMMATION_TOLERANCE * F.abs(
        old_usage
    )
    action = (
        F.when(F.col("updated").isNull(), "kept")
        .when(F.col("stored"), "updated")
        .otherwise("inserted")
    )
    merged = materialize(
        table.read(run.months)
        .withColumn("stored", F.lit(True))
        .join(updates.withColumn("updated", F.lit(True)), ACCOUNT_MONTH, "full")
        .select(
            "account_id",
            "bill_month",
            F.when(usage_unchanged, old_usage)
            .otherwise(F.coalesce(new_usage, old_usage))
            .alias("original_usage_kwh"),
            F.coalesce(F.col("cost").cast(MONEY), "initial_energy_cost").alias(
                "initial_energy_cost"
            ),
            action.alias("merge_action"),
        )
    )
    table.replace(merged.drop("merge_action"), run.months)
    actions = merged.select(*ACCOUNT_MONTH, "merge_action")
    return (
        table.read()
        .join(actions, ["account_id", "bill_month"], "left")
        .fillna({"merge_action": "kept"})
    )
