"""Portfolio-level analytics: estimate accuracy, meter counts and audit sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.dates import month_of
from wattfold.functions.numbers import or_zero, round_to
from wattfold.operators.joins import join_accounts
from wattfold.operators.ordering import with_row_number
from wattfold.operators.totals import with_group_totals
from wattfold.operators.usage import monthly_usage
from wattfold.plans.settlement.run import Settlement
from wattfold.rules import DEFAULT_MONTH, DEFAULT_YEAR
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.schemas import ACCOUNT_MONTH, METER_DAY, UTILITY_MONTH
from wattfold.sources.workspace import materialize

# 2**14 registers give a standard error of about 0.8 percent.
METER_SKETCH_BITS = 14


def estimate_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the error of the initial bill's estimates against actual usage, per utility and cohort.

    The exact median is computed from distributed row numbers to avoid collecting a group in one task.
    """
    run = Settlement.of_all_months(spark, source)
    keys = [*UTILITY_MONTH, "cohort"]
    actuals = monthly_usage(
        run.inputs.for_months(run.months).meter_readings, run.inputs.accounts
    ).select(*ACCOUNT_MONTH, round_to(F.col("usage_kwh"), 3).alias("actual"))
    abs_error = F.abs(F.col("usage_kwh") - F.col("actual"))
    account_errors = materialize(
        run.estimates.join(actuals, ACCOUNT_MONTH)
        .where(F.col("usage_kwh").isNotNull() & (F.col("actual") > 0))
        .select(
            *keys,
            "account_id",
            "usage_kwh",
            "actual",
            (abs_error / F.col("actual")).alias("error"),
        )
    )
    with_counts = with_group_totals(account_errors, keys, account_count=F.lit(1))
    is_median_row = F.abs(2 * F.col("position") - F.col("account_count") - 1) <= 1
    return (
        with_row_number(with_counts, keys, ["error", "account_id"], "position")
        .groupBy(*keys, "account_count")
        .agg(
            F.sum("usage_kwh").alias("estimated_kwh"),
            F.sum("actual").alias("actual_kwh"),
            (F.sum(abs_error) / F.sum("actual")).alias("weighted_error"),
            F.avg(F.when(is_median_row, F.col("error"))).alias("median_error"),
        )
    )


def approx_reporting_meters(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct meters with non-null usage per zone and day, per zone and month, and per month.

    Daily HyperLogLog sketches are built once and merged for the two rollup levels.
    """
    inputs = open_inputs(spark, source)
    meter_days = (
        inputs.meter_readings.where(F.col("usage_kwh").isNotNull())
        .groupBy(METER_DAY)
        .count()
    )
    daily_sketches = (
        join_accounts(meter_days, inputs.accounts)
        .groupBy("zone_id", "reading_date")
        .agg(
            F.sum("count").alias("readings"),
            F.hll_sketch_agg("meter_id", METER_SKETCH_BITS).alias("meters"),
        )
        .withColumn("bill_month", month_of("reading_date"))
    )
    keys = ["bill_month", "zone_id", "reading_date"]
    level = (
        F.when(F.grouping("zone_id") == 1, "month")
        .when(F.grouping("reading_date") == 1, "zone")
        .otherwise("day")
    )
    return (
        daily_sketches.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("total_level"),
            F.sum("readings").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("meter_count"),
        )
        .select("total_level", *keys, "reading_count", "meter_count")
    )


def load_research_sample(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Flag a random sample, stratified by utility and service class, for meter audits and load studies.

    Returns all accounts, with a sampling ``weight`` that scales the ``selected`` ones up to their
    stratum. Accounts are ordered by a hash of the seed and account ID, so the sample is reproducible.
    """
    inputs = Settlement.of_month(spark, source, year=year, month=month).inputs
    stratum_keys = ["utility_id", "service_class"]
    monthly = monthly_usage(inputs.meter_readings, inputs.accounts)
    accounts = materialize(
        monthly.select(
            "account_id", *stratum_keys, or_zero("usage_kwh").alias("usage_kwh")
        )
    )
    with_counts = with_group_totals(accounts, stratum_keys, stratum_accounts=F.lit(1))
    ranked = with_row_number(
        with_counts,
        stratum_keys,
        [F.xxhash64(F.lit(seed), "account_id"), "account_id"],
        "draw",
    )
    return ranked.withColumn(
        "sample_size", F.ceil(F.col("stratum_accounts") / one_in)
    ).select(
        *accounts.columns,
        "stratum_accounts",
        "sample_size",
        (F.col("stratum_accounts") / F.col("sample_size")).alias("weight"),
        (F.col("draw") <= F.col("sample_size")).alias("selected"),
    )
