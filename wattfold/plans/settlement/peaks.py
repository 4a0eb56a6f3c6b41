"""Monthly peak capacity, exposed as a Python API and as a SQL table-valued function."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators.capacity import capacity_group_sql, with_capacity_rate
from wattfold.operators.joins import find_heavy_keys, join_accounts
from wattfold.operators.sizing import fits_broadcast
from wattfold.plans.settlement.run import Settlement
from wattfold.rules import DEFAULT_MONTH, DEFAULT_YEAR, SETTLED_UTILITIES
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.workspace import materialize

PEAK_COLUMNS = [
    "account_id",
    "peak_date",
    "peak_hour",
    "peak_kw",
    "date_start",
    "date_end",
    "import_id",
]

# Bill month, capability year bounds and rate for the last month before the capacity groups changed
# and the first month after.
MONTHS_AROUND_REGROUPING = (
    (date(2014, 4, 1), date(2013, 5, 1), date(2014, 4, 30), 1.0),
    (date(2014, 5, 1), date(2014, 5, 1), date(2015, 4, 30), 4.75),
)


def peak_capacity(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    utility: int | None = None,
    bounds: tuple[date, date] | None = None,
    rate: float | None = None,
) -> DataFrame:
    """Return each active account's billed peaks with their capacity group and unprorated cost.

    Defaults to all utilities, the capability year containing the month and each utility's
    capacity rate; ``utility``, ``bounds`` and ``rate`` override these.
    """
    run = Settlement.of_month(spark, source, year=year, month=month)
    utility_filter = (
        F.col("utility_id").isNotNull()
        if utility is None
        else F.col("utility_id") == utility
    )
    peaks = run.billed_peaks(bounds).where(utility_filter)
    if rate is None:
        peaks_with_rate = with_capacity_rate(peaks, run.inputs.utility_monthly_rates)
    else:
        peaks_with_rate = peaks.withColumn("capacity_per_kw", F.lit(float(rate)))
    cost = F.col("peak_kw") * F.col("capacity_per_kw")
    return peaks_with_rate.select(
        *PEAK_COLUMNS, "capacity_group", cost.alias("cost"), "zone_id"
    )


def register_peak_capacity(spark: SparkSession, source: Source) -> None:
    """Register ``peak_capacity(year, month, utility, start, end, rate)`` as a temporary table-valued function.

    It reads the ``peak_capacity_peaks`` view, which joins peaks to accounts while handling skew from
    accounts with many peaks. Spark inlines the function, so its arguments are pushed down to the
    scans as filters.
    """
    inputs = open_inputs(spark, source)
    join_accounts(inputs.peaks, inputs.accounts).createOrReplaceTempView(
        "peak_capacity_peaks"
    )
    month_start = "make_date(`year`, `month`, 1)"
    is_active = f"go_live_date <= last_day({month_start}) AND (cancel_date IS NULL OR cancel_date >= {month_start})"
    if "active" in inputs.records:
        is_active = f"array_contains(active_months, {month_start})"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION peak_capacity(
            `year` INT, `month` INT, utility INT, `start` DATE, `end` DATE, rate DOUBLE)
        RETURNS TABLE
        RETURN
            SELECT {", ".join(PEAK_COLUMNS)}, {capacity_group_sql(month_start)} AS capacity_group,
                rate * peak_kw AS cost, zone_id
            FROM peak_capacity_peaks
            WHERE utility_id = utility AND {is_active} AND date_start = `start` AND date_end = `end`
    """)


def peak_capacity_sql_function(
    spark: SparkSession,
    source: Source,
    *,
    months: tuple[tuple[date, date, date, float], ...] = MONTHS_AROUND_REGROUPING,
) -> DataFrame:
    """Query the ``peak_capacity`` SQL function for the given months and add account names."""
    inputs = open_inputs(spark, source)
    register_peak_capacity(spark, inputs)
    query = " UNION ALL ".join(
        f"SELECT DATE '{month}' AS bill_month, * "
        f"FROM peak_capacity({month.year}, {month.month}, {utility}, DATE '{start}', DATE '{end}', {float(rate)}D)"
        for month, start, end, rate in months
        for utility in SETTLED_UTILITIES
    )
    capacity = spark.sql(query)
    accounts = inputs.accounts.select("account_id", "account_name")

    def join_account_names(df: DataFrame, account_names: DataFrame) -> DataFrame:
        statement = "SELECT c.*, a.account_name FROM {rows} AS c JOIN {names} AS a ON a.account_id = c.account_id"
        return spark.sql(statement, rows=df, names=account_names)

    if fits_broadcast(accounts):
        return join_account_names(capacity, F.broadcast(accounts))
    capacity = materialize(capacity)
    skewed_keys = find_heavy_keys(capacity, ["account_id"])
    skewed_rows = join_account_names(
        capacity, F.broadcast(accounts.join(skewed_keys, "account_id", "semi"))
    )
    return skewed_rows.unionByName(
        join_account_names(capacity.join(skewed_keys, "account_id", "anti"), accounts)
    )
