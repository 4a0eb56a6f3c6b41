"""Price analytics: the exposure of account load to hourly prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattfold.functions.dates import month_of
from wattfold.functions.numbers import safe_divide, round_to
from wattfold.operators.sizing import broadcast_if_small, fits_broadcast
from wattfold.operators.totals import group_totals
from wattfold.operators.usage import billable_usage, hourly_usage
from wattfold.plans.settlement.run import Settlement
from wattfold.rules import DAY_AHEAD_UTILITIES, DEFAULT_MONTH, DEFAULT_YEAR, KWH_PER_MWH
from wattfold.sources.inputs import Inputs, Source, open_inputs
from wattfold.sources.schemas import ACCOUNT_MONTH, HOUR, ZONE_HOUR
from wattfold.sources.workspace import materialize_as_table


def _known_prices(inputs: Inputs) -> DataFrame:
    return inputs.day_ahead_prices.where(F.col("price_per_mwh").isNotNull())


def load_weighted_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each account's day-ahead price, weighted by positive load, with its zone's unweighted mean."""
    inputs = open_inputs(spark, source)
    zone_month_window = Window.partitionBy("zone_id", month_of("reading_date"))
    prices = _known_prices(inputs).withColumn(
        "zone_mean_price", F.avg("price_per_mwh").over(zone_month_window)
    )
    # Both functions give the same sums. If accounts can be broadcast, the readings need no shuffle.
    usage_fn = billable_usage if fits_broadcast(inputs.accounts) else hourly_usage
    return (
        usage_fn(inputs.meter_readings.where(F.col("usage_kwh") > 0), inputs.accounts)
        .join(broadcast_if_small(prices), ZONE_HOUR)
        .groupBy(ACCOUNT_MONTH)
        .agg(
            F.sum("usage_kwh").alias("usage_kwh"),
            (
                F.sum(F.col("usage_kwh") * F.col("price_per_mwh")) / F.sum("usage_kwh")
            ).alias("weighted_price"),
            F.max("zone_mean_price").alias("zone_mean_price"),
        )
        .withColumn("shape_ratio", safe_divide("weighted_price", "zone_mean_price"))
    )


def carried_price_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Value the unpriced usage of day-ahead accounts by forward-filling prices within each month.

    Each price is exploded to one row per day until the next price, which turns the as-of join into
    an equi-join on zone and date with a range filter.
    """
    inputs = open_inputs(spark, source)
    prices = _known_prices(inputs)
    date_hour = F.struct(*HOUR)
    zone_month_window = Window.partitionBy("zone_id", month_of("reading_date")).orderBy(
        *HOUR
    )
    end_date = F.coalesce("until.reading_date", F.last_day("since.reading_date"))
    price_intervals = prices.select(
        "zone_id",
        "price_per_mwh",
        date_hour.alias("since"),
        F.lead(date_hour).over(zone_month_window).alias("until"),
    ).select(
        F.col("zone_id").alias("price_zone"),
        F.explode(F.sequence("since.reading_date", end_date)).alias("price_date"),
        "since",
        "until",
        "price_per_mwh",
    )
    join_condition = (
        (F.col("zone_id") == F.col("price_zone"))
        & (F.col("reading_date") == F.col("price_date"))
        & (F.col("since") < date_hour)
        & (F.col("until").isNull() | (date_hour < F.col("until")))
    )
    accounts = inputs.accounts.where(
        F.col("utility_id").isin(DAY_AHEAD_UTILITIES) & F.col("zone_id").isNotNull()
    )
    return (
        billable_usage(
            inputs.meter_readings.where(F.col("usage_kwh").isNotNull()), accounts
        )
        .join(broadcast_if_small(prices), ZONE_HOUR, "anti")
        .join(broadcast_if_small(price_intervals), join_condition, "left")
        .groupBy(ACCOUNT_MONTH)
        .agg(
            F.count("*").alias("reading_count"),
            F.sum("usage_kwh").alias("unpriced_kwh"),
            F.count("price_per_mwh").alias("carried_count"),
            F.sum(F.col("usage_kwh") * F.col("price_per_mwh") / KWH_PER_MWH).alias(
                "carried_cost"
            ),
        )
    )


def price_exposure_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares linear regression of hourly load on the day-ahead price for each account.

    Accounts with constant load or price are excluded. The fit needs only running moments, so an
    account's hourly rows are never collected in one task.
    """
    inputs = open_inputs(spark, source)
    load = F.col("load_kwh")
    price = F.col("price_per_mwh")
    return (
        hourly_usage(inputs.meter_readings, inputs.accounts)
        .withColumn("load_kwh", round_to(F.col("usage_kwh"), 3))
        .join(broadcast_if_small(_known_prices(inputs)), ZONE_HOUR)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("hour_count"),
            F.avg(load).alias("mean_load"),
            F.avg(price).alias("mean_price"),
            safe_divide(F.covar_pop(load, price), F.var_pop(price)).alias("slope"),
            safe_divide(F.covar_pop(load, price), F.var_pop(load)).alias(
                "inverse_slope"
            ),
            ((F.min(load) < F.max(load)) & (F.min(price) < F.max(price))).alias(
                "both_vary"
            ),
        )
        .where("both_vary")
        .select(
            "account_id",
            "hour_count",
            "slope",
            (F.col("mean_load") - F.col("slope") * F.col("mean_price")).alias(
                "intercept"
            ),
            (F.col("slope") * F.col("inverse_slope")).alias("r_squared"),
        )
    )


def top_cost_hours(spark: SparkSession, source: Source, *, hours: int = 5) -> DataFrame:
    """Return the hours with the highest true-up cost per account and month, breaking ties by earliest hour."""
    costs = Settlement.of_all_months(spark, source).hourly_costs
    cost_rank_window = Window.partitionBy("account_id", "bill_month").orderBy(
        F.desc("energy_cost"), *HOUR
    )
    return (
        costs.where(F.col("cost").isNotNull())
        .withColumn("energy_cost", round_to(F.col("cost"), 2) / KWH_PER_MWH)
        .select(
            *ACCOUNT_MONTH,
            F.row_number().over(cost_rank_window).alias("cost_rank"),
            *HOUR,
            "energy_cost"
        )
        .where(F.col("cost_rank") <= hours)
    )


def agency_budget_risk(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH
) -> DataFrame:
    """Compute each agency's mean, 95th percentile and worst-case energy cost for a month by historical simulation.

    One scenario starts on each date of the day-ahead price history, wrapping around at the end. Missing
    prices are imputed with the mean for their zone and hour; usage with no such mean is dropped. The row
    with ``total_level`` ``all`` covers the whole portfolio, whose risk is less than the sum across agencies.
    Readings are pre-aggregated by agency, zone and hour before being replicated across scenarios.
    """
    run = Settlement.of_month(spark, source, year=year, month=month)
    price_history = run.history.day_ahead_prices
    zone_hour_keys = ["zone_id", "reading_hour"]
    # Safe to collect: at most one value per calendar day. This also bounds the per-agency collect_list below.
    dates = sorted(
        day for (day,) in price_history.select("reading_date").distinct().collect()
    )
    prices = materialize_as_table(
        _known_prices(run.history)
        .groupBy(zone_hour_keys)
        .agg(F.avg("price_per_mwh").alias("usual"))
        .select(
            "*",
            F.posexplode(F.lit(dates).cast("array<date>")).alias(
                "date_number", "reading_date"
            ),
        )
        .join(price_history, ZONE_HOUR, "left")
        .select(
            *zone_hour_keys,
            "date_number",
            F.coalesce("price_per_mwh", "usual").alias("price")
        )
    )
    measured = billable_usage(
        run.inputs.meter_readings.dropna(subset="usage_kwh"), run.inputs.accounts
    )
    scenarios = (
        group_totals(measured, ["agency_code", *ZONE_HOUR], usage_kwh="usage_kwh")
        .join(broadcast_if_small(prices), zone_hour_keys)
        .withColumn(
            "scenario",
            F.pmod(F.col("date_number") - F.day("reading_date") + 1, F.lit(len(dates))),
        )
        .groupingSets(
            [["scenario", "agency_code"], ["scenario"]], "scenario", "agency_code"
        )
        .agg(
            F.when(F.grouping("agency_code") == 1, "all")
            .otherwise("agency")
            .alias("total_level"),
            F.sum("usage_kwh").alias("usage_kwh"),
            (F.sum(F.col("usage_kwh") * F.col("price")) / KWH_PER_MWH).alias("cost"),
        )
    )
    return scenarios.groupBy("total_level", "agency_code").agg(
        F.max("usage_kwh").alias("usage_kwh"),
        F.avg("cost").alias("mean_cost"),
        F.get(F.sort_array(F.collect_list("cost")), (95 * len(dates) - 1) // 100).alias(
            "cost_p95"
        ),
        F.max("cost").alias("worst_cost"),
    )
