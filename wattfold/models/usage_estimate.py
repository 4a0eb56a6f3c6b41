"""Monthly account usage forecast that improves on the prior-year estimate.

The model starts from a persistence forecast: last month's daily rate times the days in service. A
ridge regression, trained on all earlier pairs of consecutive months, corrects it using
utility-reported usage, median daily usage, the latest week's usage and days billed after
cancellation. Huber loss makes the fit robust to outliers, so values do not need clipping.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.dates import days_in_month, month_of
from wattfold.functions.numbers import or_zero, safe_divide
from wattfold.operators.totals import group_totals, with_group_totals
from wattfold.operators.usage import monthly_usage
from wattfold.plans.settlement.run import Settlement
from wattfold.rules import DEFAULT_MONTH, DEFAULT_YEAR
from wattfold.sources.inputs import Inputs, Source, open_inputs
from wattfold.sources.schemas import ACCOUNT_DAY, ACCOUNT_MONTH
from wattfold.sources.workspace import materialize

# Alternative measures of a month's daily rate, used as features alongside the mean rate.
OTHER_RATES = ("reported_rate", "typical_rate", "recent_rate")
RIDGE = 0.01
# Residuals above this fraction of an account's rate are penalized linearly instead of quadratically.
HUBER_DELTA = 0.1
IRLS_ITERATIONS = 4


def usage_estimate_model(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Forecast each active account's ``predicted_kwh`` for a month, training only on earlier data.

    ``actual_kwh`` and ``baseline_kwh`` (the initial bill's estimate) are included for comparison.
    Accounts with no history fall back to the mean rate of their service class, then of the portfolio.
    """
    inputs = open_inputs(spark, source)
    settlement = Settlement.of_month(spark, inputs, year=year, month=month)
    history = materialize(_monthly_rates(inputs, before=settlement.months[0]))
    coefficients = _fit(history)

    latest = history.groupBy("account_id").agg(
        F.max(F.struct("bill_month", "rate", *OTHER_RATES)).alias("past")
    )
    accounts = materialize(settlement.active.join(latest, "account_id", "left"))
    has_history = F.col("past").isNotNull().cast("int")
    with_class_totals = with_group_totals(
        accounts, ["service_class"], class_sum="past.rate", class_count=has_history
    )
    portfolio_rate = accounts.agg(F.avg("past.rate")).scalar()
    rate = or_zero(
        F.coalesce("past.rate", safe_divide("class_sum", "class_count"), portfolio_rate)
    )

    features = _build_features(F.last_day("bill_month"))
    multiplier = features["in_service"] + sum(
        coef * features[name] for name, coef in coefficients.items()
    )
    predicted = F.greatest(rate * F.col("days_in_month") * multiplier, F.lit(0.0))
    actual = monthly_usage(settlement.inputs.meter_readings, inputs.accounts)
    return (
        with_class_totals.select("account_id", predicted.alias("predicted_kwh"))
        .join(
            actual.select("account_id", F.col("usage_kwh").alias("actual_kwh")),
            "account_id",
            "left",
        )
        .join(
            settlement.estimates.select(
                "account_id", F.col("usage_kwh").alias("baseline_kwh")
            ),
            "account_id",
            "left",
        )
        .select("account_id", "actual_kwh", "baseline_kwh", "predicted_kwh")
    )


def _count_days(start: Column | str, end: Column | str) -> Column:
    return F.greatest(F.datediff(end, start) + 1, F.lit(0))


def _monthly_rates(inputs: Inputs, before: date) -> DataFrame:
    """Compute several daily usage rates per account and month, using data earlier than ``before``."""
    readings = inputs.meter_readings.where(
        (F.col("reading_date") < before) & F.col("usage_kwh").isNotNull()
    )
    day = F.col("reading_date")
    kwh = F.col("kwh")
    last_week_start = F.date_sub(F.last_day("reading_date"), 6)
    monthly_stats = materialize(
        group_totals(readings, ACCOUNT_DAY, kwh="usage_kwh")
        .join(inputs.accounts, "account_id")
        .groupBy(
            month_of(day).alias("bill_month"),
            "account_id",
            "go_live_date",
            "cancel_date",
        )
        .agg(
            F.sum(kwh).alias("kwh"),
            or_zero(F.sum(F.when(day >= F.col("go_live_date"), kwh))).alias(
                "billed_kwh"
            ),
            (F.median(kwh) * F.count("*")).alias("typical_kwh"),
            or_zero(F.sum(F.when(day >= last_week_start, kwh))).alias("recent_kwh"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    # Safe to broadcast: one row per month. The last reading date may fall before month end.
    horizons = F.broadcast(
        monthly_stats.groupBy("bill_month").agg(F.max("last_day").alias("horizon"))
    )
    start = F.least("first_day", F.greatest("go_live_date", "bill_month"))
    end = F.greatest("last_day", F.least("cancel_date", "horizon"))
    recent_start = F.greatest(start, F.date_sub(F.last_day("bill_month"), 6))
    reported = inputs.comparison_values.where(
        (F.col("bill_month") < before) & (F.col("original_usage_kwh") > 0)
    )
    reported_rate = F.col("original_usage_kwh") / days_in_month("bill_month")
    return (
        monthly_stats.join(horizons, "bill_month")
        .where(kwh > 0)
        .join(reported, ACCOUNT_MONTH, "full")
        .select(
            *ACCOUNT_MONTH,
            "go_live_date",
            "cancel_date",
            "horizon",
            "billed_kwh",
            F.coalesce(safe_divide(kwh, _count_days(start, end)), reported_rate).alias(
                "rate"
            ),
            reported_rate.alias("reported_rate"),
            safe_divide("typical_kwh", _count_days(start, end)).alias("typical_rate"),
            safe_divide("recent_kwh", _count_days(recent_start, end)).alias(
                "recent_rate"
            ),
        )
    )


def _build_features(horizon: Column) -> dict[str, Column]:
    """Build features known before the month starts, as multiples of usage at the past rate through ``horizon``."""
    first_day = F.greatest("go_live_date", "bill_month")
    period_days = _count_days("bill_month", horizon)
    in_service = _count_days(first_day, F.least("cancel_date", horizon)) / period_days
    deviations = {
        name: or_zero(safe_divide(f"past.{name}", "past.rate") - 1) * in_service
        for name in OTHER_RATES
    }
    return {
        "in_service": in_service,
        "after_service": _count_days(first_day, horizon) / period_days - in_service,
        **deviations,
    }


def _fit(history: DataFrame) -> dict[str, float]:
    """Fit feature coefficients to the persistence forecast's error. Return an empty dict if labels do not vary."""
    lagged = history.select(
        F.add_months("bill_month", 1).alias("bill_month"),
        "account_id",
        F.struct("*").alias("past"),
    )
    features = _build_features(F.col("horizon"))
    days = _count_days("bill_month", "horizon")
    persistence_error = (
        F.col("billed_kwh") / days / F.col("past.rate") - features["in_service"]
    )
    # Normalize each example by its largest rate so that inconsistent rates do not create high-leverage points.
    scale = F.greatest(
        "past.rate", *(F.abs(f"past.{name}") for name in OTHER_RATES)
    ) / F.col("past.rate")
    training_data = materialize(
        history.where(F.col("billed_kwh").isNotNull())
        .join(lagged, ACCOUNT_MONTH)
        .select(
            array_to_vector(
                F.array(*(feature / scale for feature in features.values()))
            ).alias("features"),
            (persistence_error / scale).alias("label"),
            # The square root gives large accounts more weight without letting them dominate the fit.
            F.sqrt(F.col("past.rate") * days).alias("size"),
        )
    )
    if not training_data.agg(F.stddev("label") > 1e-6).first()[0]:
        return {}
    regression = LinearRegression(
        weightCol="weight",
        fitIntercept=False,
        regParam=RIDGE,
        standardization=False,
        solver="normal",
    )
    # Approximate the Huber fit with iteratively reweighted least squares, starting from the persistence forecast.
    predictions = training_data.withColumn("prediction", F.lit(0.0))
    for _ in range(IRLS_ITERATIONS):
        scaled_residual = F.greatest(
            F.abs(F.col("label") - F.col("prediction")) / HUBER_DELTA, F.lit(1.0)
        )
        model = regression.fit(
            predictions.select(
                "features", "label", (F.col("size") / scaled_residual).alias("weight")
            )
        )
        predictions = model.transform(training_data)
    return dict(zip(features, map(float, model.coefficients)))
