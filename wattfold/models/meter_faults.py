"""Rank meters by monthly fault score to prioritize inspections before the true-up."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.dates import month_of
from wattfold.operators.joins import join_accounts
from wattfold.operators.ordering import with_row_number
from wattfold.operators.readings import (
    METER_ORDER,
    current_readings_by_meter,
    meter_window,
)
from wattfold.operators.totals import group_totals, with_group_totals
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.schemas import METER
from wattfold.sources.workspace import materialize_as_table

METER_MONTH = ["bill_month", *METER]

# A daily peak is a spike if it exceeds this multiple of the meter's baseline (its median positive daily peak).
SPIKE_FACTOR = 4
# A level drop is DROP_DAYS consecutive reporting days with peaks below DROP_FACTOR times the baseline.
DROP_DAYS, DROP_FACTOR = 7, 0.5


def meter_fault_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the meters of known accounts within each month by how anomalous their readings are.

    Six symptoms are counted in hours: ``no_value``, ``negative``, ``zero`` all day, ``stuck`` on one
    value all day, a ``spike``, and a sustained ``level_drop``, which is typical of a bypassed meter.

    Baselines are derived from the readings alone, separately for each meter. Zero readings count as an
    outage rather than a fault on days when most meters in the zone report them. Each symptom is weighted
    by its log inverse frequency among the service class's meter-months, so the weight is near zero if all show it.
    ``fault_score`` is the sum of weight * log2(1 + hours), and ``main_symptom`` is the largest contributor.
    ``fault_rank`` starts at 1 in each month, with ties broken by account and meter.
    """
    inputs = open_inputs(spark, source)
    accounts = inputs.accounts.select(
        "account_id", "zone_id", F.upper("service_class").alias("service_class")
    )
    daily_df = join_accounts(
        materialize_as_table(
            _meter_days(current_readings_by_meter(inputs.meter_readings))
        ),
        accounts,
    )
    daily_df = with_group_totals(
        daily_df,
        ["zone_id", "reading_date"],
        reporting=F.lit(1),
        dark=F.col("has_zero").cast("int"),
    )
    symptoms = _symptom_hours()
    monthly_df = materialize_as_table(
        group_totals(
            daily_df, [*METER_MONTH, "service_class"], days=F.lit(1), **symptoms
        )
    )
    symptom_flags = {f"with_{name}": F.sign(name) for name in symptoms}
    peer_stats_df = with_group_totals(
        monthly_df, ["service_class"], peers=F.lit(1), **symptom_flags
    )

    symptom_scores = {}
    for name in symptoms:
        inverse_frequency = (F.col("peers") + 1) / F.greatest(f"with_{name}", F.lit(1))
        symptom_scores[name] = F.log(inverse_frequency) * F.log2(1 + F.col(name))
    top_symptom = F.greatest(
        *(
            F.struct(score.alias("part"), F.lit(name).alias("name"))
            for name, score in symptom_scores.items()
        )
    )
    scored_df = peer_stats_df.select(
        *monthly_df.columns,
        F.when(top_symptom["part"] > 0, top_symptom["name"]).alias("main_symptom"),
        F.round(sum(symptom_scores.values()), 6).alias("fault_score"),
    )
    return with_row_number(
        scored_df, ["bill_month"], [F.desc("fault_score"), *METER], "fault_rank"
    )


def _meter_days(readings: DataFrame) -> DataFrame:
    """Aggregate by meter and day, flagging spikes and level drops. Window size is bounded by the number of days."""
    usage, peak = F.col("usage_kwh"), F.col("high")
    daily_df = readings.groupBy(*METER_ORDER, "reading_date").agg(
        F.count(usage).alias("values"),
        F.count_if(usage.isNull()).alias("no_value"),
        F.count_if(usage < 0).alias("negative"),
        F.bool_or(usage == 0).alias("has_zero"),
        (F.min(usage) == F.max(usage)).alias("flat"),
        F.max(usage).alias("high"),
    )
    baseline = F.median(F.when(peak > 0, peak)).over(meter_window())
    trailing_window = (
        meter_window().orderBy("reading_date").rowsBetween(1 - DROP_DAYS, 0)
    )
    is_level_drop = (F.max(peak).over(trailing_window) < DROP_FACTOR * baseline) & (
        F.count_if(peak > 0).over(trailing_window) == DROP_DAYS
    )
    return daily_df.withColumns(
        {
            "bill_month": month_of("reading_date"),
            "spiked": peak > SPIKE_FACTOR * baseline,
            "stays_low": is_level_drop,
        }
    ).drop("high")


def _symptom_hours() -> dict[str, Column]:
    """Return an expression for each symptom that counts the affected hours in a day."""
    value_count = F.col("values")
    is_constant = F.col("flat")
    has_zero = F.col("has_zero")
    # A zone with only one reporting meter never counts as having an outage.
    is_outage = 2 * F.col("dark") > F.col("reporting") + 1
    return {
        "no_value": F.col("no_value"),
        "negative": F.col("negative"),
        "zero": F.when(is_constant & has_zero & ~is_outage, value_count).otherwise(0),
        "stuck": F.when(is_constant & ~has_zero, value_count - 1).otherwise(0),
        "spike": F.when(F.col("spiked"), 1).otherwise(0),
        "level_drop": F.when(F.col("stays_low"), value_count).otherwise(0),
    }
