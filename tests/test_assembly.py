"""Tests that splitting and reassembling input tables preserves the settlement inputs."""

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.portfolios import make_worked_example
from wattfold import Inputs
from wattfold.sources import assembly


def test_hourly_rates_left_join_tariffs_to_daily_merchant_terms(spark, store):
    rates = Inputs.from_folder(spark, store(make_worked_example())).utility_hourly_rates
    tariffs = rates.drop("cost_factor", "fee_per_kwh")
    terms = rates.select(
        "reading_date", "service_class", "cost_factor", "fee_per_kwh"
    ).distinct()
    assert_same_rows(assembly.utility_hourly_rates(tariffs, terms), rates)
    unmatched_rates = assembly.utility_hourly_rates(
        tariffs, terms.withColumn("service_class", F.lit("SC2"))
    )
    assert [
        (row.cost_factor, row.fee_per_kwh) for row in unmatched_rates.collect()
    ] == [(None, None)] * 2
