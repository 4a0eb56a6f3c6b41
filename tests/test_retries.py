"""Tests that jobs neither lose nor double-count rows when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext

from tests.comparing import assert_same_rows, run_sql
from wattfold import Inputs
from wattfold.catalog import QUERIES
from wattfold.definitions import load_definition


@pytest.mark.parametrize("name", ["meter_reading_upsert", "cent_exact_allocation"])
def test_results_are_correct_when_every_meter_reading_task_is_retried(
    spark, awkward, as_on_a_cluster, name
):
    retries = spark.sparkContext.accumulator(0)

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("died on purpose")
        retries.add(1)

    inputs = Inputs.from_folder(spark, awkward)
    readings = inputs.meter_readings.mapInArrow(
        fail_on_first_attempt, inputs.meter_readings.schema
    )
    assert_same_rows(
        QUERIES[name](spark, inputs.replace(meter_readings=readings)),
        run_sql(awkward, load_definition(name)),
    )
    assert retries.value > 0
