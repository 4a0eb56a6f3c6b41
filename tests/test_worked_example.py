"""Test the three reports against hand-calculated amounts and individual input changes."""

from datetime import date

import pytest
from pytest import approx

from tests.editing import EditableTables
from tests.portfolios import MAY, make_worked_example
from wattfold import Inputs, Settlement
from wattfold.plans.settlement.peaks import peak_capacity, register_peak_capacity


class WorkedExample(EditableTables):
    """The worked example dataset, with helpers to modify its inputs and read report columns."""

    def __init__(self, spark, store):
        super().__init__(spark, store, make_worked_example())
        self.zone_totals = {
            (u, z, MAY, hour): 10_000.0 for u, z in ((2, 1), (3, 2)) for hour in (1, 2)
        }

    def report(self, name, **settlement_kwargs):
        totals_df = self.spark.createDataFrame(
            [(*key, total, 0.2) for key, total in self.zone_totals.items()],
            "utility_id int, zone_id long, reading_date date, reading_hour int, zone_total_kwh double, ufe_mwh double",
        )
        fractions_df = self.spark.createDataFrame(
            [("A3", MAY, 0.5)], ["account_id", "bill_month", "capacity_fraction"]
        )
        inputs = Inputs.from_folder(self.spark, self.folder())
        settlement = Settlement(
            inputs,
            [MAY],
            zone_totals=totals_df,
            capacity_fractions=fractions_df,
            **settlement_kwargs,
        )
        return getattr(settlement, name).toArrow().sort_by("account_id").to_pydict()


@pytest.fixture
def example(spark, store):
    return WorkedExample(spark, store)


def test_peak_capacity_uses_bill_month_group_regardless_of_bounds(spark, example):
    example.update("accounts", {"go_live_date": date(2012, 1, 1)})
    folder = example.folder()
    bounds = (MAY, date(2015, 4, 30))
    assert peak_capacity(spark, folder, year=2014, month=4).isEmpty()
    register_peak_capacity(spark, folder)
    for month, expected_group in ((4, 1), (5, 2)):
        (row,) = peak_capacity(
            spark, folder, year=2014, month=month, utility=3, bounds=bounds, rate=2
        ).collect()
        assert (row.account_id, row.capacity_group, row.cost) == (
            "A3",
            expected_group,
            40,
        )
        query = f"SELECT * FROM peak_capacity(2014, {month}, 3, DATE '2014-05-01', DATE '2015-04-30', 2)"
        assert spark.sql(query).collect() == [row]
