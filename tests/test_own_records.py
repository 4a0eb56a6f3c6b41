"""Tests for reports where an organisation's own records override the defaults."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx
from tests.portfolios import MAY, make_worked_example
from wattfold.catalog import QUERIES
from wattfold.sources.inputs import InputError, open_inputs, read_own_records

APRIL = date(2014, 4, 1)


@pytest.fixture
def records(tmp_path_factory):
    """Write the given columns as a Parquet table in the test's records directory and return the directory."""
    records_dir = tmp_path_factory.mktemp("records")

    def write_table(name, **columns):
        pq.write_table(pa.table(columns), records_dir / f"{name}.parquet")
        return str(records_dir)

    return write_table


@pytest.mark.parametrize(
    "name",
    [
        "peak_capacity",
        "peak_capacity_sql_function",
        "true_up_balance",
        "cent_exact_allocation",
        "coincident_peak",
    ],
)
def test_excludes_accounts_missing_from_custom_active_list(spark, store, records, name):
    records_dir = records("active", account_id=["A1", "A3"], bill_month=[MAY, MAY])
    rows = QUERIES[name](
        spark, open_inputs(spark, store(make_worked_example()), records_dir)
    ).collect()
    assert {row.account_id for row in rows} == {"A1", "A3"}


def test_dated_losses_override_monthly_factors_and_preserve_surcharges(
    spark, store, records
):
    records_dir = records(
        "special_losses",
        account_id=["A2", "A3", "A1"],
        valid_from=[date(2001, 1, 1), date(2014, 5, 22), None],
        valid_to=[None, date(2014, 8, 1), None],
        loss_factor=[1.04, 1.31, 9.0],
    )
    factors = (
        open_inputs(spark, store(make_worked_example()), records_dir)
        .for_months([MAY])
        .account_factors
    )
    assert sorted(map(tuple, factors.collect())) == [
        ("A1", MAY, None, 0.02),
        ("A2", MAY, approx(1.04), None),
        ("A3", MAY, approx(1.1), None),
    ]


def test_rejects_misspelt_file_or_missing_directory(spark, records, tmp_path):
    for records_dir in (
        records("activ", account_id=["A1"], bill_month=[MAY]),
        f"{tmp_path}/absent",
    ):
        with pytest.raises(InputError, match="should hold"):
            read_own_records(spark, records_dir)
