"""Tests for queries with no SQL equivalent, using brute-force results or documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.comparing import assert_same_rows, to_pandas, run_sql
from tests.portfolios import MAY, make_account, make_reading
from wattfold import Inputs
from wattfold.definitions import load_definition
from wattfold.plans.analytics.loads import approx_usage_quantiles
from wattfold.plans.analytics.portfolio import (
    approx_reporting_meters,
    load_research_sample,
)
from wattfold.plans.metering.balancing import balanced_daily_usage
from wattfold.plans.metering.lineage import account_lineage


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, folder):
    groups = run_sql(folder, load_definition("sorted_class_usage"))
    exact = {
        tuple(key): values for *key, values in map(dict.values, groups.to_pylist())
    }
    rows = approx_usage_quantiles(spark, folder).collect()
    assert {row[:3]: row.reading_count for row in rows} == {
        key: len(values) for key, values in exact.items()
    }
    for row in rows:
        values = exact[row[:3]]
        assert values[0] <= row.p50_kwh <= row.p90_kwh <= row.p99_kwh <= values[-1]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.002) * len(values) - 1
            )


def test_approx_meter_counts_are_within_five_percent(spark, folder):
    counts = run_sql(folder, load_definition("exact_reporting_meters"))
    exact = {
        tuple(key): (readings, meters)
        for *key, readings, meters in map(dict.values, counts.to_pylist())
    }
    rows = approx_reporting_meters(spark, folder).collect()
    assert len(rows) == len(exact)
    for row in rows:
        readings, meters = exact[row[:4]]
        assert (row.reading_count, row.meter_count) == (
            readings,
            approx(meters, rel=0.05, abs=2),
        )


def test_sample_selects_ten_percent_per_stratum_and_estimates_total(spark, folder):
    df = to_pandas(load_research_sample(spark, folder))
    usage = to_pandas(run_sql(folder, load_definition("billable_usage")))
    expected = usage[usage.bill_month == MAY].groupby("account_id").usage_kwh.sum()
    assert df.set_index("account_id").usage_kwh.to_dict() == approx(expected.to_dict())

    variance = 0
    for _, stratum in df.groupby(["utility_id", "service_class"], dropna=False):
        size = len(stratum)
        sample_size = -(-len(stratum) // 10)
        assert set(
            zip(stratum.stratum_accounts, stratum.sample_size, stratum.weight)
        ) == {(size, sample_size, size / sample_size)}
        assert stratum.selected.sum() == sample_size
        variance += (
            size
            * (size - sample_size)
            / sample_size
            * np.nan_to_num(stratum.usage_kwh.var())
        )
    estimate = (df.weight * df.usage_kwh)[df.selected].sum()
    assert abs(estimate - df.usage_kwh.sum()) <= 6 * variance**0.5


def test_sample_depends_on_seed_but_not_row_order(spark, awkward):
    def sample_account_ids(inputs, seed):
        return {
            row.account_id
            for row in load_research_sample(spark, inputs, seed=seed)
            .where("selected")
            .collect()
        }

    inputs = Inputs.from_folder(spark, awkward)
    shuffled = inputs.replace(
        **{
            name: inputs.table(name).repartition(7)
            for name in ("accounts", "meter_readings")
        }
    )
    assert (
        sample_account_ids(shuffled, 0)
        == sample_account_ids(inputs, 0)
        != sample_account_ids(inputs, 1)
    )


def test_balancing_matches_iterative_proportional_fitting(spark, folder):
    cells = to_pandas(run_sql(folder, load_definition("days_to_balance")))

    def sum_by(values, *keys):
        return values.groupby([cells[key] for key in ("bill_month", *keys)]).transform(
            "sum"
        )

    kwh = cells.metered_kwh
    zone_target = sum_by(
        cells.target.where(~cells.duplicated(["bill_month", "account_id"]), 0),
        "zone_id",
    )
    day_target = (
        sum_by(kwh, "zone_id", "reading_date") * zone_target / sum_by(kwh, "zone_id")
    )
    for _ in range(10):
        kwh = kwh * day_target / sum_by(kwh, "zone_id", "reading_date")
        kwh = kwh * cells.target / sum_by(kwh, "account_id")
    expected = pa.Table.from_pandas(
        cells.drop(columns="target").assign(balanced_kwh=kwh)
    )
    assert_same_rows(balanced_daily_usage(spark, folder), expected)


def test_lineage_does_not_link_through_unknown_accounts(spark, store):
    account_meters = [("a", 1), ("unknown", 1), ("unknown", 2), ("b", 2), ("c", 2)]
    tables = {
        "accounts": [
            make_account("a", go_live_date=None),
            make_account("b", go_live_date=MAY),
            make_account("c"),
        ],
        "meter_readings": [
            make_reading(account_id, MAY, 1, None, meter_id)
            for account_id, meter_id in account_meters
        ],
    }
    site = ("b", 2, date(2012, 1, 1))
    assert sorted(account_lineage(spark, store(tables)).collect()) == [
        ("a", "a", 1, None),
        ("b", *site),
        ("c", *site),
    ]
