"""Tests that cost and energy totals reconcile wherever the settlement rules require it."""

import pytest
from pytest import approx

from tests.comparing import to_pandas, run_sql
from tests.portfolios import MAY
from wattfold.catalog import QUERIES
from wattfold.definitions import load_definition
from wattfold.sources.schemas import UTILITY_ZONE_HOUR, ZONE_MONTH


@pytest.fixture
def result(spark, awkward):
    return lambda query_name: to_pandas(QUERIES[query_name](spark, awkward))


@pytest.fixture
def zone_bills(awkward):
    energy_lines = to_pandas(run_sql(awkward, load_definition("energy_lines")))
    return (
        energy_lines.set_index(["bill_type", *ZONE_MONTH])
        .zone_energy_bill.dropna()
        .astype(float)
    )


def totals(df, keys, column):
    sums = df.groupby(keys)[column].sum(min_count=1).dropna()
    assert len(sums) > 1
    return sums


def test_initial_energy_costs_sum_to_zone_bill(result, zone_bills):
    costs = totals(result("zone_energy_allocation"), ZONE_MONTH, "energy_cost")
    assert list(costs) == approx(list(zone_bills["I"][costs.index]))


def test_energy_costs_and_residuals_sum_to_true_up_bill(result, zone_bills):
    df = result("zone_residual_distribution")
    costs = (
        totals(df, ZONE_MONTH, "residual_cost") + totals(df, ZONE_MONTH, "energy_cost")
    ).dropna()
    assert list(costs) == approx(list(zone_bills["4Month"][costs.index]))


def test_allocated_cents_sum_to_rounded_bill(result, zone_bills):
    cents = totals(result("cent_exact_allocation"), ZONE_MONTH, "amount_cents")
    assert list(cents) == approx(list(zone_bills["4Month"][cents.index] * 100), abs=0.5)


def test_capacity_shares_sum_to_one_per_group(result):
    shares = totals(
        result("capacity_pool_allocation"),
        ["bill_month", "bill_type", "capacity_group"],
        "capacity_share",
    )
    assert list(shares) == approx([1] * len(shares))


def test_settled_usage_sums_to_zone_hourly_usage_plus_ufe(result):
    zone_hours = (
        result("zone_hourly_usage")
        .query("abs(zone_total_kwh) > 0")
        .set_index(UTILITY_ZONE_HOUR)
    )
    settled_kwh = totals(result("settled_usage"), UTILITY_ZONE_HOUR, "settled_kwh")[
        zone_hours.index
    ]
    assert list(settled_kwh) == approx(
        list(zone_hours.zone_total_kwh + 1000 * zone_hours.ufe_mwh)
    )


def test_every_active_account_is_reported_or_audited_as_dropped(result):
    active = result("active_accounts")
    dropped = result("dropped_account_audit")
    for report, audit_rows in dropped.groupby("report"):
        account_ids = [*audit_rows.account_id, *result(report).account_id.unique()]
        assert sorted(account_ids) == sorted(
            active[active.bill_month == MAY].account_id
        )
    assert dropped.report.nunique() == 3
