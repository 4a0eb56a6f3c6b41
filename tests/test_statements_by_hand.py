"""Tests for statements and audits, using a month with round amounts that are easy to verify by hand.

                usage   initial bill   true-up (energy, residual, pools, capacity)   at utility rates
A and B, each   1 MWh   100            180 = 50 + 10 + 15 + 5 + 100                  116 = 60 + 6 + 50
C               2 MWh   180            170 = 100 - 10 + 30 + 10 + 40                 232 = 120 + 12 + 100
"""

from datetime import date

import pytest
from pytest import approx

from tests.editing import EditableTables
from tests.portfolios import LAST_MAY, MAY, make_account, make_reading, make_rows
from wattfold.catalog import QUERIES

USAGE = {"A": 1000, "B": 1000, "C": 2000}


class MonthScenario(EditableTables):
    def result(self, query_name, *columns):
        rows = (
            QUERIES[query_name](self.spark, self.folder())
            .select(*columns or "*")
            .collect()
        )
        return [
            approx(tuple(row))
            for row in sorted(rows, key=lambda row: list(map(str, row)))
        ]


@pytest.fixture
def month(spark, store):
    utility_zones = [(2, 1), (3, 2)]
    monthly_prices = [(MAY, 50), (LAST_MAY, 40)]
    tables = {
        "peaks": [
            (id_, MAY, date(2015, 4, 30), None, 17, kwh / 100, 1)
            for id_, kwh in USAGE.items()
        ],
        "comparison_values": [(id_, MAY, kwh, None) for id_, kwh in USAGE.items()],
        "account_factors": [],
        "utility_monthly_rates": [
            (u, MAY, 0.002, 0.001, 0.003, 5, None) for u in (1, 2, 3)
        ],
        "utility_hourly_rates": [
            (1, 1, 1, "SC1", MAY, 1, 40, 0.1, 0.002),
            (1, 1, 1, "SC1", MAY, 2, 40, None, None),
        ],
        "loss_factors": [
            (u, 1, day, kind, "SC1", 1.0, 0.0)
            for u in (2, 3)
            for day, _ in monthly_prices
            for kind in ("standard", "voltage")
        ],
        "day_ahead_prices": [(zone, MAY, 1, 60) for zone in (1, 2)],
        "subzone_prices": [
            (u, u, z, "NYISO", day, 1, price, 0.0)
            for u, z in utility_zones
            for day, price in monthly_prices
        ],
        "zones": [(1, "West"), (2, "East")],
        "market_bills": [
            ("I", MAY, "energy", 1, 80),
            ("I", MAY, "energy", 2, 100),
            ("I", MAY, "pool", None, None, 40, 0, 100, 60),
            ("4Month", MAY, "energy", 1, 120),
            ("4Month", MAY, "energy", 2, 90),
            ("4Month", MAY, "pool", None, None, 60, 20, 200, 40),
        ],
    }
    tables = {name: make_rows(name, *rows) for name, rows in tables.items()}
    tables["accounts"] = [
        *(make_account(id_, agency_code="X") for id_ in "AB"),
        make_account("C", utility_id=3, zone_id=2),
    ]
    tables["meter_readings"] = [
        make_reading(id_, day, 1, kwh)
        for id_, kwh in USAGE.items()
        for day, _ in monthly_prices
    ]
    return MonthScenario(spark, store, tables)


def test_usage_summary_rounds_half_kwh_up(month):
    month.update("meter_readings", {"usage_kwh": 500.5}, account_id="A")
    assert month.result("account_usage_summary", "account_id", "usage_mwh")[0] == (
        "A",
        0.501,
    )


def test_utility_cost_breakdown_skips_missing_components(month):
    month.update("accounts", {"utility_id": 1}, account_id="A")
    month.update("meter_readings", {"usage_kwh": None}, account_id="C")
    month.remove("meter_readings", reading_date=LAST_MAY)
    month.remove("peaks", account_id="C")
    month.tables["account_factors"] += make_rows(
        "account_factors", ("B", MAY, None, 0.25)
    )
    assert month.result("utility_cost_breakdown") == [
        (MAY, "A", 40 + 4 + 2, None, 50, 0, 96, 1),
        (MAY, "B", 60, 6, 50, 29, 145, None),
        (MAY, "C", *[None] * 6),
    ]


def test_true_up_balance_treats_missing_bill_as_zero(month):
    month.remove("meter_readings", account_id="A", reading_date=LAST_MAY)
    month.remove("comparison_values", account_id="C")
    month.update(
        "market_bills", {"ancillary_pool": 0.375}, bill_type="I", line_type="pool"
    )
    # On the initial bill, B is allocated all costs of its zone and capacity group, plus a third of the ancillary pool.
    assert month.result("true_up_balance") == [
        ("A", "true_up_only", 0, 180, 180),
        ("B", "both", 180.125, 180, -0.13),
        ("C", "initial_only", 160.25, 0, -160.25),
    ]


def test_tied_savings_share_rank_and_zero_utility_cost_yields_null_rate(month):
    zero_rates = dict.fromkeys(
        [
            "merchant_per_kwh",
            "supply_adjustment_per_kwh",
            "ancillary_per_kwh",
            "capacity_per_kw",
        ],
        0,
    )
    month.update("utility_monthly_rates", zero_rates, utility_id=3)
    month.update("day_ahead_prices", {"price_per_mwh": 0}, zone_id=2)
    assert month.result("savings_against_utility") == [
        ("A", 2, 116, 180, -64, -64 / 116, 1),
        ("B", 2, 116, 180, -64, -64 / 116, 1),
        ("C", 3, 0, 170, -170, None, 1),
    ]


def test_agency_statement_handles_null_agency_and_null_pool(month):
    month.update(
        "market_bills", {"adjustment_pool": None}, bill_type="4Month", line_type="pool"
    )
    assert month.result("agency_statement") == [
        ("agency", None, None, 1, 100, -10, 30, 0, 40, 160),
        ("agency", "X", None, 2, 100, 20, 30, 0, 200, 350),
        ("all", None, None, 3, 200, 10, 60, 0, 240, 510),
        ("zone", None, 2, 1, 100, -10, 30, 0, 40, 160),
        ("zone", "X", 1, 2, 100, 20, 30, 0, 200, 350),
    ]


def test_bill_reconciliation_reports_dropped_account_as_unallocated_and_rounds_half_away_from_zero(
    month,
):
    month.remove("comparison_values", account_id="C")
    month.remove("market_bills", bill_type="I")
    unmatched_bills = [
        ("i", MAY, "energy", zone, amount)
        for zone, amount in ((7, 1.005), (8, -1.005), (9, None))
    ]
    month.tables["market_bills"] += make_rows("market_bills", *unmatched_bills)
    assert month.result(
        "bill_reconciliation",
        "bill_type",
        "charge",
        "zone_id",
        "allocated",
        "unallocated",
    ) == [
        ("4Month", "adjustment", None, 10, 10),
        ("4Month", "ancillary", None, 30, 30),
        ("4Month", "capacity_1", None, 200, 0),
        ("4Month", "capacity_2", None, 0, 40),
        ("4Month", "energy", 1, 120, 0),
        ("4Month", "energy", 2, 0, 90),
        ("I", "energy", 7, 0, 1.01),
        ("I", "energy", 8, 0, -1.01),
        ("I", "energy", 9, 0, 0),
    ]


def test_unpriced_usage_audit_reports_first_step_that_drops_each_reading(month):
    month.tables["accounts"] += [
        make_account("D", utility_id=None),
        make_account("E", voltage_level=None),
    ]
    month.tables["subzone_prices"] += make_rows(
        "subzone_prices", (9, 2, 1, " NYISO", MAY, 3, 50, 0.0)
    )
    cases = [
        ("a", 1, None),
        ("D", 1, None),
        ("E", 2, 5),
        ("A", 2, None),
        ("A", 2, 6),
        ("A", 3, 7),
        *[("A", 1, 8)] * 2,
    ]
    month.tables["meter_readings"] = [
        make_reading(id_, MAY, *rest) for id_, *rest in cases
    ]
    month.tables["meter_readings"].append(make_reading("A", date(2011, 12, 31), 1, 9))
    assert month.result(
        "unpriced_usage_audit", "account_id", "outcome", "reading_count", "usage_kwh"
    ) == [
        ("A", "no_price", 1, 7),
        ("A", "no_ufe", 1, 6),
        ("A", "not_billable", 1, 9),
        ("A", "null_usage", 1, None),
        ("A", "priced", 2, 16),
        ("D", "unknown_utility", 1, None),
        ("E", "no_loss_factor", 1, 5),
        ("a", "unknown_account", 1, None),
    ]


def test_uncosted_usage_audit_reports_first_step_that_drops_each_reading(month):
    month.update("accounts", {"utility_id": 1}, account_id="A")
    month.tables["accounts"] += [
        make_account("D", utility_id=5),
        make_account("E", voltage_level=None),
    ]
    month.remove("loss_factors", utility_id=3, factor_kind="voltage")
    account_hours = [
        ("A", 1),
        ("A", 2),
        ("A", 3),
        ("B", 1),
        ("B", 2),
        ("C", 2),
        ("D", 1),
        ("E", 2),
    ]
    month.tables["meter_readings"] = [
        make_reading(id_, MAY, hour, hour) for id_, hour in account_hours
    ]
    month.tables["meter_readings"].append(make_reading("B", MAY, 3, None))
    assert month.result(
        "uncosted_usage_audit", "account_id", "outcome", "usage_kwh"
    ) == [
        ("A", "costed", 1),
        ("A", "no_merchant_terms", 2),
        ("A", "no_tariff", 3),
        ("B", "costed", 1),
        ("B", "no_price", 2),
        ("B", "null_usage", None),
        ("C", "no_voltage_loss", 2),
        ("D", "unknown_utility", 1),
        ("E", "no_loss_factor", 2),
    ]


def test_usage_reconciliation_tolerance_is_inclusive(month):
    month.tables["accounts"] += [make_account("D"), make_account("E")]
    metered_kwh = {"A": 1020, "B": 1020.5, "C": 1900, "D": 7, "E": None}
    month.tables["meter_readings"] = [
        make_reading(id_, MAY, 1, kwh) for id_, kwh in metered_kwh.items()
    ]
    assert month.result(
        "usage_reconciliation", "account_id", "difference_kwh", "finding"
    ) == [
        ("A", 20, "agrees"),
        ("B", 20.5, "metered_more"),
        ("C", -100, "metered_less"),
        ("D", None, "not_reported"),
        ("E", None, "not_metered"),
    ]


def test_double_count_audit_reports_each_cause_and_ignores_second_meter(month):
    month.tables["meter_readings"] += [
        make_reading("A", MAY, 1, None),
        make_reading("B", MAY, 1, 1000, meter=2),
    ]
    month.repeat("peaks", account_id="C")
    month.repeat("loss_factors", utility_id=3, bill_month=MAY)
    month.tables["loss_factors"] += make_rows(
        "loss_factors", *((3, 1, MAY, "standard", "SC2", f) for f in (1.1, None))
    )
    month.tables["subzone_prices"] += make_rows(
        "subzone_prices", (9, 3, 2, "nyiso too", date(2014, 5, 31), 5)
    )
    assert month.result("double_count_audit") == [
        (MAY, "A", 1, 1, 1, 1, 1),
        (MAY, "C", 0, 2, 2, 2, 2),
    ]


def test_usage_waterfall_applies_each_step_and_is_zero_after_missing_step(month):
    month.remove("meter_readings", reading_date=LAST_MAY)
    month.update("accounts", {"zone_id": None}, account_id="C")
    month.tables["account_factors"] += make_rows("account_factors", ("A", MAY, 1.5))
    month.update("loss_factors", {"adjustment_factor": 1.2}, utility_id=2)
    month.tables["subzone_prices"] += make_rows(
        "subzone_prices", (9, 2, 1, "NYISO too", MAY, 1, None, 0.1)
    )
    month.repeat("meter_readings", account_id="B")
    assert month.result("usage_waterfall") == [
        (MAY, 2, 1, 3000, 2000, 2500, 3000, 3100, 6200),
        (MAY, 3, None, 2000, 2000, 2000, 2000, 0, 0),
    ]


def test_price_volume_bridge_requires_usage_and_cost_in_both_years(month):
    month.update(
        "meter_readings", {"usage_kwh": 500}, account_id="A", reading_date=LAST_MAY
    )
    month.update(
        "meter_readings", {"usage_kwh": 0}, account_id="B", reading_date=LAST_MAY
    )
    month.update("subzone_prices", {"price_per_mwh": None}, zone_id=2, reading_date=MAY)
    assert month.result("price_volume_bridge") == [(MAY, "A", 1, 50, 0.5, 20, 20, 10)]


def test_capacity_regroup_impact_handles_half_cents_and_null_peak(month):
    month.update("peaks", {"peak_kw": None}, account_id="B")
    month.update("peaks", {"peak_kw": 30}, account_id="C")
    month.update(
        "market_bills",
        {"capacity_pool_1": 1.5, "capacity_pool_2": None},
        line_type="pool",
    )
    assert month.result("capacity_regroup_impact") == [
        ("A", 2, 10, 1.5, 0.375, 1.13),
        ("B", 2, None, None, None, None),
        ("C", 3, 30, 0, 1.125, -1.13),
    ]


def test_estimate_accuracy_interpolates_median_error_and_requires_positive_actual(
    month,
):
    month.update("meter_readings", {"usage_kwh": 500}, account_id="A", reading_date=MAY)
    month.update(
        "meter_readings", {"usage_kwh": 2000}, account_id="B", reading_date=MAY
    )
    month.update("meter_readings", {"usage_kwh": 0}, account_id="C", reading_date=MAY)
    assert month.result("estimate_accuracy") == [
        (MAY, 2, "Prior", 2, 2000, 2500, 0.6, 0.75)
    ]
