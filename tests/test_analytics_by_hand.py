"""Load and price analytics tests with hand-calculated expected values. 1 May 2014 is a Thursday."""

from datetime import date, timedelta

import pytest
from pytest import approx

from tests.portfolios import MAY, make_account, make_reading, make_rows
from wattfold.catalog import QUERIES


def may_date(day):
    return MAY + timedelta(day - 1)


@pytest.fixture
def result(spark, store):
    """Run a query on readings (account, day of May, hour, kWh) and zone 1 prices (day, hour, price)."""

    def run_query(query_name, readings, prices=()):
        tables = {
            "accounts": [
                make_account("A", agency_code="X"),
                make_account("B"),
                make_account("C", service_class=None),
            ],
            "meter_readings": [
                make_reading(account_id, may_date(day), hour, kwh)
                for account_id, day, hour, kwh in readings
            ],
            "day_ahead_prices": make_rows(
                "day_ahead_prices",
                *((1, may_date(day), *rest) for day, *rest in prices)
            ),
        }
        rows = QUERIES[query_name](spark, store(tables)).collect()
        return [
            approx(tuple(row))
            for row in sorted(rows, key=lambda row: list(map(str, row)))
        ]

    return run_query


def test_coincident_peak_breaks_ties_by_earliest_hour(result):
    readings = [
        ("A", 1, 9, 3),
        ("B", 1, 9, 1),
        ("C", 2, 1, 4),
        ("C", 1, 25, 99),
        ("A", 32, 1, 0),
        ("B", 32, 1, None),
    ]
    assert result("coincident_peak", readings) == [
        (MAY, "A", MAY, 9, 4, 3, 0.75),
        (MAY, "B", MAY, 9, 4, 1, 0.25),
        (MAY, "C", MAY, 9, 4, 0, 0),
        (may_date(32), "A", may_date(32), 1, 0, 0, None),
    ]


def test_load_factor_sums_duplicates_and_requires_positive_peak(result):
    readings = [
        ("A", 2, 1, 10),
        ("A", 1, 24, 5),
        ("A", 1, 24, 5),
        ("A", 3, 1, 4),
        ("A", 3, 0, 99),
        ("B", 1, 1, -1),
    ]
    assert result("account_load_factor", [*readings, ("C", 1, 1, None)]) == [
        (MAY, "A", 3, 24, 10, MAY, 24, 1 / 310),
        (MAY, "B", 1, -1, -1, MAY, 1, None),
    ]


def test_class_load_shapes_group_weekends_and_null_classes_separately(result):
    readings = [
        ("A", 1, 1, 1),
        ("A", 1, 1, 1),
        ("B", 2, 1, 4),
        ("A", 1, 2, 2),
        ("A", 3, 1, 7),
        ("C", 4, 1, 0),
    ]
    assert result("class_load_shapes", [*readings, ("B", 1, 2, None)]) == [
        (MAY, 2, None, "weekend", 1, 1, 0, None),
        (MAY, 2, "SC1", "weekday", 1, 2, 3, 0.75),
        (MAY, 2, "SC1", "weekday", 2, 1, 2, 0.25),
        (MAY, 2, "SC1", "weekend", 1, 1, 7, 1),
    ]


def test_daily_trend_uses_7_day_window_and_52_week_lag(result):
    readings = [
        ("A", 1 - 364, 1, 5),
        ("A", 1, 1, 2),
        ("A", 4, 1, None),
        ("A", 7, 25, 4),
        *[("A", 8, 1, 3)] * 2,
    ]
    assert result("daily_usage_trend", readings) == [
        ("A", date(2013, 5, 2), 5, 1, 5, None),
        ("A", may_date(1), 2, 1, 2, 5),
        ("A", may_date(7), 4, 2, 3, None),
        ("A", may_date(8), 6, 2, 5, None),
    ]


def test_weighted_price_includes_negative_prices_but_only_positive_usage(result):
    prices = [
        (1, 1, 40),
        (1, 2, -20),
        (1, 3, None),
        (2, 1, 10),
        (32, 1, 5),
        (32, 2, -5),
    ]
    readings = [
        ("A", 1, 1, 3),
        ("A", 1, 2, 1),
        ("A", 1, 3, 9),
        ("A", 2, 1, -9),
        ("A", 32, 1, 2),
        ("B", 1, 1, 0),
    ]
    assert result("load_weighted_price", readings, prices) == [
        (MAY, "A", 4, 25, 10, 2.5),
        (may_date(32), "A", 2, 5, 0, None),
    ]


def test_price_is_forward_filled_only_within_month(result):
    prices = [(0, 24, 99), (1, 2, 30), (1, 3, None), (1, 25, 50), (9, 1, 70)]
    readings = [("A", 1, 1, 100), ("A", 1, 2, 999), ("A", 1, 3, 200), ("A", 9, 0, 400)]
    readings += [("B", 32, 1, 7), ("C", 2, 1, None)]
    assert result("carried_price_cost", readings, prices) == [
        (MAY, "A", 3, 700, 2, 26),
        (may_date(32), "B", 1, 7, 0, None),
    ]


def test_price_exposure_fit_requires_two_distinct_prices_and_loads(result):
    prices = [(1, 1, -10), (1, 2, 0), (1, 3, 10), (1, 4, 10), (1, 5, None)]
    loads = {"A": {1: 1, 2: 3, 3: 2, 5: 99}, "B": {1: 4, 2: 4}, "C": {3: 1, 4: 2}}
    readings = [
        (account_id, 1, hour, kwh)
        for account_id, usage in loads.items()
        for hour, kwh in usage.items()
    ]
    assert result("price_exposure_fit", readings, prices) == [("A", 3, 0.05, 2, 0.25)]


def test_budget_risk_wraps_around_price_history_and_imputes_missing_price(result):
    prices = [(-9, 1, 10), (-5, 1, None), (0, 1, 50)]
    readings = [
        ("A", 1, 1, 1000),
        ("A", 1, 2, 999),
        ("B", 3, 1, 2000),
        ("C", 1, 1, None),
    ]
    # A pays 10, 30 and 50 in the three scenarios, while B pays 100, 20 and 60.
    assert result("agency_budget_risk", readings, prices) == [
        ("agency", None, 2000, 60, 100, 100),
        ("agency", "X", 1000, 30, 50, 50),
        ("all", None, 3000, 90, 110, 110),
    ]


def test_top_cost_hours_break_ties_by_time_and_include_credits(spark, store):
    usage = {
        (2, 1): 4,
        (1, 9): 4,
        (1, 3): 4,
        (1, 1): 0,
        (1, 2): -1,
        (1, 4): -2,
        (1, 5): None,
    }
    tables = {
        "accounts": [make_account("A")],
        "meter_readings": [
            make_reading("A", may_date(day), hour, kwh)
            for (day, hour), kwh in usage.items()
        ],
        "loss_factors": make_rows("loss_factors", (2, 1, MAY, "standard", "SC1", 1.0)),
        "subzone_prices": make_rows(
            "subzone_prices",
            *((1, 2, 1, "NYISO", may_date(d), h, 500, 0.0) for d, h in usage)
        ),
    }
    rows = (
        QUERIES["top_cost_hours"](spark, store(tables)).orderBy("cost_rank").collect()
    )
    # An hour whose zone total is zero has no defined cost, so it is not ranked.
    assert [tuple(row)[2:] for row in rows] == [
        (1, MAY, 3, 2),
        (2, MAY, 9, 2),
        (3, may_date(2), 1, 2),
        (4, MAY, 2, -0.5),
        (5, MAY, 4, -1),
    ]
