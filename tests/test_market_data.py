"""Market data audit tests that inject each type of finding into an otherwise clean dataset."""

from datetime import date

from pytest import approx

from tests.portfolios import MAY, make_account, make_rows, make_worked_example
from wattfold.plans.audits.market_data import (
    missing_rate_hours,
    peak_exceptions,
    ufe_exceptions,
)


def test_peak_exceptions_reports_each_finding_type(spark, store):
    end = date(2015, 4, 30)
    peaks_by_finding = {
        "no_peak": [(date(2013, 5, 1), date(2014, 4, 30), 5)],
        "wrong_bounds": [(date(2014, 5, 2), end, 7)],
        "conflicting_peaks": [(MAY, end, 5), (MAY, end, None)],
        "no_value": [(MAY, end, 0)],
        "repeated_peak": [(MAY, end, 5)] * 2,
    }
    tables = make_worked_example()
    for finding, peaks in peaks_by_finding.items():
        tables["accounts"].append(make_account(finding))
        tables["peaks"] += make_rows(
            "peaks", *((finding, *bounds, None, None, kw) for *bounds, kw in peaks)
        )
    rows = peak_exceptions(spark, store(tables)).collect()
    assert sorted((row.account_id, row.finding) for row in rows) == sorted(
        zip(peaks_by_finding, peaks_by_finding)
    )
    assert [row.ignored_kw for row in rows if row.ignored_kw] == [7]


def test_missing_rate_hours_reports_one_row_per_missing_input(spark, store):
    tables = make_worked_example()
    tables["day_ahead_prices"].pop()
    tables["subzone_prices"].pop()
    tables["utility_hourly_rates"][0] |= {"rate_per_mwh": None, "fee_per_kwh": None}
    rows = (
        missing_rate_hours(spark, store(tables))
        .where("reading_date = '2014-05-01'")
        .collect()
    )
    assert sorted(
        (row.missing, row.utility_id, row.reading_hour, row.usage_kwh) for row in rows
    ) == [
        ("day_ahead_price", 3, 2, 600),
        ("merchant_terms", 1, 1, 1000),
        ("subzone_price", 3, 2, 600),
        ("tariff", 1, 1, 1000),
        ("ufe", 3, 2, 600),
    ]


def test_ufe_exceptions_are_classified_relative_to_zone_load(spark, store):
    tables = make_worked_example()
    tables["meter_readings"][4]["usage_kwh"] = 0
    tables["subzone_prices"][5]["ufe_mwh"] = -1.26
    rows = ufe_exceptions(spark, store(tables)).collect()
    assert {
        (row.utility_id, row.reading_hour): (row.finding, row.uplift) for row in rows
    } == {
        (2, 1): ("outsized", approx(200 / 525)),
        (3, 1): ("no_load", None),
        (3, 2): ("reversed", approx(-2)),
    }
