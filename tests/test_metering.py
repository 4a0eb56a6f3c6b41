"""Meter data quality tests on time series short enough to verify by hand."""

from datetime import date, timedelta

import pytest

from tests.portfolios import MAY, make_account, make_reading
from wattfold import Inputs, VersionedTable
from wattfold.plans.metering import quality
from wattfold.plans.metering.upsert import merge_delivery

APRIL_30 = date(2014, 4, 30)
ABSENT = object()


def make_hourly_readings(first_hour, *values):
    """Build consecutive hourly readings for one meter starting on 30 April, skipping ABSENT values."""
    offsets = (divmod(first_hour - 1 + i, 24) for i in range(len(values)))
    return [
        make_reading("a", APRIL_30 + timedelta(days), hour + 1, kwh)
        for (days, hour), kwh in zip(offsets, values)
        if kwh is not ABSENT
    ]


@pytest.fixture
def check(spark, store):
    """Run a query on readings and return its sorted rows without the account and meter columns."""
    return lambda query, rows: sorted(
        row[2:] for row in query(spark, store({"meter_readings": rows})).collect()
    )


def test_gaps_span_midnight_but_not_month_boundary(check):
    rows = make_hourly_readings(
        21, 0.0, None, -1.0, ABSENT, ABSENT, 5.0, *[ABSENT] * 24, 5.0
    ) + [make_reading("a", MAY, 25, 1.0)]
    assert check(quality.reading_gaps, rows) == [
        (APRIL_30, 22, APRIL_30, 22, 1),
        (MAY, 3, date(2014, 5, 2), 2, 24),
    ]


def test_correction_to_null_creates_gap(check):
    rows = make_hourly_readings(1, 1.0, 2.0, 3.0) + [
        make_reading("a", APRIL_30, 2, None, delay=9)
    ]
    assert check(quality.reading_gaps, rows) == [(APRIL_30, 2, APRIL_30, 2, 1)]


def test_gap_fill_interpolates_gaps_up_to_two_hours_across_month_boundary(check):
    assert check(
        quality.reading_gap_fill,
        make_hourly_readings(23, 3.0, ABSENT, None, 9.0, ABSENT, ABSENT, ABSENT, 1.0),
    ) == [
        (APRIL_30, 23, 3, False),
        (APRIL_30, 24, 5, True),
        (MAY, 1, 7, True),
        (MAY, 2, 9, False),
        (MAY, 6, 1, False),
    ]


def test_stuck_meter_run_requires_six_consecutive_equal_nonzero_readings(check):
    rows = make_hourly_readings(
        22, *[2.0] * 6, *[-3.0] * 7, *[0.0] * 9, *[4.0] * 5, ABSENT, *[4.0] * 5
    )
    assert check(quality.stuck_meter_runs, rows * 2) == [
        (APRIL_30, 22, MAY, 3, 6, 2),
        (MAY, 4, MAY, 10, 7, -3),
    ]


def test_spikes_exceed_eight_times_lower_median_and_exclude_superseded_readings(check):
    rows = make_hourly_readings(1, 1.0, 999.0, 2.0, 5.0, 16.0, 17.0, 0.0, -4.0) + [
        make_reading("a", APRIL_30, 2, 1.0, delay=9)
    ]
    assert check(quality.usage_spikes, rows) == [(APRIL_30, 6, 17, 2)]


def test_lateness_counts_first_arrivals_and_changed_values(spark, store):
    rows = make_hourly_readings(1, 1.0, 1.0, None) + [
        make_reading("a", APRIL_30, hour, 1.0, delay=5.9) for hour in (1, 3, 4)
    ]
    result = quality.reading_lateness(
        spark, store({"accounts": [make_account("a")], "meter_readings": rows})
    )
    assert sorted(row[2:] for row in result.collect()) == [
        (1, 3, 1, 0.75),
        (5, 1, 0, 1),
    ]


def test_merge_rewrites_only_affected_date_partitions(spark, store, tmp_path):
    table = VersionedTable(spark, tmp_path, divided_by="reading_date")

    def merge_batch(name, rows):
        merge_delivery(
            table,
            Inputs.from_folder(spark, store({"meter_readings": rows})).meter_readings,
            name,
        )

    merge_batch("first", make_hourly_readings(24, 1.0, 2.0, 3.0, 4.0))
    april_files = table.read([APRIL_30]).inputFiles()
    merge_batch(
        "second",
        [
            make_reading("a", MAY, 1, None, delay=2),
            make_reading("a", MAY, 2, 3.5),
            make_reading("a", MAY, 3, None),
        ],
    )
    assert [row.usage_kwh for row in sorted(table.read().collect())] == [
        1,
        None,
        3.5,
        4,
    ]
    assert table.read([APRIL_30]).inputFiles() == april_files
