"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.portfolios import (
    MAY,
    EDGE_CASE_NAMES,
    generate_edge_case_portfolio,
    make_reading,
    make_rows,
    make_worked_example,
    write_table,
)
from tests.stopping import stopped_at_commit
from wattfold import Inputs
from wattfold.cli import main
from wattfold.sources.meter_files import read_meter_lines, write_meter_files
from wattfold.streaming.costs import EnergyCostAccrual, PriceMatch
from wattfold.streaming.deduplication import DistinctReadings
from wattfold.streaming.ingest import MeterFileIngest
from wattfold.streaming.jobs import STATE_SETTINGS, read_landed
from wattfold.streaming.loads import CorrectedZoneLoad, PeakAlerts
from wattfold.streaming.monitors import DeliveryMonitor, MonthlyUsage, SilentMeters


class StreamHarness:
    """Landing directories for readings and prices, plus a job that reads one file per micro-batch."""

    def __init__(self, spark, folder, job_class, source):
        self.spark, self.folder = spark, folder
        self.job = job_class(spark, folder / "job", source)
        self.tables = (
            ["meter_readings", "day_ahead_prices"]
            if job_class is PriceMatch
            else ["meter_readings"]
        )
        for table in self.tables:
            (folder / table).mkdir(parents=True)

    def land(self, rows, table="meter_readings"):
        file_index = len(list((self.folder / table).iterdir()))
        write_table(self.folder / table / f"{file_index}.parquet", table, rows)

    def catch_up(self):
        return self.job.catch_up(
            *(
                read_landed(self.spark, self.folder / table, table, 1)
                for table in self.tables
            )
        )

    def after(self, *rows, table="meter_readings"):
        self.land(list(rows), table)
        return sorted(self.catch_up().collect(), key=str)


@pytest.fixture
def landing(spark, store, tmp_path):
    return lambda job_class: StreamHarness(
        spark, tmp_path, job_class, store(make_worked_example())
    )


@pytest.mark.parametrize(
    ("job", "tables_changed"),
    [
        (MonthlyUsage, 1),
        (DeliveryMonitor, 1),
        (SilentMeters, 1),
        (DistinctReadings, 1),
        (EnergyCostAccrual, 1),
        (CorrectedZoneLoad, 2),
        (PeakAlerts, 2),
        (PriceMatch, 3),
    ],
)
def test_result_is_independent_of_restarts_and_batching(
    spark, awkward, tmp_path, configure, job, tables_changed
):
    tables = generate_edge_case_portfolio()
    single_batch, multi_batch = (
        StreamHarness(spark, tmp_path / name, job, awkward)
        for name in ("whole", "pieces")
    )
    for table in single_batch.tables:
        single_batch.land(tables[table], table)
        for batch_index in range(3):
            multi_batch.land(tables[table][batch_index::3], table)
    expected = single_batch.catch_up().toArrow()
    assert expected.num_rows > 0

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with stopped_at_commit(tables_changed + 1, after=False):
        multi_batch.catch_up()
    for _ in range(tables_changed):
        with stopped_at_commit(1, after=True):
            multi_batch.catch_up()
    assert_same_rows(multi_batch.catch_up(), expected)


def test_monthly_usage_counts_duplicates_and_is_null_for_all_null_readings(landing):
    stream = landing(MonthlyUsage)
    assert stream.after(make_reading("x", date(2014, 5, 9), 1, None)) == [
        (MAY, "x", 1, None, date(2014, 5, 9))
    ]
    assert stream.after(*[make_reading("x", MAY, 1, 2.0, delay=99)] * 2) == [
        (MAY, "x", 3, 4.0, date(2014, 5, 9))
    ]


def test_delivery_monitor_preserves_window_in_dst_gap(landing):
    day, half_past_two = date(2014, 3, 8), 2.5 / 24
    on_time = make_reading("x", day, 0, 1.0, delay=1 + half_past_two)
    late = make_reading("y", date(2014, 3, 7), 1, 1.0)
    (row,) = landing(DeliveryMonitor).after(
        on_time, late | {"received_at": on_time["received_at"]}
    )
    assert (str(row.window_start), *row[1:]) == (
        "2014-03-09 02:00:00",
        None,
        2,
        1,
        1,
        date(2014, 3, 7),
    )


def test_meter_becomes_overdue_when_known_accounts_report_later_dates(landing):
    stream = landing(SilentMeters)
    rows = stream.after(
        make_reading("A1", MAY, 1, 1.0), make_reading("A2", date(2014, 5, 8), 1, 1.0)
    )
    assert [(row.silent_days, row.overdue) for row in rows] == [(7, False), (0, False)]
    ignored = [
        make_reading("unknown", date(2015, 1, 1), 1, 1.0),
        make_reading("A1", date(2014, 5, 9), 1, None),
    ]
    rows = stream.after(
        make_reading("A2", date(2014, 5, 9), 1, 1.0),
        make_reading("A1", date(2014, 4, 1), 1, 1.0),
        *ignored,
    )
    assert [(row.silent_days, row.overdue) for row in rows] == [(8, True), (0, False)]


def test_deduplication_drops_very_late_duplicates_and_keeps_corrections(spark, landing):
    stream = landing(DistinctReadings)
    stream.after(
        make_reading("x", MAY, 1, None), make_reading("x", date(2019, 1, 1), 1, 1.0)
    )
    rows = stream.after(
        make_reading("x", MAY, 1, None, delay=2000), make_reading("x", MAY, 1, 5.0)
    )
    assert [row.usage_kwh for row in rows] == [5.0, None, 1.0]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_deduplication_treats_negative_zero_as_zero(landing):
    assert (
        len(
            landing(DistinctReadings).after(
                make_reading("x", MAY, 1, 0.0), make_reading("x", MAY, 1, -0.0)
            )
        )
        == 1
    )


def test_accrual_bills_duplicates_for_tariff_but_not_day_ahead_pricing(landing):
    stream = landing(EnergyCostAccrual)
    readings = make_worked_example()["meter_readings"]
    assert [row.energy_cost for row in stream.after(*readings)] == pytest.approx(
        [147.288, 110.25, 50.4]
    )
    assert [row.energy_cost for row in stream.after(*readings)] == pytest.approx(
        [2 * 147.288, 110.25, 50.4]
    )


def test_accrual_keeps_deduplication_state_for_batch_without_billable_rows(
    spark, store, tmp_path
):
    stream = StreamHarness(spark, tmp_path, EnergyCostAccrual, store({}))
    readings = make_worked_example()["meter_readings"]
    assert stream.after(*readings) == []
    stream.job.source = store(make_worked_example())
    assert [row.pricing for row in stream.after(*readings)] == ["tariff"]


def test_correction_retracts_superseded_reading_exactly(landing):
    stream = landing(CorrectedZoneLoad)

    def process_readings(*readings):
        (row,) = stream.after(*readings)
        return row.reading_count, row.usage_kwh

    assert process_readings(
        make_reading("A1", MAY, 1, 1e17), make_reading("A1", MAY, 1, 0.1, meter=2)
    ) == (2, 1e17)
    assert process_readings(make_reading("A1", MAY, 1, None, delay=5)) == (2, 0.1)
    assert process_readings(make_reading("A1", MAY, 1, 9.0, delay=3)) == (2, 0.1)
    assert process_readings(make_reading("A1", MAY, 1, -2.0, delay=5)) == (2, -1.9)


def test_extreme_finite_readings_are_summed_and_retracted_across_restarts(landing):
    stream = landing(CorrectedZoneLoad)
    values = [3.4e38, -1.7e308, 5e-324, 1e-15]
    rows = stream.after(
        *(make_reading("A1", MAY, hour, value) for hour, value in enumerate(values))
    )
    assert [row.usage_kwh for row in rows] == values
    stream.land([make_reading("A1", MAY, hour, 0.1, meter=2) for hour in range(4)])
    rows = stream.after(
        *(make_reading("A1", MAY, hour, 2.0, delay=5) for hour in range(4))
    )
    assert [(row.reading_count, row.usage_kwh) for row in rows] == [(2, 2.1)] * 4
    assert stream.job.table("zone_loads").labels() == {"batch 2": 3}


def test_peak_alert_is_raised_by_second_meter_and_cleared_by_third(landing):
    stream = landing(PeakAlerts)
    assert (
        stream.after(
            make_reading("A1", MAY, 3, 10.0), make_reading("A1", MAY, 3, 4.0, delay=9)
        )
        == []
    )
    assert stream.after(make_reading("A1", MAY, 3, 1.5, meter=2)) == [
        ("A1", MAY, 10.0, 1, 3, 11.5)
    ]
    assert stream.after(make_reading("A1", MAY, 3, -2.0, meter=3)) == []


def test_reading_is_buffered_until_its_price_arrives(landing):
    stream = landing(PriceMatch)
    assert stream.after(make_reading("A1", MAY, 1, 500.0)) == []
    price_rows = make_rows("day_ahead_prices", (1, MAY, 1, 30.0))
    assert [
        row.energy_cost for row in stream.after(*price_rows, table="day_ahead_prices")
    ] == [15]
    assert [
        row.energy_cost
        for row in stream.after(make_reading("A1", MAY, 1, 500.0, delay=400))
    ] == [15, 15]
    assert stream.job.table("waiting_readings").read().isEmpty()


def test_missing_checkpoint_raises_instead_of_skipping_new_readings(landing):
    stream = landing(MonthlyUsage)
    stream.after(make_reading("x", MAY, 1, 1.0))
    restored_dir = stream.folder / "restored"
    shutil.copytree(
        stream.job.folder, restored_dir, ignore=shutil.ignore_patterns("progress")
    )
    stream.job.folder = str(restored_dir)
    with pytest.raises(FileNotFoundError, match="no progress"):
        stream.after(make_reading("x", MAY, 2, 1.0))


def test_job_runs_with_processing_time_trigger(spark, landing):
    stream = landing(MonthlyUsage)
    query = stream.job.start(
        read_landed(spark, stream.folder / "meter_readings", "meter_readings"),
        every="1 second",
    )
    try:
        for expected_count in (1, 2):
            stream.land([make_reading("x", MAY, 1, 1.0)])
            query.processAllAvailable()
            assert stream.job.result().first().reading_count == expected_count
    finally:
        query.stop()


def test_ingest_loads_files_exactly_once_and_quarantines_invalid_lines(
    spark, store, tmp_path
):
    # Synthetic input lines, most of them intentionally invalid.
    expected_reasons = {
        "A1,1,5/1/2014,1,-1.5,2014-05-02 01:00:00.000001": None,
        "A2,1,04/30/2014,24,1e3,2014-05-02 01:00:00": None,
        "A1,1,5/1/2014,0,n/a,2014-05-02 01:00:00": "bad_usage",
        "A1,1,5/1/2014,1,NaN,2014-05-02 01:00:00": "bad_usage",
        "zz,1,5/1/2014,25,1,2014-05-02 01:00:00": "bad_hour",
        "A1,1,5/1/2014,noon,1,2014-05-02 01:00:00": "bad_hour",
        " A1,1,5/1/2014,1,1,2014-05-02 01:00:00": "unknown_account",
        '"A1,""x""",1,5/1/2014,1,1,2014-05-02 01:00:00': "unknown_account",
        "A1,1,2/30/2014,1,1,2014-05-02 01:00:00": "malformed",
        "A1,1,5/1/2014 noon,1,1,2014-05-02 01:00:00": "malformed",
        "A1,1,5/1/2014,1,1,2014-05-02 01:00:00,extra": "malformed",
        "A1,1": "malformed",
    }
    source = store(make_worked_example())
    landing_dir = tmp_path / "files"
    landing_dir.mkdir()
    (landing_dir / "first.csv").write_text("\n".join(expected_reasons))
    job = MeterFileIngest(spark, tmp_path / "job", source)
    with stopped_at_commit(1, after=True):
        job.catch_up(read_meter_lines(spark, landing_dir))
    for _ in range(2):
        main(["meter_file_ingest", source, str(landing_dir), job.folder])
        quarantined = job.table("quarantine").read().select("line", "reason").collect()
        assert sorted(quarantined) == sorted(
            (line, reason) for line, reason in expected_reasons.items() if reason
        )
        accepted = sorted(job.table("meter_readings").read().collect())
        assert [
            (row.bill_month.month, row.usage_kwh, row.received_at.microsecond)
            for row in accepted
        ] == [
            (5, -1.5, 1),
            (4, 1000, 0),
        ]
    (landing_dir / "second.csv").write_text(next(iter(expected_reasons)))
    assert (
        job.catch_up(read_meter_lines(spark, landing_dir))
        .agg(F.sum("line_count"))
        .first()[0]
        == len(expected_reasons) + 1
    )


def test_ids_with_special_characters_round_trip_as_single_lines(spark, store, tmp_path):
    ids = [*EDGE_CASE_NAMES[1:], "\n", "A1\r", "%0A", "100%25", "\ufeffA1", "A\0"]
    source = store(
        make_worked_example()
        | {"meter_readings": [make_reading(id_, MAY, 1, 1.0) for id_ in ids]}
    )
    write_meter_files(
        Inputs.from_folder(spark, source).meter_readings.repartition(20),
        tmp_path / "files",
    )
    job = MeterFileIngest(spark, tmp_path / "job", source)
    (row,) = job.catch_up(read_meter_lines(spark, tmp_path / "files")).collect()
    assert (row.outcome, row.line_count) == ("unknown_account", len(ids))
    assert sorted(
        row.account_id for row in job.table("quarantine").read().collect()
    ) == sorted(ids)
