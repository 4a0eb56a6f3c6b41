"""Tests for jobs that write output: published results, recovery after interruption and reruns."""

import csv
import json
from datetime import date, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.comparing import assert_same_rows, run_sql
from tests.portfolios import (
    MAY,
    make_account,
    generate_edge_case_portfolio,
    make_reading,
    make_rows,
    make_worked_example,
)
from tests.stopping import stopped_at_commit
from wattfold import VersionedTable
from wattfold.cli import main
from wattfold.definitions import load_definition
from wattfold.plans.audits.inputs import input_validation
from wattfold.plans.metering import upsert
from wattfold.plans.metering.upsert import (
    merge_delivery,
    meter_reading_upsert,
    split_by_arrival,
)
from wattfold.plans.settlement.closing import month_close, settlement_backfill
from wattfold.plans.settlement.revisions import (
    comparison_values_merge,
    true_up_restatement,
)
from wattfold.plans.settlement.sql_access import reports_in_sql
from wattfold.plans.statements.balances import superseded_reading_impact
from wattfold.plans.statements.export import ordered_report_export
from wattfold.sources.inputs import InputError, Inputs

APRIL = date(2014, 4, 1)


def test_new_session_reads_current_reports_via_sql(spark, store, tmp_path):
    tables = make_worked_example()
    output_dir = str(tmp_path)
    session = spark.newSession()
    assert (
        reports_in_sql(spark, store(tables), output_dir, database="default").count()
        == 9
    )
    for statement in (tmp_path / "reports.sql").read_text().splitlines():
        session.sql(statement)
    join_query = "SELECT count(*) FROM utility_cost JOIN default.true_up_settlement USING (bill_month, account_id)"
    assert session.sql(join_query).first()[0] == 3
    month_close(
        spark,
        store(tables | {"accounts": tables["accounts"][:2]}),
        output_dir,
        revision=3,
    )
    assert session.sql(join_query).first()[0] == 2


def test_month_close_publishes_nothing_if_last_report_has_invalid_input(
    spark, store, tmp_path
):
    tables = make_worked_example()
    tables["day_ahead_prices"] *= 2
    with pytest.raises(InputError, match="day_ahead_prices"):
        month_close(spark, store(tables), str(tmp_path))
    assert not list(tmp_path.iterdir())


def read_true_up_amounts(input_dir):
    rows = run_sql(input_dir, load_definition("true_up_balance")).to_pylist()
    return {
        row["account_id"]: row["true_up_amount"]
        for row in rows
        if row["presence"] != "initial_only"
    }


def test_superseded_reading_impact_compares_billed_and_corrected_settlements(
    spark, awkward, store
):
    latest_readings = run_sql(
        awkward, load_definition("meter_reading_upsert")
    ).to_pylist()
    billed = read_true_up_amounts(awkward)
    corrected = read_true_up_amounts(
        store(generate_edge_case_portfolio() | {"meter_readings": latest_readings})
    )
    rows = superseded_reading_impact(spark, awkward).collect()
    assert {row.account_id for row in rows} == billed.keys() | corrected.keys()
    assert any(row.overcharge for row in rows)
    for account_id, *amounts in rows:
        before = billed.get(account_id, 0)
        after = corrected.get(account_id, 0)
        assert amounts == approx([before, after, round(before - after, 2)])


def test_export_preserves_line_order_across_files_sorted_by_name(
    spark, awkward, tmp_path, as_on_a_cluster
):
    line_count = ordered_report_export(
        spark, awkward, output_dir=f"{tmp_path}/export"
    ).count()
    paths = sorted(tmp_path.glob("export/*.csv"))
    line_numbers = []
    for path in paths:
        with path.open(newline="", encoding="utf-8") as csv_file:
            line_numbers += [
                int(record["line_number"]) for record in csv.DictReader(csv_file)
            ]
    assert len(paths) > 1 and line_numbers == list(range(1, line_count + 1))


def test_validation_flags_fatal_findings_and_writes_invalid_rows(
    spark, store, tmp_path
):
    tables = make_worked_example()
    tables["accounts"] += [
        make_account(None),
        make_account(None),
        make_account("A1", account_name="Twin"),
    ]
    tables["market_bills"].append(tables["market_bills"][2] | {"bill_type": "i"})
    tables["meter_readings"] += [make_reading("a1", MAY, 25, -1.0)] * 3
    input_dir = store(tables)
    result = input_validation(spark, input_dir, output_dir=f"{tmp_path}/findings")
    assert_same_rows(result, run_sql(input_dir, load_definition("input_validation")))
    assert {
        (row.table_name, row.check_name, row.violations)
        for row in result.where("fatal").collect()
    } == {
        ("accounts", "null_id", 2),
        ("accounts", "repeated_key", 2),
        ("market_bills", "repeated_key", 1),
    }
    findings = spark.read.parquet(f"{tmp_path}/findings").where(
        "table_name = 'meter_readings'"
    )
    assert {json.loads(row.record)["account_id"] for row in findings.collect()} == {
        "a1"
    }
    counts_by_check = dict(
        findings.groupBy("check_name").agg(F.sum("copies")).collect()
    )
    assert counts_by_check == {
        "repeated_key": 2,
        "unknown_account": 3,
        "bad_hour": 3,
        "negative_usage": 3,
    }


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_upsert_resumes_from_next_batch(spark, awkward, tmp_path, after):
    with stopped_at_commit(2, after=after):
        meter_reading_upsert(spark, awkward, output_dir=str(tmp_path))
    result = meter_reading_upsert(spark, awkward, output_dir=str(tmp_path))
    assert_same_rows(result, run_sql(awkward, load_definition("meter_reading_upsert")))
    assert VersionedTable(spark, f"{tmp_path}/current_readings").version == 3


@pytest.mark.parametrize(
    ("rows_per_day", "sizes"),
    [([90, 2, 1, 1], [90, 2, 2]), ([1, 1, 1, 90], [2, 1, 90]), ([5, 5], [5, 5, 0])],
)
def test_split_by_arrival_handles_skewed_arrival_dates(
    spark, store, rows_per_day, sizes
):
    rows = [
        make_reading("x", MAY, 1, 1.0, delay=day)
        for day, count in enumerate(rows_per_day)
        for _ in range(count)
    ]
    readings = Inputs.from_folder(spark, store({"meter_readings": rows})).meter_readings
    assert [batch.count() for _, batch in split_by_arrival(readings, 3)] == sizes


def test_same_day_arrivals_are_split_by_timestamp(spark, store):
    rows = [
        make_reading("x", MAY, hour, 1.0, delay=1 + hour / 24) for hour in range(1, 10)
    ]
    readings = Inputs.from_folder(spark, store({"meter_readings": rows})).meter_readings
    assert [batch.count() for _, batch in split_by_arrival(readings, 3)] == [3, 3, 3]


def test_incremental_upsert_merges_only_days_with_new_rows(spark, store, tmp_path):
    def upsert_and_count_merged(rows):
        input_dir = store({"meter_readings": rows})
        with patch.object(upsert, "merge_delivery", wraps=merge_delivery) as merge_spy:
            result = meter_reading_upsert(spark, input_dir, output_dir=str(tmp_path))
        assert_same_rows(
            result, run_sql(input_dir, load_definition("meter_reading_upsert"))
        )
        return sum(call.args[1].count() for call in merge_spy.call_args_list)

    rows = [
        make_reading("x", MAY + timedelta(day), hour, 1.0)
        for day in range(21)
        for hour in (1, 2)
    ]
    assert upsert_and_count_merged(rows[:-2]) == 40
    assert upsert_and_count_merged(rows) == 2
    assert upsert_and_count_merged(rows) == 0
    assert (
        upsert_and_count_merged([*rows, make_reading("x", MAY, 1, 7.0, delay=5)]) == 3
    )


def test_merge_is_order_independent_and_idempotent(
    spark, awkward, tmp_path, as_on_a_cluster
):
    batches = list(
        split_by_arrival(Inputs.from_folder(spark, awkward).meter_readings, 5)
    )
    table = VersionedTable(spark, tmp_path)
    for name, batch in [*reversed(batches), ("sent again", batches[1][1])]:
        merge_delivery(table, batch, name)
    assert_same_rows(
        table.read().drop("bill_month"),
        run_sql(awkward, load_definition("meter_reading_upsert")),
    )


def test_cli_passes_options_and_saves_result(spark, store, tmp_path):
    options = "--year 2014 --month 6 --utility 2 --rate 0.5 --bounds 2014-05-01 2015-04-30".split()
    main(
        [
            "peak_capacity",
            store(make_worked_example()),
            *options,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert [
        (row.account_id, row.cost)
        for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ] == [("A2", 15)]


def test_cli_reads_table_written_by_another_job(spark, store, tmp_path):
    tables = make_worked_example()
    tables["meter_readings"].append(make_reading("A2", MAY, 1, 1.0, delay=9))
    input_dir = store(tables)
    main(["meter_reading_upsert", input_dir, "--output-dir", str(tmp_path)])
    table_override = ["--table", "meter_readings", f"{tmp_path}/current_readings"]
    main(
        [
            "volumetric_adders",
            input_dir,
            *table_override,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    result = spark.read.parquet(f"{tmp_path}/result").where("account_id = 'A2'")
    assert result.where(F.col("bill_month") == MAY).first().usage_kwh == 1501


@pytest.mark.parametrize(
    "command", ["month_close", "ordered_report_export", "agency_statement"]
)
def test_cli_publishing_commands_require_output_dir(capsys, command):
    with pytest.raises(SystemExit):
        main([command, "input", "--year", "2014", "--month", "5"])
    assert "required: --output-dir" in capsys.readouterr().err


def test_cli_reports_invalid_input(spark, store, tmp_path):
    tables = make_worked_example()
    tables["zones"] *= 2
    with pytest.raises(SystemExit, match="repeated key .* in zones"):
        main(
            [
                "month_close",
                store(tables),
                "--year",
                "2014",
                "--month",
                "5",
                "--output-dir",
                str(tmp_path),
            ]
        )


def test_cli_derives_special_losses_from_dated_records(spark, store, tmp_path):
    records = make_rows(
        "special_loss_records",
        ("A", date(2012, 1, 22), date(2012, 2, 10), 1.31),
        *[("A", date(2012, 2, 6), date(2012, 2, 8), 1.02)] * 2,
        ("A", date(2012, 2, 6), date(2012, 2, 6), 1.05),
        ("A", date(2012, 2, 28), None, 1.1),
        ("A", date(2012, 2, 29), None, 0.0),
        ("A", date(2012, 2, 20), date(2012, 2, 15), 9.0),
        ("A", None, None, 9.0),
        ("A ", date(2012, 1, 1), None, 9.0),
    )
    input_dir = store(
        {"accounts": [make_account("A")], "special_loss_records": records}
    )
    main(
        [
            "special_loss_derivation",
            input_dir,
            "--until",
            "2012-03-31",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/result").collect())) == [
        (date(2012, 1, 1), "A", 31, 10, approx(1.1)),
        (
            date(2012, 2, 1),
            "A",
            29,
            12,
            approx((7 * 1.31 + 1.05 + 2 * 1.02 + 17 + 2 * 1.1) / 29),
        ),
        (date(2012, 3, 1), "A", 31, 31, approx(1.1)),
    ]
