"""Tests for input loading, the shared checkpoint directory, versioned tables and CSV files."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.portfolios import MAY, EDGE_CASE_NAMES
from tests.stopping import stopped_at_commit
from wattfold import Inputs, VersionedTable
from wattfold.plans.settlement.peaks import peak_capacity
from wattfold.sources.csv_reports import read_csv, write_ordered_csv
from wattfold.sources.files import Folder
from wattfold.sources.inputs import InputError
from wattfold.sources.workspace import materialize, new_folder, shared_folder

APRIL = date(2014, 4, 1)


@pytest.fixture
def values(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "bill_month date, value int")


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_catalog_and_dataframe_inputs_match_directory_inputs(spark, awkward):
    directory_inputs = Inputs.from_folder(spark, awkward)
    for name in ("accounts", "utility_monthly_rates"):
        directory_inputs.table(name).withColumn(
            "unrelated", F.lit(1)
        ).createOrReplaceGlobalTempView(name)
    inputs = Inputs.from_catalog(spark, "global_temp").replace(
        peaks=directory_inputs.peaks.repartition(3)
    )
    assert_same_rows(peak_capacity(spark, inputs), peak_capacity(spark, awkward))


def test_unknown_table_names_are_rejected(spark, awkward):
    inputs = Inputs.from_folder(spark, awkward)
    with pytest.raises(InputError, match="acounts"):
        inputs.replace(acounts=inputs.accounts)
    assert not hasattr(inputs, "acounts")


def test_schema_validation_reports_missing_columns_and_type_mismatches(
    spark, awkward, tmp_path
):
    zones_df = Inputs.from_folder(spark, awkward).zones
    zones_df.select(F.col("zone_id").cast("int")).write.parquet(
        f"{tmp_path}/zones.parquet"
    )
    with pytest.raises(
        InputError, match="zone_id should be bigint but is int.*iso_zone .* is missing"
    ):
        Inputs.from_folder(spark, tmp_path).require_schemas(["zones"])


def test_intermediate_results_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(5)).count() == 5
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert Path(new_folder(spark, "test")).parent == checkpoint_dir


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))


def test_replace_preserves_other_partitions_and_earlier_versions(
    spark, tmp_path, values
):
    table = VersionedTable(spark, tmp_path)
    table.append(values((APRIL, 1), (MAY, 2)), ["first"])
    table.replace(values((MAY, 3)), [MAY], ["second"])
    table.append(values((MAY, 4)))
    reopened = VersionedTable(spark, tmp_path)
    assert collect_sorted_rows(reopened.read()) == [(APRIL, 1), (MAY, 3), (MAY, 4)]
    assert collect_sorted_rows(reopened.read([MAY], version=1)) == [(MAY, 2)]
    assert collect_sorted_rows(reopened.added_by("second")) == [(MAY, 3)]
    assert reopened.labels() == {"first": 1, "second": 2}
    assert collect_sorted_rows(spark.read.parquet(*reopened.unused_folders())) == [(2,)]


def test_replace_with_empty_dataframe_clears_partition(spark, tmp_path, values):
    table = VersionedTable(spark, tmp_path)
    table.append(values((MAY, 2)))
    table.replace(values(), [MAY])
    assert table.read().isEmpty()
    assert table.read().dtypes == values().dtypes


def test_replace_rejects_rows_outside_target_partitions(spark, tmp_path, values):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(ValueError, match="2014-04-01"):
        table.replace(values((APRIL, 1), (MAY, 2)), [MAY])
    assert table.version == 0


def test_uncommitted_write_is_not_visible_and_can_be_retried(spark, tmp_path, values):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(values((MAY, 1)))
    with stopped_at_commit(1, after=False):
        table.replace(values((MAY, 2)), [MAY], ["change"])
    assert collect_sorted_rows(table.read()) == [(MAY, 1)] and "change" not in table
    table.replace(values((MAY, 2)), [MAY], ["change"])
    assert collect_sorted_rows(table.read()) == [(MAY, 2)] and "change" in table


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, values):
    table = VersionedTable(spark, tmp_path)
    table.merge(
        values((APRIL, 1), (MAY, 2)),
        lambda existing_df, new_df: existing_df.union(new_df),
    )
    april_files = table.read([APRIL]).inputFiles()
    table.merge(values((MAY, 3)), lambda existing_df, new_df: existing_df.union(new_df))
    assert collect_sorted_rows(table.read()) == [(APRIL, 1), (MAY, 2), (MAY, 3)]
    assert table.read([APRIL]).inputFiles() == april_files


@pytest.mark.parametrize("divided_by", ["bill_month", None])
def test_compaction_reduces_file_count_and_preserves_rows_and_labels(
    spark, tmp_path, values, divided_by
):
    table = VersionedTable(spark, tmp_path, divided_by)
    dates = [MAY] if divided_by else None
    for batch in range(3):
        table.append(
            values((APRIL, batch), (MAY, batch), (MAY, None)), [f"batch {batch}"]
        )
    table.compact(dates, cluster_by=["value"] if divided_by else [])
    assert_same_rows(table.read(), table.read(version=3))
    assert len(table.read(dates).inputFiles()) == 1
    assert table.added_by("batch 2").count() == 3


def test_direct_parquet_read_of_versioned_table_fails_instead_of_combining_versions(
    spark, tmp_path, values
):
    VersionedTable(spark, tmp_path).append(values((MAY, 1)))
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_latest_labels_only_discards_older_labels(spark, tmp_path, values):
    table = VersionedTable(spark, tmp_path, latest_labels_only=True)
    for batch in range(3):
        table.append(values((MAY, batch)), [f"batch {batch}"])
    table.compact()
    assert table.labels() == {"batch 2": 3} and collect_sorted_rows(
        table.added_by("batch 2")
    ) == [(MAY, 2)]


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "ä")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "other")
    assert folder.names() == ["1.json"] and folder.read_text("1.json") == "ä"


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text(' ,"\\\n\r\t#aÖ\ufeff ', max_size=5),
        min_size=30,
        max_size=80,
    )
)
@example([*EDGE_CASE_NAMES, '""', '"', "\r", "\n", "null", '"\0', "\\N", "x" * 20_000])
def test_csv_round_trip_preserves_strings(spark, tmp_path_factory, texts):
    rows = [(n, text, n / 7 if n % 3 else None, text) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "line long, name string, cost double, last string")
    path = tmp_path_factory.mktemp("csv") / "report"
    write_ordered_csv(df, str(path), "line", lines_per_file=7)
    assert collect_sorted_rows(read_csv(spark, str(path), df.schema)) == rows

    parsed_names = []
    for file in sorted(path.glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            parsed_names += [record["name"] for record in csv.DictReader(csv_file)]
    assert parsed_names == [text or "" for text in texts]
