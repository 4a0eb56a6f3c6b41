"""Scalability tests: jobs keep no per-reading state and minimize shuffling and copying of meter readings."""

import random
import re
from contextlib import ExitStack
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, largest_partition_share
from tests.portfolios import MAY, make_reading, make_worked_example
from tests.test_streaming import StreamHarness
from wattfold import Inputs, Settlement
from wattfold.catalog import QUERIES
from wattfold.operators import gathering, key_filter, market_cost, sizing, usage
from wattfold.operators.readings import current_readings_by_meter
from wattfold.plans.audits import inputs as input_audits
from wattfold.plans.settlement.closing import settlement_backfill
from wattfold.plans.settlement.control import close_with_control_totals
from wattfold.plans.settlement.sql_access import reports_in_sql
from wattfold.session import lend_settings
from wattfold.sources.meter_files import write_meter_files
from wattfold.sources.schemas import ACCOUNT_DAY, ddl
from wattfold.streaming.costs import EnergyCostAccrual, PriceMatch
from wattfold.streaming.deduplication import DistinctReadings
from wattfold.streaming.loads import CorrectedZoneLoad, PeakAlerts


@pytest.fixture
def metered(store, configure):
    """A month of synthetic readings from two meters per account. Only the readings exceed the broadcast threshold."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    tables = make_worked_example()
    rand = random.Random(0).random
    tables["meter_readings"] += [
        make_reading(
            account["account_id"],
            MAY + timedelta(day),
            hour,
            rand(),
            meter=meter,
            delay=2 + 40 * (day == 3),
        )
        for account in tables["accounts"]
        for meter in (1, 2)
        for day in range(31)
        for hour in range(1, 25)
    ]
    return store(tables)


@pytest.fixture
def stored_plans(spark, configure, monkeypatch):
    """Capture the physical plan of every DataFrame that a test writes to Parquet or checkpoints."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []

    def capture_plans(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    return plans


def get_hourly_shuffle_keys(plans):
    """Return the shuffle keys that include both the reading hour and an account or meter ID."""
    keys = re.findall(
        r"Exchange (?:hash|range)partitioning\((.*), \d+\)", "\n".join(plans)
    )
    assert keys
    return [
        key
        for key in keys
        if "reading_hour" in key and re.search("account_id|meter_id", key)
    ]


def test_distinct_readings_deduplicates_without_state_store(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, DistinctReadings, None)
    rows = [
        make_reading("x", MAY, 1, 1.0),
        make_reading("x", MAY, 2, None) | {"account_id": None, "reading_date": None},
    ]
    assert len(stream.after(*rows)) == 2
    assert len(stream.after(*rows, make_reading("x", MAY, 1, 2.0))) == 3
    assert not Path(stream.job.folder, "progress", "state").exists()


def test_undersized_bloom_filter_has_no_false_negatives_and_routes_keys_consistently(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 2)
    df = spark.range(2000).select(F.nullif(F.col("id") % 1000, F.lit(0)).alias("key"))
    bloom = key_filter.KeyBloomFilter(df.where("key IS NULL OR key < 100"), ["key"])
    passing, failing = (
        [key for (key,) in filter_fn(df).collect()]
        for filter_fn in (bloom.passing, bloom.failing)
    )
    assert {None, *range(1, 100)} < set(passing) and failing
    assert len(passing) + len(failing) == 2000 and not set(passing) & set(failing)


def test_aggregate_by_keys_spreads_skewed_key_across_partitions(spark, as_on_a_cluster):
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "id % 5000 AS n"
    )
    aggregated_df = gathering.aggregate_by_keys(
        df, ["key"], lambda subset_df: subset_df.groupBy("n", "key").count()
    )
    assert_same_rows(aggregated_df, df.groupBy("n", "key").count())
    assert largest_partition_share(aggregated_df) < 0.2


def test_peak_alerts_avoid_hourly_shuffle(spark, store, tmp_path, stored_plans):
    stream = StreamHarness(spark, tmp_path, PeakAlerts, store(make_worked_example()))
    days = [MAY + timedelta(day) for day in range(100)]
    assert stream.after(*(make_reading("A1", day, 3, 6.0) for day in days)) == []
    alerts = stream.after(*(make_reading("A1", day, 3, 6.0, meter=2) for day in days))
    assert sorted(alerts) == [("A1", day, 10.0, 1, 3, 12.0) for day in days]
    assert not get_hourly_shuffle_keys(stored_plans)


def test_accrual_deduplicates_without_state_store(spark, store, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, EnergyCostAccrual, store(make_worked_example())
    )
    stream.land(make_worked_example()["meter_readings"])
    costs = [
        row.energy_cost
        for row in stream.after(*make_worked_example()["meter_readings"])
    ]
    assert costs == pytest.approx([2 * 147.288, 110.25, 50.4])
    assert not Path(stream.job.folder, "progress", "state").exists()


def test_accrual_raises_when_costs_exist_without_reading_log(spark, store, tmp_path):
    job = EnergyCostAccrual(spark, tmp_path, store(make_worked_example()))
    job.table("accrued_costs").append(
        spark.range(1).withColumn("bill_month", F.lit(MAY)), ["batch 0"]
    )
    with pytest.raises(FileNotFoundError, match="no log"):
        job.apply(job.inputs().meter_readings, "batch 1")


def test_zone_load_avoids_hourly_shuffle_and_sums_mixed_precision_values(
    spark, store, tmp_path, stored_plans
):
    stream = StreamHarness(
        spark, tmp_path, CorrectedZoneLoad, store(make_worked_example())
    )
    (row,) = stream.after(
        *(
            make_reading("A1", MAY, 1, kwh, meter=meter)
            for meter, kwh in enumerate([0.1, 0.2, 1 / 3])
        )
    )
    assert (row.reading_count, row.usage_kwh) == (3, 0.6333333333333333)
    (row,) = stream.after(
        make_reading("A1", MAY, 1, -0.3, meter=2, delay=5),
        make_reading("A1", MAY, 1, float("nan"), meter=3),
    )
    assert (row.reading_count, row.usage_kwh) == (4, 0)
    assert not get_hourly_shuffle_keys(stored_plans)


def totals_per_account(spark, source):
    """Return synthetic zone totals by account and hour, with one row per billable reading."""
    keys = ["utility_id", "zone_id", "reading_date", "reading_hour", "account_id"]
    hourly_df = Settlement.of_all_months(spark, source).billable.select(keys)
    return hourly_df.withColumns(
        {"zone_total_kwh": F.lit(1000.0), "ufe_mwh": F.col("reading_hour") / 10}
    )


def test_close_jobs_reuse_priced_account_totals(spark, metered, tmp_path, stored_plans):
    inputs = Inputs.from_folder(spark, metered).with_records(
        zone_totals=totals_per_account(spark, metered)
    )
    with patch.object(
        market_cost, "total_by_account", wraps=market_cost.total_by_account
    ) as totals_spy:
        close_with_control_totals(spark, inputs, str(tmp_path))
    # One call for all readings and one for on-time readings only.
    assert totals_spy.call_count == 2
    assert not get_hourly_shuffle_keys(stored_plans)


def test_cached_totals_are_not_reused_for_different_months_tables_or_records(
    spark, store
):
    inputs = Inputs.from_folder(spark, store(make_worked_example())).sharing_totals()
    settlement = Settlement(inputs, [MAY])
    assert (
        Settlement(inputs, [MAY]).account_totals is settlement.account_totals
        and not settlement.account_totals.isEmpty()
    )
    assert Settlement(inputs, [MAY.replace(year=2020)]).account_totals.isEmpty()
    assert Settlement(
        inputs.replace(meter_readings=inputs.meter_readings.limit(0)), [MAY]
    ).account_totals.isEmpty()
    assert Settlement(
        inputs, [MAY], active=settlement.active.limit(0)
    ).account_totals.isEmpty()


def test_upsert_avoids_hourly_shuffle(spark, metered, stored_plans):
    QUERIES["meter_reading_upsert"](spark, metered)
    assert not get_hourly_shuffle_keys(stored_plans)


def test_reading_lateness_avoids_hourly_shuffle(spark, metered, tmp_path, stored_plans):
    QUERIES["reading_lateness"](spark, metered).write.parquet(f"{tmp_path}/result")
    assert not get_hourly_shuffle_keys(stored_plans)


def count_reading_dedup_plans(plans):
    """Return the number of plans containing an aggregation that counts duplicate readings."""
    return sum(
        bool(re.search(r"keys=\[.*usage_kwh.*functions=\[count\(1\)", plan))
        for plan in plans
    )


def test_backfill_deduplicates_readings_once_for_all_reports(
    spark, metered, tmp_path, stored_plans
):
    settlement_backfill(spark, metered, str(tmp_path))
    assert count_reading_dedup_plans(stored_plans) == 1


def test_sql_reports_deduplicate_readings_once_per_publish(
    spark, metered, tmp_path, stored_plans
):
    reports_in_sql(spark, metered, str(tmp_path))
    assert count_reading_dedup_plans(stored_plans) == 2 and not get_hourly_shuffle_keys(
        stored_plans
    )


def test_monthly_settlement_joins_supplied_totals_without_hourly_shuffle(
    spark, metered, tmp_path, stored_plans
):
    settlement = Settlement.of_all_months(spark, metered)
    settlement.months_settled_with(totals_per_account(spark, metered)).write.parquet(
        f"{tmp_path}/result"
    )
    assert not get_hourly_shuffle_keys(stored_plans)
    hourly_df = settlement.adjusted.where("utility_id > 1")
    expected_df = hourly_df.selectExpr(
        "count(*)", "sum(adjusted_kwh * (1 + reading_hour / 10))"
    )
    actual_df = spark.read.parquet(f"{tmp_path}/result").selectExpr(
        "sum(pair_count)", "sum(settled_kwh)"
    )
    assert tuple(actual_df.first()) == pytest.approx(tuple(expected_df.first()))


def test_meter_partition_count_scales_with_input_size(spark, metered, monkeypatch):
    readings_df = Inputs.from_folder(spark, metered).meter_readings
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        gathering,
        "STORED_BYTES_PER_TASK",
        sizing.stored_bytes(readings_df) // num_partitions + 1,
    )
    assert (
        current_readings_by_meter(readings_df).rdd.getNumPartitions() == num_partitions
    )


def test_top_cost_hours_avoids_hourly_shuffle(spark, metered, tmp_path, stored_plans):
    QUERIES["top_cost_hours"](spark, metered).write.parquet(f"{tmp_path}/result")
    assert not get_hourly_shuffle_keys(stored_plans)


def test_gzipped_meter_files_are_smaller_and_match_uncompressed_content(
    spark, metered, tmp_path
):
    readings_df = Inputs.from_folder(spark, metered).meter_readings
    write_meter_files(readings_df, tmp_path / "gzipped")
    write_meter_files(readings_df, tmp_path / "plain", gzipped=False)
    gzipped_df, plain_df = (
        spark.read.text(f"{tmp_path}/{name}") for name in ("gzipped", "plain")
    )
    assert_same_rows(gzipped_df, plain_df)
    assert sizing.stored_bytes(gzipped_df) < sizing.stored_bytes(plain_df) / 3


def test_loss_adjustment_avoids_hourly_shuffle(
    spark, metered, tmp_path, stored_plans, configure
):
    QUERIES["loss_adjusted_usage"](spark, metered).write.parquet(f"{tmp_path}/result")
    assert not get_hourly_shuffle_keys(stored_plans)
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        QUERIES["loss_adjusted_usage"](spark, metered),
    )


def test_subzone_pricing_avoids_hourly_shuffle(spark, metered, tmp_path, stored_plans):
    QUERIES["subzone_energy_cost"](spark, metered).write.parquet(f"{tmp_path}/result")
    assert not get_hourly_shuffle_keys(stored_plans)


def test_zone_totals_and_settled_usage_share_one_shuffle_by_account(spark, metered):
    settled_df = QUERIES["settled_usage"](spark, metered)
    settled_df.collect()
    plan = (
        settled_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert not get_hourly_shuffle_keys([plan])
    assert (
        sum(
            "REPARTITION_BY_COL" in line and "Reused" not in line
            for line in plan.splitlines()
        )
        == 1
    )


def test_price_match_materializes_only_its_three_tables(
    spark, store, tmp_path, stored_plans
):
    stream = StreamHarness(spark, tmp_path, PriceMatch, store(make_worked_example()))
    stream.land(make_worked_example()["day_ahead_prices"], "day_ahead_prices")
    assert stream.after(*make_worked_example()["meter_readings"])
    assert len(stored_plans) == 3


def test_validation_shuffles_only_flagged_days_regardless_of_count(
    spark, metered, monkeypatch
):
    expected = QUERIES["input_validation"](spark, metered).toArrow()
    monkeypatch.setattr(sizing, "FEW_ROWS", 0)
    with patch.object(
        input_audits, "join_skewed", wraps=input_audits.join_skewed
    ) as join_spy:
        assert_same_rows(QUERIES["input_validation"](spark, metered), expected)
    assert (
        0
        < join_spy.call_args.args[0].count()
        < Inputs.from_folder(spark, metered).meter_readings.count() / 10
    )


def test_cost_breakdown_avoids_hourly_shuffle(spark, metered, tmp_path, stored_plans):
    QUERIES["utility_cost_breakdown"](spark, metered).write.parquet(
        f"{tmp_path}/result"
    )
    assert not get_hourly_shuffle_keys(stored_plans)


def collect_plan_metrics(df, node_pattern, metric):
    """Run a query and return the given metric for each physical plan node matching the pattern."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    metric_values = []
    while nodes:
        node = nodes.pop()
        if re.match(node_pattern, node.simpleString(25)):
            metric_values.append(node.metrics().apply(metric).value())
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return metric_values


def collect_shuffle_row_counts(df):
    """Run a query and return the number of records written by each shuffle of the readings."""
    return collect_plan_metrics(
        df, "Exchange .*lane.*REPARTITION", "shuffleRecordsWritten"
    )


def test_distinct_billable_usage_is_shuffled_at_daily_grain(spark, metered):
    settlement = Settlement(Inputs.from_folder(spark, metered), [MAY])
    (shuffle_row_count,) = collect_shuffle_row_counts(settlement.distinct_billable)
    assert shuffle_row_count < settlement.inputs.meter_readings.count() / 4


@pytest.mark.parametrize("rows_per_packing", [7, 1000])
def test_daily_packing_preserves_edge_cases_and_counts_duplicates_across_batches(
    spark, store, as_on_a_cluster, configure, monkeypatch, rows_per_packing
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    monkeypatch.setattr(gathering, "ROWS_PER_PACKING", rows_per_packing)
    accounts_df = Inputs.from_folder(spark, store(make_worked_example())).accounts
    # Synthetic readings: a day with unique hours, a day with a single repeated hour, a resent day, and null keys.
    edge_values = [
        0.0,
        -0.0,
        None,
        None,
        float("nan"),
        float("nan"),
        float("inf"),
        1 / 3,
    ]
    resent = [("A1", MAY + timedelta(2), hour, 1.5) for hour in (-1, 1, 25)]
    rows = resent + [("A1", MAY, hour, kwh) for hour, kwh in enumerate(edge_values)]
    rows += [("A1", MAY + timedelta(1), 1, kwh) for kwh in edge_values]
    rows += [(None, MAY, 1, 1.0), ("A1", None, 1, 1.0), ("A1", MAY, None, 1.0), *resent]
    readings_df = spark.createDataFrame(
        [(account, 1, *rest, None) for account, *rest in rows], ddl("meter_readings")
    )
    actual_df = usage.distinct_billable_usage(
        readings_df.coalesce(1), accounts_df
    ).select(*usage.READING_DEDUP_KEYS, "copies")
    expected_df = (
        readings_df.dropna(subset=usage.READING_DEDUP_KEYS[:3])
        .groupBy(usage.READING_DEDUP_KEYS)
        .count()
    )
    assert sorted(str(tuple(row)) for row in actual_df.collect()) == sorted(
        str(tuple(row)) for row in expected_df.collect()
    )


def test_salt_buckets_for_skewed_account_scale_with_partition_count(
    spark, metered, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    inputs = Inputs.from_folder(spark, metered)
    readings_df = inputs.meter_readings.withColumn(
        "account_id", F.regexp_replace("account_id", ".+", "A1")
    )
    monkeypatch.setattr(
        gathering, "STORED_BYTES_PER_TASK", sizing.stored_bytes(readings_df) // 96 + 1
    )
    adjusted_df = QUERIES["loss_adjusted_usage"](
        spark, inputs.replace(meter_readings=readings_df)
    )
    assert largest_partition_share(adjusted_df) < 0.06


def test_subzone_pricing_deduplicates_only_days_with_duplicate_hours(
    spark, metered, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    inputs = Inputs.from_folder(spark, metered)
    hours = inputs.meter_readings.dropDuplicates(usage.READING_DEDUP_KEYS[:3]).toArrow()
    readings_df = spark.createDataFrame(
        hours.take([*range(len(hours)), *range(0, len(hours), 500)])
    ).coalesce(1)
    inputs = inputs.replace(meter_readings=readings_df)
    priced_df = QUERIES["subzone_energy_cost"](spark, inputs)
    dedup_row_counts = collect_plan_metrics(
        priced_df, r"HashAggregate\(keys=\[[^\]]*usage_kwh", "numOutputRows"
    )
    assert 0 < max(dedup_row_counts) < len(hours) / 10
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert_same_rows(priced_df, QUERIES["subzone_energy_cost"](spark, inputs))


def test_settled_usage_shuffles_daily_rows_once_regardless_of_scan_size(
    spark, metered, as_on_a_cluster, configure
):
    configure(
        {
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1"
        }
    )
    (shuffle_row_count,) = collect_shuffle_row_counts(
        QUERIES["settled_usage"](spark, metered)
    )
    assert (
        shuffle_row_count
        < Inputs.from_folder(spark, metered).meter_readings.count() / 4
    )


def test_temporary_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as stack:
        with lend_settings(spark, {key: "4"}):
            stack.enter_context(lend_settings(spark, {key: "4"}))
        assert spark.conf.get(key, None) == "4"
    assert spark.conf.get(key, None) is None


def test_cost_breakdown_shuffles_at_daily_grain_with_many_accounts(
    spark, metered, as_on_a_cluster
):
    row_counts = collect_plan_metrics(
        QUERIES["utility_cost_breakdown"](spark, metered),
        "Exchange ",
        "shuffleRecordsWritten",
    )
    assert (
        0
        < sum(row_counts)
        < Inputs.from_folder(spark, metered).meter_readings.count() / 4
    )


def test_settled_usage_encodes_low_precision_readings_compactly_for_shuffle(
    spark, store, as_on_a_cluster, configure
):
    tables = make_worked_example()
    randrange = random.Random(0).randrange
    # Synthetic accounts of equal size, with readings to two decimal places.
    new_accounts = [
        row | {"account_id": f"{row['account_id']}-{n}"}
        for row in tables["accounts"]
        for n in range(50)
    ]
    tables["accounts"] += new_accounts
    tables["meter_readings"] += [
        make_reading(row["account_id"], MAY, hour, randrange(30_000) / 100)
        for row in new_accounts
        for hour in range(1, 25)
    ]
    input_dir = store(tables)
    settled_df = QUERIES["settled_usage"](spark, input_dir)
    (shuffle_bytes,) = collect_plan_metrics(
        settled_df, "Exchange .*lane.*REPARTITION", "shuffleBytesWritten"
    )
    assert shuffle_bytes < 4 * len(tables["meter_readings"])
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert_same_rows(settled_df, QUERIES["settled_usage"](spark, input_dir))


def test_fixed_point_encoding_applies_only_when_lossless(spark):
    encodable = [
        [0.1, 0.2, 0.3],
        [0.0001, None, 3.2767],
        [32.767, -32.767],
        [327.67, 0.07],
        [32767.0, -1.0],
        [None],
    ]
    unencodable = [
        [0.1, 0.1 + 0.2],
        [1.0, 1 / 3],
        [32.768],
        [-32.769, 1.0],
        [327.6, 0.001],
        [32768.0],
        [5e-324],
        [1e308],
    ]
    unencodable += [
        [1.0, float(non_finite), None] for non_finite in ("nan", "inf", "-inf")
    ]
    arrays_df = spark.createDataFrame(
        [(values,) for values in encodable + unencodable], "kwh array<double>"
    )
    encoded_df = gathering.encode_fixed_point(arrays_df, "kwh")
    assert [row.kwh is None for row in encoded_df.collect()] == [True] * len(
        encodable
    ) + [False] * len(unencodable)
    assert repr(gathering.decode_fixed_point(encoded_df, "kwh").collect()) == repr(
        arrays_df.collect()
    )


def test_cost_breakdown_does_not_split_low_volume_days_of_skewed_account(
    spark, metered, configure
):
    costs_df = QUERIES["utility_cost_breakdown"](spark, metered)
    (shuffle_row_count,) = collect_shuffle_row_counts(costs_df)
    assert (
        shuffle_row_count
        == Inputs.from_folder(spark, metered)
        .meter_readings.select(ACCOUNT_DAY)
        .distinct()
        .count()
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert_same_rows(costs_df, QUERIES["utility_cost_breakdown"](spark, metered))


def test_single_skewed_day_is_spread_across_partitions(spark, store, as_on_a_cluster):
    accounts_df = Inputs.from_folder(spark, store(make_worked_example())).accounts
    key_columns = {
        "account_id": F.lit("A1"),
        "reading_date": F.lit(MAY),
        "reading_hour": F.lit(1),
    }
    usage_df = spark.range(0, 8000, numPartitions=8).select(
        (F.col("id") % 4000 / 100).alias("usage_kwh")
    )
    deduplicated_df = usage.distinct_billable_usage(
        usage_df.withColumns(key_columns), accounts_df
    )
    assert dict(deduplicated_df.groupBy("copies").count().collect()) == {2: 4000}
    assert largest_partition_share(deduplicated_df) < 0.3
