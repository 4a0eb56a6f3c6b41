"""Tests that compare the generic operators with brute-force results on skewed inputs."""

import random
from collections import Counter
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pytest import approx

from tests.comparing import assert_same_rows, largest_partition_share
from wattfold.operators import joins, sizing
from wattfold.operators.apportionment import split_in_whole_units, split_under_caps
from wattfold.operators.components import connected_components
from wattfold.operators.losses import derive_special_loss, special_loss_in
from wattfold.operators.ordering import with_row_number, with_rank, with_prefix_sums
from wattfold.operators.readings import extra_readings_per_day
from wattfold.operators.totals import with_group_totals
from wattfold.plans.settlement.stages import special_loss_derivation
from wattfold.sources.inputs import Inputs
from wattfold.sources.workspace import materialize

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def lopsided(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), rng.choice([5] * 9 + [*range(9)]), n)
        for n in range(900)
    ]
    return rows, spark.createDataFrame(rows, "key string, value int, id int")


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_matches_regular_join(spark, awkward, how):
    inputs = Inputs.from_folder(spark, awkward)
    result = joins.join_accounts(inputs.meter_readings, inputs.accounts, how)
    assert_same_rows(
        result, inputs.meter_readings.join(inputs.accounts, "account_id", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, awkward, configure):
    configure({"spark.sql.shuffle.partitions": "40"})
    inputs = Inputs.from_folder(spark, awkward)
    readings = materialize(inputs.meter_readings.repartition(20))
    assert largest_partition_share(readings.join(inputs.accounts, "account_id")) > 0.3
    assert (
        largest_partition_share(joins.join_accounts(readings, inputs.accounts)) < 0.12
    )
    assert (
        largest_partition_share(
            joins.join_accounts(readings, inputs.accounts, fold=DataFrame.distinct)
        )
        < 0.12
    )


def test_broadcasts_only_tables_of_known_small_size(
    spark, awkward, configure, monkeypatch
):
    inputs = Inputs.from_folder(spark, awkward)
    zones = inputs.zones
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "zone_id long"
    )
    assert sizing.broadcast_if_small(zones) is not zones
    assert sizing.broadcast_if_small(unknown_size_df) is unknown_size_df
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 10)
    assert sizing.broadcast_if_small(zones) is zones
    for threshold, expected in (
        ("1m", True),
        ("64KB", True),
        ("1k", False),
        ("100b", False),
        ("-1", False),
    ):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        assert sizing.fits_broadcast(inputs.accounts) == expected


@pytest.mark.parametrize("limit", [0, sizing.FEW_ROWS])
def test_group_totals_treat_null_as_a_group(lopsided, monkeypatch, limit):
    monkeypatch.setattr(sizing, "FEW_ROWS", limit)
    rows, df = lopsided
    group_sizes = Counter(key for key, _, _ in rows)
    result = with_group_totals(df, ["key"], size=F.lit(1)).collect()
    assert Counter(map(tuple, result)) == Counter(
        (*row, group_sizes[row[0]]) for row in rows
    )


def test_prefix_sums_continue_across_range_partitions(lopsided):
    rows, df = lopsided
    result = with_prefix_sums(df, ["key"], [F.desc("value"), "id"], before="value")
    expected = {
        n: sum(v for k, v, m in rows if k == key and (-v, m) < (-value, n))
        for key, value, n in rows
    }
    assert {row.id: row.before for row in result.collect()} == expected
    assert largest_partition_share(result.where(F.col("before") >= 0)) < 0.5


def test_row_number_is_global_without_group_keys(lopsided):
    rows, df = lopsided
    result = with_row_number(df, [], ["value", "id"], "position").collect()
    sorted_rows = sorted(rows, key=lambda row: row[1:])
    assert {row.id: row.position for row in result} == {
        row[2]: n for n, row in enumerate(sorted_rows, 1)
    }


def test_ties_share_a_rank(lopsided):
    rows, df = lopsided
    result = with_rank(df.dropna(), ["key"], "value", "rank").collect()
    expected = {
        n: 1 + sum(k == key and v > value for k, v, _ in rows)
        for key, value, n in rows
        if key
    }
    assert {row.id: row["rank"] for row in result} == expected


def test_integer_allocation_matches_exact_largest_remainder_method(spark):
    rng = random.Random(5)
    groups = {
        100: [1, 1, 1],
        -1001: [rng.randint(1, 9) for _ in range(300)],
        0: [4, 5],
        10**17 - 1: [2**62 + n for n in range(7)],
    }
    rows = [
        (amount, weight, n)
        for amount, weights in groups.items()
        for n, weight in enumerate(weights)
    ]
    df = spark.createDataFrame(rows, "amount long, weight long, id int")
    result = split_in_whole_units(
        df, ["amount"], amount="amount", weight="weight", tie_break="id", name="part"
    )
    allocations = {(row.amount, row.id): row.part for row in result.collect()}
    for amount, weights in groups.items():
        quotas = [Fraction(abs(amount) * weight, sum(weights)) for weight in weights]
        round_up_ids = sorted(range(len(quotas)), key=lambda n: -(quotas[n] % 1))[
            : abs(amount) - sum(map(int, quotas))
        ]
        expected = [
            (int(quota) + (n in round_up_ids)) * (-1 if amount < 0 else 1)
            for n, quota in enumerate(quotas)
        ]
        assert [allocations[amount, n] for n in range(len(weights))] == expected
        assert sum(expected) == amount


def redistribute_excess(amount, members):
    capped = {}
    while uncapped := {
        n: weight for n, (weight, _) in enumerate(members) if n not in capped
    }:
        shares = {
            n: (amount - sum(capped.values())) * weight / sum(uncapped.values())
            for n, weight in uncapped.items()
        }
        over_cap = {
            n: members[n][1]
            for n, share in shares.items()
            if members[n][1] is not None and share > members[n][1]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap
    return capped


def test_capped_allocation_matches_iterative_redistribution(spark):
    rng = random.Random(8)
    groups = {
        9000.0: [
            (rng.uniform(1, 9), rng.choice([None, *(rng.uniform(1, 50),) * 9]))
            for _ in range(300)
        ],
        500.0: [(1.0, 10.0), (2.0, 20.0)],
        30.0: [(1.0, 10.0), (2.0, 20.0)],
        29.0: [(5.0, 10.0), (2.0, 20.0)],
        7.0: [(1.0, None), (6.0, None)],
    }
    rows = [
        (amount, *member, n)
        for amount, members in groups.items()
        for n, member in enumerate(members)
    ]
    df = spark.createDataFrame(rows, "amount double, weight double, cap double, id int")
    allocations = split_under_caps(
        df,
        ["amount"],
        amount="amount",
        weight="weight",
        cap="cap",
        tie_break="id",
        name="part",
    ).collect()
    for amount, members in groups.items():
        assert {
            row.id: row.part for row in allocations if row.amount == amount
        } == approx(redistribute_excess(amount, members))


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_connected_components_on_path_star_and_cycle_graphs(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    ordered = list(range(100))
    shuffled = random.Random(2).sample(range(100, 300), 200)
    edges = [
        *zip(ordered, ordered[1:]),
        *zip(shuffled, shuffled[1:]),
        *((399, n) for n in range(300, 399)),
    ]
    edges += [(400, 401), (401, 402), (402, 400), (401, 400), (500, 500)]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    component_ranges = [(0, 100), (100, 300), (300, 400), (400, 403)]
    assert roots == {
        node: start for start, end in component_ranges for node in range(start + 1, end)
    }


def test_hours_with_bitmask_collisions_are_not_counted_as_duplicates(spark):
    hours = [1, 1, 65, -63, 63, 63, 63, 0, 64, -1]
    rows = [("a", 1, date(2014, 5, 1), hour) for hour in hours]
    df = spark.createDataFrame(
        rows, "account_id string, meter_id long, reading_date date, reading_hour int"
    )
    assert extra_readings_per_day(df).agg(F.sum("extra_readings")).first()[0] == 3


def test_special_loss_is_day_weighted_and_later_records_take_precedence(spark):
    records = [
        ("a", date(2012, 1, 22), date(2012, 2, 29), 1.31),
        ("a", date(2012, 1, 22), date(2012, 2, 29), 1.31),
        ("a", date(2012, 2, 20), date(2012, 2, 24), 1.02),
        ("b", date(2012, 2, 2), date(2012, 2, 1), 1.5),
        ("c", date(2012, 2, 1), date(2012, 2, 9), None),
    ]
    df = spark.createDataFrame(
        records, "account_id string, valid_from date, valid_to date, loss_factor double"
    )
    january, february, march = sorted(
        derive_special_loss(df, date(2012, 3, 5)).collect()
    )
    assert tuple(january)[2:] == approx((31, 10, 1.1))
    assert tuple(february)[2:] == approx((29, 29, (24 * 1.31 + 5 * 1.02) / 29))
    assert tuple(march)[2:] == (31, 0, 1)
    assert derive_special_loss(
        df, date(2012, 2, 1), since=date(2012, 2, 9)
    ).collect() == [february]
    assert special_loss_in(df, [date(2012, 2, 1), date(9999, 12, 1)]).collect() == [
        february
    ]

    open_ended = df.where("account_id = 'b'").withColumn(
        "valid_to", F.lit(None).cast("date")
    )
    assert sorted(
        row.covered_days
        for row in derive_special_loss(open_ended, date(2012, 3, 5)).collect()
    ) == [28, 31]


def test_loss_records_with_extreme_dates_do_not_affect_other_accounts(spark, awkward):
    inputs = Inputs.from_folder(spark, awkward)
    extreme_rows = [
        ("unknown", date.min, date.max, 1.5),
        ("big", date.min, date.max, 1.5),
        ("7", date.max, None, 1.5),
    ]
    records = inputs.special_loss_records.union(
        spark.createDataFrame(extreme_rows, inputs.special_loss_records.schema)
    )
    before, after = (
        special_loss_derivation(spark, s)
        for s in (inputs, inputs.replace(special_loss_records=records))
    )
    assert_same_rows(
        after.where("account_id != 'big'"), before.where("account_id != 'big'")
    )
    assert (
        after.where("account_id = 'big' AND covered_days = days_in_month").count()
        == 2013 * 12 + 5
    )
    assert special_loss_derivation(
        spark, inputs.replace(market_bills=inputs.market_bills.limit(0))
    ).isEmpty()
