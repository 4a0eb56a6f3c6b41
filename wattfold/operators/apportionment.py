"""Weighted allocation with integer or cap constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.functions.numbers import or_zero
from wattfold.operators.ordering import with_row_number, with_prefix_sums
from wattfold.operators.totals import with_group_totals
from wattfold.sources.workspace import materialize


def split_in_whole_units(
    df: DataFrame,
    keys: Sequence[str],
    *,
    amount: str,
    weight: str,
    tie_break: str,
    name: str
) -> DataFrame:
    """Allocate each group's integer ``amount`` by positive integer weights, preserving the total.

    Uses the largest remainder method: each row gets the integer part of its quota, and leftover units go to
    the largest remainders. Quotas use 38-digit integers, so floating-point error cannot affect the ranking.
    """
    df = materialize(df)
    decimal_weight = F.col(weight).cast("decimal(19,0)")
    product = F.abs(amount).cast("decimal(18,0)") * decimal_weight
    quotas = with_group_totals(df, keys, total_weight=decimal_weight).withColumns(
        {
            "whole": F.call_function("div", product, F.col("total_weight")),
            "remainder": product % F.col("total_weight"),
        }
    )
    quotas = with_group_totals(quotas, keys, handed_out="whole")
    ranked = with_row_number(quotas, keys, [F.desc("remainder"), tie_break], "position")
    gets_extra_unit = F.col("position") <= F.abs(amount) - F.col("handed_out")
    allocation = (F.col("whole") + gets_extra_unit.cast("long")) * F.signum(
        amount
    ).cast("long")
    return ranked.select(*df.columns, allocation.alias(name))


def split_under_caps(
    df: DataFrame,
    keys: Sequence[str],
    *,
    amount: str,
    weight: str,
    cap: str,
    tie_break: str,
    name: str
) -> DataFrame:
    """Allocate each group's ``amount`` by positive weights, redistributing any excess over a cap to other rows.

    A null cap means no limit. If the caps sum to less than the amount, every row is allocated its cap.

    This is water-filling without iteration. As the common rate per unit of weight rises, rows reach
    their caps in order of ``cap / weight``. A row is capped if and only if the group's total
    allocation at that rate is still less than the amount.
    """
    df = materialize(df)
    cumulative = with_prefix_sums(
        with_group_totals(df, keys, total_weight=weight).withColumn(
            "cap_rate", F.col(cap) / F.col(weight)
        ),
        keys,
        [F.asc_nulls_last("cap_rate"), tie_break],
        caps_before=cap,
        weight_before=weight,
    )
    total_at_cap_rate = F.col("caps_before") + F.col("cap_rate") * (
        F.col("total_weight") - F.col("weight_before")
    )
    is_capped = F.coalesce(total_at_cap_rate < F.col(amount), F.lit(False))
    with_totals = with_group_totals(
        cumulative,
        keys,
        held_sum=F.when(is_capped, F.col(cap)),
        free_weight=F.when(~is_capped, F.col(weight)),
    )
    rate = (F.col(amount) - or_zero("held_sum")) / F.col("free_weight")
    return with_totals.select(
        *df.columns, F.least(cap, rate * F.col(weight)).alias(name)
    )
