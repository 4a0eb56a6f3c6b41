"""Account lineage: group renumbered accounts at the same premises into sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators.components import connected_components
from wattfold.operators.joins import join_accounts, join_skewed
from wattfold.operators.sizing import fits_broadcast, materialized_fits_broadcast
from wattfold.sources.inputs import Source, open_inputs
from wattfold.sources.schemas import METER
from wattfold.sources.workspace import materialize


def account_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Map each account to its site, linking renumbered accounts to their history.

    A site is a connected component of accounts linked by shared meters. Its id is the minimum
    account id in the component, and its go-live date is the earliest among those accounts.
    """
    inputs = open_inputs(spark, source)
    accounts = inputs.accounts.select("account_id", "go_live_date")
    meters = materialize(inputs.meter_readings.select(METER).distinct())
    account_meters = join_accounts(meters, accounts, "semi")
    # Linking each account to the meter's minimum account id connects them all without generating every pair.
    min_accounts = account_meters.groupBy("meter_id").agg(
        F.min("account_id").alias("first_holder")
    )
    edges = join_skewed(
        account_meters,
        min_accounts,
        ["meter_id"],
        small=materialized_fits_broadcast(meters),
    )
    roots = connected_components(
        edges.select("account_id", "first_holder")
    ).withColumnRenamed("node", "account_id")

    account_sites = accounts.join(roots, "account_id", "left").withColumn(
        "site_id", F.coalesce("root", "account_id")
    )
    sites = account_sites.groupBy("site_id").agg(
        F.count("*").alias("site_accounts"),
        F.min("go_live_date").alias("site_go_live_date"),
    )
    joined = join_skewed(
        account_sites, sites, ["site_id"], small=fits_broadcast(accounts)
    )
    return joined.select("account_id", *sites.columns)
