"""Streaming jobs that price readings as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.functions.dates import month_of
from wattfold.operators.joins import prefilter_by_accounts
from wattfold.operators.losses import with_special_losses
from wattfold.operators.sizing import (
    materialize_if_large,
    broadcast_if_small,
    fits_broadcast,
)
from wattfold.operators.supply_cost import is_tariff_priced, price_at_utility_rates
from wattfold.operators.usage import READING_DEDUP_KEYS, billable_usage
from wattfold.rules import KWH_PER_MWH
from wattfold.sources.schemas import (
    ACCOUNT_DAY,
    ACCOUNT_MONTH,
    METER,
    METER_HOUR,
    ZONE_HOUR,
)
from wattfold.sources.workspace import materialize_as_table
from wattfold.streaming.jobs import StreamJob, add_to_totals
from wattfold.streaming.log import append_unseen_readings


class EnergyCostAccrual(StreamJob):
    """Accrue each account's monthly energy cost at utility rates, using the same operators as the report.

    Tariff pricing bills every reading, including duplicates. Day-ahead pricing bills only the first
    occurrence, deduplicating against a log of all distinct readings.
    """

    def apply(self, batch: DataFrame, label: str) -> None:
        inputs = self.inputs()
        log = self.table("distinct_readings")
        table = self.table("accrued_costs")
        if label in table:
            return
        if table.version and not log.version:
            raise FileNotFoundError(
                f"{self.folder} holds costs but no log of their readings; use a new folder"
            )
        readings = batch.select(READING_DEDUP_KEYS)
        append_unseen_readings(log, readings, ACCOUNT_DAY, label)
        billing_terms = inputs.accounts.drop("account_name", "agency_code")
        accounts = materialize_if_large(
            with_special_losses(billing_terms, inputs.account_factors)
        )
        tariff = prefilter_by_accounts(
            readings, accounts.where(is_tariff_priced())
        ).withColumn("first", F.lit(False))
        day_ahead = prefilter_by_accounts(
            log.added_by(label).select(READING_DEDUP_KEYS),
            accounts.where(~is_tariff_priced()),
        )
        usage = billable_usage(
            day_ahead.withColumn("first", F.lit(True)).unionByName(tariff), accounts
        )
        billable = usage.where(F.col("first") != is_tariff_priced()).withColumn(
            "copies", F.lit(1)
        )
        costs = (
            price_at_utility_rates(
                billable,
                inputs.utility_hourly_rates,
                inputs.day_ahead_prices,
                inputs.loss_factors,
            )
            .where("rated")
            .withColumn(
                "pricing", F.when(is_tariff_priced(), "tariff").otherwise("day_ahead")
            )
        )
        add_to_totals(
            table, costs, label, [*ACCOUNT_MONTH, "pricing"], energy_cost=F.sum
        )

    def result(self) -> DataFrame:
        return self.table("accrued_costs").read()


class PriceMatch(StreamJob):
    """Join billable readings to a stream of day-ahead prices, regardless of arrival order.

    An unbounded stream-stream join would keep every reading in state indefinitely. There is only one
    price per zone and hour, so this job buffers a reading only until that price arrives.
    """

    def prepare(self, readings: DataFrame, prices: DataFrame) -> DataFrame:
        return readings.withColumn("is_price", F.lit(False)).unionByName(
            prices.withColumn("is_price", F.lit(True)), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        prices = self.table("prices")
        priced = self.table("priced_readings")
        pending = self.table("waiting_readings")
        # Pending readings are committed last, so retrying an interrupted batch sees them unchanged.
        if label in pending:
            return
        batch = batch.withColumn("bill_month", month_of("reading_date"))
        months = pending.dates_in(batch)
        if label not in prices:
            prices.append(
                batch.where("is_price").select(
                    "bill_month", *ZONE_HOUR, "price_per_mwh"
                ),
                [label],
            )

        new_readings = batch.where(~F.col("is_price")).select(*METER_HOUR, "usage_kwh")
        accounts_with_zone = self.inputs().accounts.where(F.col("zone_id").isNotNull())
        accounts = materialize_if_large(
            accounts_with_zone.drop("account_name", "agency_code")
        )
        readings = billable_usage(new_readings, accounts).select(
            "bill_month", *METER, *ZONE_HOUR, "usage_kwh"
        )
        # The readings feed both the priced and pending tables. Materializing only pays off if it saves a shuffle.
        if not fits_broadcast(accounts):
            readings = materialize_as_table(readings)
        if pending.version:
            readings = readings.unionByName(pending.read(months))
        price_lookup = broadcast_if_small(prices.read(months).drop("bill_month"))
        if label not in priced:
            cost = F.col("usage_kwh") * F.col("price_per_mwh") / KWH_PER_MWH
            matched = readings.join(price_lookup, ZONE_HOUR)
            priced.append(
                matched.select(
                    *readings.columns, "price_per_mwh", cost.alias("energy_cost")
                ),
                [label],
            )
        pending.replace(readings.join(price_lookup, ZONE_HOUR, "anti"), months, [label])

    def result(self) -> DataFrame:
        return self.table("priced_readings").read().drop("bill_month")
