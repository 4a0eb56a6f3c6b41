"""The settlement pipeline: composes the operators from the input tables to the three reports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.dates import shift_month
from wattfold.functions.numbers import (
    sum_non_null,
    coalesce_to_one,
    or_zero,
    safe_divide,
)
from wattfold.operators import (
    accounts,
    allocation,
    capacity,
    losses,
    market_cost,
    supply_cost,
    ufe,
    usage,
)
from wattfold.operators.bills import energy_lines
from wattfold.operators.crowds import HeavyKeySketch
from wattfold.operators.gathering import aggregate_by_keys
from wattfold.operators.joins import (
    Aggregator,
    HeavyKeyFinder,
    make_heavy_account_finder,
    join_accounts,
    prefilter_by_accounts,
)
from wattfold.operators.sizing import materialize_if_large, broadcast_if_small
from wattfold.operators.totals import group_totals
from wattfold.rules import INITIAL_BILL, TRUE_UP_BILL
from wattfold.session import HOURLY_JOIN_SETTINGS, lend_settings
from wattfold.sources.inputs import Inputs, Source, open_inputs
from wattfold.sources.schemas import (
    ACCOUNT_DAY,
    ACCOUNT_HOUR,
    ACCOUNT_MONTH,
    ZONE_MONTH,
)
from wattfold.sources.workspace import materialize_as_table

INITIAL_COLUMNS = (
    "bill_month iso_zone utility_id account_name agency_code account_id zone_id usage_kwh cohort capacity_kw "
    "capacity_fraction capacity_group zone_energy_bill zone_usage_kwh zone_share total_usage_kwh usage_share "
    "ancillary_pool adjustment_pool capacity_pool_1 capacity_pool_2 capacity_pool ancillary_cost capacity_share "
    "adjustment_cost initial_settlement"
).split()

TRUE_UP_COLUMNS = (
    "bill_month zone_id account_name account_id usage_mwh usage_share energy_cost capacity_kw ancillary_cost "
    "adjustment_cost initial_adjustment_cost capacity_cost zone_usage_mwh zone_energy_cost initial_energy_cost "
    "zone_energy_bill capacity_group capacity_share residual_cost"
).split()

# The charges an account pays in the true-up. initial_adjustment_cost is informational only.
TRUE_UP_CHARGES = [
    "energy_cost",
    "residual_cost",
    "ancillary_cost",
    "adjustment_cost",
    "capacity_cost",
]


def true_up_amount() -> Column:
    """Return the sum of a true-up row's charges, or null if all of them are null."""
    return sum_non_null(*TRUE_UP_CHARGES)


def collect_bill_months(df: DataFrame) -> list[date]:
    """Return the distinct bill months in ascending order. There are few enough to collect to the driver."""
    return sorted(month for (month,) in df.select("bill_month").distinct().collect())


class Settlement:
    """The settlement pipeline for a set of months, with each stage exposed as a lazily built DataFrame.

    All joins and aggregations are keyed by ``bill_month``, so settling many months in one pass gives the
    same result as settling them one at a time. Without ``months``, the hourly stages cover all readings
    and the others cover all billed months. ``inputs`` holds the tables filtered to those months, and
    ``history`` holds the unfiltered tables.

    Caller-supplied records can be attached to the inputs or passed as ``records``; see :meth:`Inputs.with_records`.
    """

    def __init__(
        self, inputs: Inputs, months: Iterable[date] | None = None, **records: DataFrame
    ):
        self.history = inputs.with_records(**records)
        self._months = (
            None
            if months is None
            else sorted({month.replace(day=1) for month in months})
        )
        self.inputs = (
            self.history if months is None else self.history.for_months(self._months)
        )
        self.capacity_fractions = self.inputs.records.get("capacity_fractions")
        self._known_totals = (
            {} if records or inputs.shared_totals is None else inputs.shared_totals
        )

    @classmethod
    def of_all_months(cls, spark: SparkSession, source: Source) -> Settlement:
        """Create a settlement for all months in a directory or :class:`Inputs`."""
        return cls(open_inputs(spark, source))

    @classmethod
    def of_month(
        cls, spark: SparkSession, source: Source, *, year: int, month: int
    ) -> Settlement:
        """Create a settlement for one month in a directory or :class:`Inputs`."""
        return cls(open_inputs(spark, source), [date(year, month, 1)])

    @classmethod
    def of_utilities(
        cls, spark: SparkSession, source: Source, utility_ids: list[int]
    ) -> Settlement:
        """Create a settlement for all months, filtered to the given utilities' accounts.

        Only suitable for stages that never combine data across utilities.
        """
        inputs = open_inputs(spark, source)
        selected = inputs.accounts.where(F.col("utility_id").isin(utility_ids))
        return cls(
            inputs.replace(
                accounts=selected,
                meter_readings=prefilter_by_accounts(inputs.meter_readings, selected),
            )
        )

    @cached_property
    def months(self) -> list[date]:
        """The bill months being settled."""
        return (
            collect_bill_months(self.inputs.market_bills)
            if self._months is None
            else self._months
        )

    @cached_property
    def rate_terms(self) -> DataFrame:
        """The account attributes required by the hourly stages, including special losses."""
        account_attributes = self.inputs.accounts.drop("account_name", "agency_code")
        return materialize_if_large(
            losses.with_special_losses(account_attributes, self.inputs.account_factors)
        )

    @cached_property
    def _crowds(self) -> HeavyKeySketch:
        return usage.sketch_heavy_reading_keys(self.inputs.meter_readings)

    @cached_property
    def _heavy_peak_holders(self) -> HeavyKeyFinder:
        return make_heavy_account_finder(self.inputs.peaks)

    def _with_peaks(
        self, accounts_df: DataFrame, aggregator: Aggregator | None = None
    ) -> DataFrame:
        return join_accounts(
            self.inputs.peaks,
            accounts_df,
            fold=aggregator,
            find_heavy=self._heavy_peak_holders,
        )

    def _keep_active(self, account_months: DataFrame) -> DataFrame:
        active = accounts.filter_active(account_months)
        if self.capacity_fractions is None:
            return active
        return (
            active.drop("capacity_fraction")
            .join(
                self.capacity_fractions.select(*ACCOUNT_MONTH, "capacity_fraction"),
                ACCOUNT_MONTH,
                "left",
            )
            .withColumn("capacity_fraction", coalesce_to_one("capacity_fraction"))
        )

    @cached_property
    def active(self) -> DataFrame:
        """The active accounts for each month."""
        return self._keep_active(
            accounts.in_each_month(self.inputs.accounts, self.months)
        )

    @cached_property
    def estimates(self) -> DataFrame:
        """Active accounts with usage estimated from the same month of the prior year."""
        prior_year = self.history.for_months(
            [shift_month(month, -12) for month in self.months]
        )
        cohorts = accounts.classify_cohorts(self.active)
        return accounts.estimate_usage(
            cohorts, prior_year.meter_readings, prior_year.comparison_values
        )

    def billed_peaks(
        self, bounds: tuple[date, date] | None = None, *, distinct: bool = False
    ) -> DataFrame:
        """Return the active accounts' peaks for each month's capability year, or for ``bounds`` if given."""
        account_peaks = self._with_peaks(
            self.inputs.accounts, capacity.distinct_peaks if distinct else None
        )
        return capacity.filter_billed_peaks(
            self._keep_active(accounts.in_each_month(account_peaks, self.months)),
            bounds,
        )

    @cached_property
    def prorated_capacity(self) -> DataFrame:
        """The deduplicated, prorated peaks of each active account."""
        return capacity.prorate_capacity(self.billed_peaks(distinct=True))

    @cached_property
    def account_capacity(self) -> DataFrame:
        """Prorated capacity summed per account and month."""
        keys = [*ACCOUNT_MONTH, "utility_id", "capacity_group"]
        return group_totals(self.prorated_capacity, keys, capacity_kw="capacity_kw")

    @cached_property
    def capacity_charges(self) -> DataFrame:
        """The utility's charge for each peak, including duplicates, for account-months with a comparison row."""
        compared_accounts = accounts.join_listed_months(
            self.inputs.accounts, self.inputs.comparison_values, "compared_months"
        )
        account_peaks = self._with_peaks(compared_accounts).withColumn(
            "bill_month", F.explode("compared_months")
        )
        billed_peaks = capacity.filter_billed_peaks(self._keep_active(account_peaks))
        return capacity.charge_capacity(billed_peaks, self.inputs.utility_monthly_rates)

    @cached_property
    def billable(self) -> DataFrame:
        """All billable readings, joined to their account's rate terms."""
        return usage.billable_usage(
            self.inputs.meter_readings, self.rate_terms, self._crowds
        )

    @cached_property
    def distinct_billable(self) -> DataFrame:
        """Deduplicated billable readings, with their account's special losses."""
        return usage.distinct_billable_usage(
            self.inputs.meter_readings, self.rate_terms, self._crowds
        )

    def store_hours(self) -> Settlement:
        """Eagerly materialize :attr:`distinct_billable` so that downstream jobs do not each shuffle the readings."""
        self.distinct_billable = materialize_as_table(
            self.distinct_billable.drop("active_months")
        )
        return self

    @cached_property
    def adjusted(self) -> DataFrame:
        """Hourly usage adjusted for special and standard losses."""
        hourly_usage = losses.apply_special_loss(self.distinct_billable.drop("copies"))
        return losses.apply_standard_loss(hourly_usage, self.inputs.loss_factors)

    @cached_property
    def zone_totals(self) -> DataFrame:
        """The hourly zone totals used to allocate unaccounted-for energy."""
        if "zone_totals" in self.inputs.records:
            return ufe.distinct_zone_totals(
                self.inputs.records["zone_totals"], self.adjusted
            )
        prices = self.inputs.subzone_prices
        return broadcast_if_small(
            ufe.zone_hourly_totals(self.adjusted, prices), bounded_by=prices
        )

    @cached_property
    def settling(self) -> DataFrame:
        """All loss-adjusted hourly rows, with ``settled_kwh`` and a ``settles`` flag set where a method applies."""
        return ufe.with_settled_kwh(
            self.adjusted,
            self.inputs.utility_monthly_rates,
            self.zone_totals,
            self._crowds,
        )

    @cached_property
    def settled(self) -> DataFrame:
        """Hourly usage including losses and unaccounted-for energy, computed in one pass over all utilities."""
        return self.settling.where("settles").drop("settles")

    def months_settled_with(self, zone_totals: DataFrame) -> DataFrame:
        """Return monthly settled usage per account, allocating unaccounted-for energy by external zone totals.

        ``zone_totals`` has one row per utility, zone and hour, or one per account and hour; duplicates
        count once. ``pair_count`` is the number of hourly rows that matched a total.
        """
        return ufe.settled_months(
            self.adjusted,
            ufe.distinct_zone_totals(zone_totals, self.adjusted),
            self._crowds,
        )

    @cached_property
    def priced(self) -> DataFrame:
        """Settled hourly usage priced at the market subzone price."""
        return market_cost.price_settled_usage(self.settled, self.inputs.subzone_prices)

    @cached_property
    def hourly_costs(self) -> DataFrame:
        """The ``cost`` of priced usage, summed per account and hour."""
        keys = ["bill_month", *ACCOUNT_HOUR]
        sum_costs = partial(group_totals, keys=keys, cost="hour_cost")
        return aggregate_by_keys(
            self.priced.select(*keys, "hour_cost"), ACCOUNT_DAY, sum_costs, self._crowds
        )

    @cached_property
    def account_totals(self) -> DataFrame:
        """Priced usage summed per account and month, materialized so later stages do not recompute hourly rows."""
        cache_key = None if self._months is None else tuple(self._months)
        if cache_key not in self._known_totals:
            with lend_settings(self.priced.sparkSession, HOURLY_JOIN_SETTINGS):
                self._known_totals[cache_key] = materialize_as_table(
                    market_cost.total_by_account(self.priced)
                )
        return self._known_totals[cache_key]

    @cached_property
    def usage_summary(self) -> DataFrame:
        """Account totals with each account's share of portfolio usage."""
        return market_cost.with_usage_share(self.account_totals)

    @cached_property
    def supply_costs(self) -> DataFrame:
        """Monthly cost per account at utility rates, broken down by component."""
        inputs = self.inputs
        usage_costs = supply_cost.usage_costs(
            self.distinct_billable,
            inputs.utility_hourly_rates,
            inputs.day_ahead_prices,
            inputs.loss_factors,
            inputs.utility_monthly_rates,
        )
        components = supply_cost.total_cost_components(
            usage_costs, self.capacity_charges
        )
        return supply_cost.apply_surcharge(components, inputs.account_factors)

    @cached_property
    def initial_settlement(self) -> DataFrame:
        """The initial bill, allocated by prior-year usage and peak capacity.

        Usage shares cover the accounts that have an estimate, capacity and a billed zone. Accounts
        whose zone is missing from ``zones`` are dropped after that, before capacity is allocated. A missing
        adjustment is reported as 0 but leaves the total null, so that an incomplete bill is never charged.
        """
        bills = self.inputs.market_bills
        distinct_capacity = self.prorated_capacity.select(
            *ACCOUNT_MONTH, "capacity_group", "capacity_kw"
        ).distinct()
        eligible_accounts = materialize_as_table(
            self.estimates.join(distinct_capacity, ACCOUNT_MONTH).join(
                energy_lines(bills, INITIAL_BILL), ZONE_MONTH, "semi"
            )
        )
        # Safe to broadcast: one row per month.
        portfolio_totals = F.broadcast(
            group_totals(eligible_accounts, ["bill_month"], total_usage_kwh="usage_kwh")
        )
        with_zones = eligible_accounts.join(
            broadcast_if_small(self.inputs.zones), "zone_id"
        )
        allocated = allocation.allocate_capacity_pools(
            allocation.with_pools(with_zones, bills, INITIAL_BILL)
        )
        usage_share = safe_divide("usage_kwh", "total_usage_kwh")
        ancillary = usage_share * F.col("ancillary_pool")
        adjustment = usage_share * F.col("adjustment_pool")
        return (
            allocation.allocate_zone_energy(allocated, bills)
            .join(portfolio_totals, "bill_month")
            .withColumns(
                {
                    "usage_share": usage_share,
                    "ancillary_cost": ancillary,
                    "adjustment_cost": usage_share * or_zero("adjustment_pool"),
                    "initial_settlement": F.col("energy_cost")
                    + ancillary
                    + adjustment
                    + F.col("capacity_cost"),
                }
            )
            .select(INITIAL_COLUMNS)
        )

    @cached_property
    def true_up_settlement(self) -> DataFrame:
        """The true-up bill, allocated by actual hourly usage and peak capacity.

        Usage shares cover every priced account and are not rescaled when accounts without
        capacity, a comparison row or a billed zone are dropped. Zone and capacity totals cover the
        remaining accounts.
        """
        bills = self.inputs.market_bills
        eligible_accounts = materialize_as_table(
            self.usage_summary.join(
                energy_lines(bills, TRUE_UP_BILL), ZONE_MONTH, "semi"
            )
            .join(self.prorated_capacity, ACCOUNT_MONTH)
            .join(
                self.inputs.comparison_values.drop("original_usage_kwh"), ACCOUNT_MONTH
            )
            .transform(allocation.allocate_usage_pools, bills)
        )
        allocated = allocation.distribute_zone_residual(
            allocation.allocate_capacity_pools(eligible_accounts), bills
        )
        return self.with_account(allocated, "account_name").select(TRUE_UP_COLUMNS)

    @cached_property
    def utility_cost(self) -> DataFrame:
        """Monthly cost per account at utility rates, for accounts whose zone is in ``zones``."""
        return (
            self.with_account(self.supply_costs, "zone_id", "account_name")
            .join(broadcast_if_small(self.inputs.zones), "zone_id")
            .withColumnRenamed("total_cost", "cost")
            .select(
                "bill_month",
                "iso_zone",
                "zone_id",
                "account_id",
                "account_name",
                "cost",
            )
        )

    def with_account(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join columns from ``accounts`` onto a DataFrame that is already aggregated to account level."""
        return df.join(
            self.inputs.accounts.select("account_id", *columns), "account_id"
        )
