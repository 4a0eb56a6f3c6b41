"""Load settlement input tables from a directory, a catalog or DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cache, cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.dates import in_months, month_of
from wattfold.operators.accounts import join_listed_months
from wattfold.operators.losses import special_loss_in
from wattfold.sources import assembly
from wattfold.sources.files import Folder
from wattfold.sources.schemas import RECORD_SCHEMAS, SCHEMAS, ddl
from wattfold.sources.workspace import materialize_as_table

TableLoader = Callable[[str], DataFrame]

RECORD_NAMES = tuple(RECORD_SCHEMAS)


class InputError(ValueError):
    """Raised when the input tables are not valid for settlement."""


def filter_to_months(df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Filter an hourly or monthly table to the given bill months. Other tables are returned unchanged.

    The predicates are pushed down to the scans and enable partition pruning on ``bill_month`` or
    ``reading_date``.
    """
    if "bill_month" in df.columns:
        df = df.where(F.col("bill_month").isin(list(months)))
    if "reading_date" in df.columns:
        df = df.where(in_months("reading_date", months))
    return df


class Inputs:
    """Lazily loaded input tables, exposed as attributes such as ``inputs.accounts``.

    ``load`` loads a table by name. ``inspect`` loads it with its stored schema, for cases where
    ``load`` applies a different one. ``records`` and ``months`` are set by :meth:`with_records` and :meth:`for_months`.
    ``paths`` holds the locations of tables that are read directly from files without transformation.
    """

    def __init__(
        self,
        load: TableLoader,
        inspect: TableLoader | None = None,
        records: Mapping[str, DataFrame] | None = None,
        months: Sequence[date] | None = None,
        paths: Mapping[str, str] | None = None,
    ):
        self._load = cache(load)
        self._inspect = inspect or self._load
        self.records = dict(records or {})
        self._months = months
        self.paths = dict(paths or {})
        self.shared_totals: dict[tuple[date, ...] | None, DataFrame] | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | PathLike) -> Inputs:
        """Create inputs from files or directories named ``<table>.parquet``, using the declared schemas."""
        paths = {name: f"{folder}/{name}.parquet" for name in SCHEMAS}
        return cls(
            lambda name: spark.read.schema(ddl(name)).parquet(paths[name]),
            lambda name: spark.read.parquet(paths[name]),
            paths=paths,
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> Inputs:
        """Create inputs from tables or views with matching names in the session catalog."""
        return cls(lambda name: spark.table(f"{database}.{name}" if database else name))

    def table(self, name: str) -> DataFrame:
        """Return a table with only its declared columns."""
        df = self._load(name)
        columns = list(SCHEMAS[name])
        return df if df.columns == columns else df.select(columns)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def accounts(self) -> DataFrame:
        """The accounts table, with ``active_months`` added if an ``active`` override is supplied."""
        if "active" not in self.records:
            return self.table("accounts")
        return join_listed_months(
            self.table("accounts"), self.records["active"], "active_months", "left"
        )

    @cached_property
    def account_factors(self) -> DataFrame:
        """The monthly factors, with special loss factors derived from the ``special_losses`` override if supplied."""
        stored_factors = self.table("account_factors")
        if "special_losses" not in self.records:
            return stored_factors
        reading_months = (
            self.meter_readings.select(month_of("reading_date")).dropna().distinct()
        )
        months = self._months or [month for (month,) in reading_months.collect()]
        derived_factors = special_loss_in(self.records["special_losses"], months)
        return materialize_as_table(
            assembly.account_factors(
                derived_factors, stored_factors.drop("special_loss_factor")
            )
        )

    def replace(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the named tables replaced by the given DataFrames."""
        if unknown := tables.keys() - SCHEMAS.keys():
            raise InputError(f"not input tables: {sorted(unknown)}")

        def wrap_loader(fallback: TableLoader) -> TableLoader:
            return lambda name: tables[name] if name in tables else fallback(name)

        paths = {name: path for name, path in self.paths.items() if name not in tables}
        return Inputs(
            wrap_loader(self._load),
            wrap_loader(self._inspect),
            self.records,
            self._months,
            paths,
        )

    def with_records(self, **records: DataFrame) -> Inputs:
        """Return a copy in which an organisation's records override the defaults for every job that uses it.

        * ``active`` (account_id, bill_month): defaults to accounts in service on any day of the month.
        * ``capacity_fractions`` (account_id, bill_month, capacity_fraction): defaults to days in
          service divided by days in the month. An account missing from the override is charged in full.
        * ``special_losses`` (same schema as ``special_loss_records``): defaults to the monthly factors in
          ``account_factors``. The surcharges in that table apply either way.
        * ``zone_totals`` (utility_id, zone_id, reading_date, reading_hour, optionally account_id,
          zone_total_kwh, ufe_mwh): defaults to the portfolio's own loss-adjusted usage.
        """
        if unknown := records.keys() - set(RECORD_NAMES):
            raise InputError(f"not kinds of records: {sorted(unknown)}")
        if self._months is not None:
            records = {
                name: filter_to_months(df, self._months) for name, df in records.items()
            }
        return Inputs(
            self._load, self._inspect, self.records | records, self._months, self.paths
        )

    def sharing_totals(self) -> Inputs:
        """Return a copy that caches totals, so consecutive jobs price and aggregate the same months only once.

        Inputs derived from the copy, with different tables or records, do not inherit the cache.
        """
        inputs = self.with_records()
        inputs.shared_totals = {}
        return inputs

    def for_months(self, months: Sequence[date]) -> Inputs:
        """Return a copy with every hourly and monthly table filtered to the given bill months."""
        filtered = Inputs(
            lambda name: filter_to_months(self._load(name), months),
            self._inspect,
            months=months,
        )
        return filtered.with_records(**self.records)

    def require_schemas(self, tables: Sequence[str]) -> None:
        """Raise :class:`InputError` if a declared column is missing or stored with a different type.

        Reading with a declared schema would otherwise fill a missing column with nulls.
        """
        # Schema inference runs a small Spark job per table, so inspect the tables concurrently.
        with ThreadPoolExecutor() as pool:
            dtypes_by_table = dict(
                zip(tables, pool.map(lambda name: self._inspect(name).dtypes, tables))
            )
        errors = []
        for name, dtypes in dtypes_by_table.items():
            actual_types = {column.lower(): dtype for column, dtype in dtypes}
            errors += [
                f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
                for column, expected_type in SCHEMAS[name].items()
                if actual_types.get(column) != expected_type
            ]
        if errors:
            raise InputError("; ".join(errors))


Source = str | PathLike | Inputs


def read_own_records(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read overrides stored as ``<name>.parquet``. Reject other entries so a typo cannot silently select a default."""
    names_by_file = {f"{name}.parquet": name for name in RECORD_NAMES}
    files = Folder(spark, str(folder)).names()
    if not files or not set(files) <= names_by_file.keys():
        raise InputError(
            f"{folder} should hold one or more of {list(names_by_file)} and nothing else, but holds {files}"
        )
    return {
        names_by_file[file]: spark.read.parquet(f"{folder}/{file}") for file in files
    }


def open_inputs(
    spark: SparkSession, source: Source, overrides_dir: str | None = None
) -> Inputs:
    """Open a directory of Parquet tables or existing :class:`Inputs`, applying any overrides in ``overrides_dir``."""
    inputs = source if isinstance(source, Inputs) else Inputs.from_folder(spark, source)
    return (
        inputs.with_records(**read_own_records(spark, overrides_dir))
        if overrides_dir
        else inputs
    )
