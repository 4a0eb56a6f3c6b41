"""Electricity settlement and cost allocation on PySpark."""

from wattfold.plans.settlement.run import Settlement
from wattfold.sources.inputs import Inputs
from wattfold.sources.tables import VersionedTable

__all__ = ["Inputs", "Settlement", "VersionedTable"]
