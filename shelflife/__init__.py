"""Spark data retention jobs for a utility billing database."""

from shelflife.policy import Policy
from shelflife.sources.tables import Export
from shelflife.sources.warehouse import Warehouse

__all__ = ["Export", "Policy", "Warehouse"]
