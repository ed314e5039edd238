"""Readers of the landed tables and writers of the stores, with fixed schemas."""

from rangebreak.sources.schemas import SCHEMAS
from rangebreak.sources.tables import read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
