"""Readers and writers for the seven raw billing exports and the built tables."""

from cyclebook.sources.schemas import RAW_SCHEMAS, TABLE_NAMES
from cyclebook.sources.tables import RawTables, read_raw_tables

__all__ = ["RAW_SCHEMAS", "TABLE_NAMES", "RawTables", "read_raw_tables"]
