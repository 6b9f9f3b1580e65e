"""Readers for the stored tables and parsers for landed API payloads."""

from zonecast.sources.tables import SCHEMAS, read_table, read_optional_table

__all__ = ["SCHEMAS", "read_table", "read_optional_table"]
