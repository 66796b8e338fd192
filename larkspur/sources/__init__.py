"""Readers, writers and ingest jobs for the raw tables."""

from larkspur.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
