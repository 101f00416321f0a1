"""Readers with fixed schemas and atomic, partition-aware writers."""

from kirana.sources.tables import SCHEMAS, Tables, read_table
from kirana.sources.writers import replace_table, write_partitioned

__all__ = ["SCHEMAS", "Tables", "read_table", "replace_table", "write_partitioned"]
