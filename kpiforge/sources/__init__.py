"""Reading the shop's raw tables and writing report outputs."""

from kpiforge.sources.tables import SCHEMAS, read_declared, read_table, table_path

__all__ = ["SCHEMAS", "read_declared", "read_table", "table_path"]
