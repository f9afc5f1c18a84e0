"""Reading and writing tables: parquet files, a catalog-backed table store, JDBC, seeds, exports."""

from sparkmart.sources.tables import read_table, table_schema

__all__ = ["read_table", "table_schema"]
