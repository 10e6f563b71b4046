"""Table sources and sinks: declared schemas, typed reads, typed and clustered writes."""

from quire.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
