"""Table sources and sinks."""

from sylva.sources.tables import SCHEMAS, SchemaMismatch, check_schema, read_table, table_path

__all__ = ["SCHEMAS", "SchemaMismatch", "check_schema", "read_table", "table_path"]
