"""Readers and writers: table scans, JDBC snapshots, CSV and text sinks,
append-if-absent and partition replacement."""

from lendbook.sources.tables import (SCHEMAS, TABLES, read_table, read_tables,
                                     register_views, schema_of, table_path)

__all__ = ["SCHEMAS", "TABLES", "read_table", "read_tables", "register_views",
           "schema_of", "table_path"]
