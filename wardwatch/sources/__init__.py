"""Reading the source tables with declared schemas."""

from wardwatch.sources.tables import (
    SchemaMismatchError,
    Tables,
    check_schema,
    read_table,
    table_row_counts,
)
from wardwatch.sources.jdbc import database_tables, read_jdbc_table
from wardwatch.sources.params import query_with_params
from wardwatch.sources.views import register_jobs, register_tables

__all__ = [
    "SchemaMismatchError",
    "Tables",
    "check_schema",
    "read_table",
    "table_row_counts",
    "database_tables",
    "read_jdbc_table",
    "query_with_params",
    "register_jobs",
    "register_tables",
]
