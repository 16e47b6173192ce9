"""Table sources and sinks: declared warehouse schemas, Parquet, catalog tables, CSV and JDBC."""

from rebuy.sources.catalog import CatalogTables, MissingTableError
from rebuy.sources.files import csv_sink, csv_source, jdbc_source
from rebuy.sources.schemas import TABLE_SCHEMAS
from rebuy.sources.warehouse import MissingColumnError, Warehouse, read_table

__all__ = [
    "TABLE_SCHEMAS",
    "CatalogTables",
    "MissingColumnError",
    "MissingTableError",
    "Warehouse",
    "csv_sink",
    "csv_source",
    "jdbc_source",
    "read_table",
]
