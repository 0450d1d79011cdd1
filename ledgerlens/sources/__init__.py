"""Sources and sinks: declared schemas, table binding, JDBC ingest, report files, curated tables."""

from ledgerlens.sources.schema import CODE_COLUMNS, SCHEMAS, TABLE_NAMES
from ledgerlens.sources.tables import SalesTables, conform, load_tables, read_table

__all__ = ["CODE_COLUMNS", "SCHEMAS", "TABLE_NAMES", "SalesTables", "conform", "load_tables", "read_table"]
