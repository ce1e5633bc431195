"""Sources: Parquet tables and streaming connectors."""

from logtide.sources.tables import read_table

__all__ = ["read_table"]
