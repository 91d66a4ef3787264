"""Readers of the landed statistics-service tables, CSV stage files and stored stages."""

from crosspanel.sources.store import BatchTable, StageStore, shared_dir
from crosspanel.sources.tables import Tables, read_table

__all__ = ["BatchTable", "StageStore", "Tables", "read_table", "shared_dir"]
