"""Table storage with atomic commits."""

from spokehouse.warehouse.parquet import ParquetFolders, Staged
from spokehouse.warehouse.store import Draft, Snapshot, Warehouse
from spokehouse.warehouse.tables import Table

__all__ = ["Draft", "ParquetFolders", "Snapshot", "Staged", "Table", "Warehouse"]
