"""Typed readers for the input tables and writers for the outputs."""

from clearway.sources.tables import (
    list_files,
    read_table,
    scan_manifest,
    scan_senders,
    scan_tariff,
    table_path,
)
from clearway.sources.sinks import write_dataset, write_partitioned, read_dataset

__all__ = [
    "list_files", "read_table", "scan_manifest", "scan_senders", "scan_tariff",
    "table_path", "write_dataset", "write_partitioned", "read_dataset",
]
