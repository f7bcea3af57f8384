"""Readers for the raw shop datasets and the file sinks the jobs write."""

from basketry.sources.tables import ShopTables, read_dataset, read_json_records

__all__ = [
    "ShopTables",
    "read_dataset",
    "read_json_records",
]
