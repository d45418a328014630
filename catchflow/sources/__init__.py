"""Readers for the catch, trade and lookup extracts.

Every reader declares its schema and binds columns by name, then applies the
ingest rules of its table (see :mod:`catchflow.sources.ingest`).
"""

from catchflow.sources.ingest import normalize_catch, normalize_trade
from catchflow.sources.tables import (
    read_catch,
    read_countries,
    read_species,
    read_taxa,
    read_trade,
    table_path,
)

__all__ = [
    "normalize_catch",
    "normalize_trade",
    "read_catch",
    "read_countries",
    "read_species",
    "read_taxa",
    "read_trade",
    "table_path",
]
