"""Incremental ingestion of extracts that arrive as files over time."""

from catchflow.streaming.ingest import ingest_new_catch, ingest_new_trade

__all__ = ["ingest_new_catch", "ingest_new_trade"]
