"""Streaming ingest: each arriving file is ingested once, across restarts."""

from __future__ import annotations

import os
import uuid

from catchflow import schemas
from catchflow.session import shared_folder
from catchflow.sources import tables
from catchflow.streaming import ingest_new_trade
from matching import differences


def test_arriving_trade_files_are_ingested_once(spark, small_dir):
    root = os.path.join(shared_folder(spark), "tests", f"stream-{uuid.uuid4().hex[:8]}")
    landing, table, checkpoint = f"{root}/landing", f"{root}/trade", f"{root}/checkpoint"
    raw = spark.read.parquet(tables.table_path(small_dir, "trade_records"))
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    first.write.mode("append").parquet(landing)
    ingest_new_trade(spark, landing, table, checkpoint).awaitTermination()
    # A second delivery arrives; the restarted stream must add only it.
    second.write.mode("append").parquet(landing)
    ingest_new_trade(spark, landing, table, checkpoint).awaitTermination()
    stored = spark.read.schema(schemas.TRADE).parquet(table).select(*schemas.names(schemas.TRADE))
    expected = tables.read_trade(spark, small_dir)
    assert not differences([tuple(r) for r in stored.collect()], [tuple(r) for r in expected.collect()])
