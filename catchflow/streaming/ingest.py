"""Ingest newly arriving catch and trade extract files with Structured Streaming.

The batch ingest jobs reload a whole extract.  When extracts are delivered as
a growing folder of Parquet files, these streams apply the same ingest rules
to each new file exactly once and append the rows to the stored raw tables
(trade partitioned by year).  The file sink records committed batches in its
own log under the table folder and the stream's progress under
``checkpoint``, so a stream stopped at any point resumes without losing or
doubling rows.  ``available_now`` processes what has arrived and stops, which
suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from catchflow import schemas
from catchflow.sources.ingest import normalize_catch, normalize_trade


def _start(df, table_path: str, checkpoint: str, partition_by: list[str], available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_new_trade(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                     available_now: bool = True, max_files_per_batch: int = 1000) -> StreamingQuery:
    """Append trade extract files arriving in ``landing_dir`` to a year-partitioned table."""
    stream = (
        spark.readStream.schema(schemas.TRADE)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(landing_dir)
    )
    return _start(normalize_trade(stream), table_path, checkpoint, ["year"], available_now)


def ingest_new_catch(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                     available_now: bool = True, max_files_per_batch: int = 1000) -> StreamingQuery:
    """Append catch extract files arriving in ``landing_dir`` to the raw catch table."""
    stream = (
        spark.readStream.schema(schemas.CATCH)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(landing_dir)
    )
    return _start(normalize_catch(stream), table_path, checkpoint, [], available_now)
