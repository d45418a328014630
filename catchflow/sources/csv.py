"""CSV extracts with a header row.

Every field is read as text and then cast by *name* to the declared schema: a
CSV schema given to Spark binds by position, which silently shifts values when
an extract reorders its columns.  Unknown extra columns are ignored; a missing
column is an error.  A quote inside a quoted field is written twice.

A quoted field may hold line breaks.  Whether a line break ends a record then
depends on all the text before it, so Spark's own reader takes such a file in
one task.  :func:`complete_records` keeps the file split: the quotes of each
part are counted first, and their running total tells for every part whether it
starts inside a field.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchflow.session import shared_folder
from catchflow.sources.ingest import normalize_catch, normalize_trade

QUOTE = '"'


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines in the order of each part of a file that one task reads: ``line, file, start``."""
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def _joined_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete records of each part, and the pieces of records that cross into another part.

    Reads (line, file, start, inside), where ``inside`` tells whether the part
    starts within a quoted field.  ``piece`` is null for a complete record, 0
    for the end of an earlier part's record, 1 for the start of one that goes
    on, and 2 if the whole part lies within one record.
    """
    part, open_lines, is_open, is_first = None, [], False, True

    def left_over() -> list[tuple]:
        """What remains open at the end of a part."""
        return [("\n".join(open_lines), *part, 2 if is_first else 1)] if open_lines else []

    for batch in batches:
        found = []
        odd = np.array(pc.count_substring(batch.column("line"), QUOTE)) % 2 == 1
        for line, file, start, inside, turns in zip(*(batch.column(c).to_pylist() for c in ("line", "file", "start", "inside")), odd.tolist()):
            if (file, start) != part:
                found += left_over()
                part, open_lines, is_open, is_first = (file, start), [], inside, inside
            was_open, is_open = is_open, is_open != turns
            if not was_open and not is_open:
                found.append((line, file, start, None))
                continue
            open_lines.append(line)
            if not is_open:
                found.append(("\n".join(open_lines), file, start, 0 if is_first else None))
                open_lines, is_first = [], False
        yield _as_batch(found)
    yield _as_batch(left_over())


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["record", "file", "start", "piece"])


def complete_records(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Records (``record, file, start``) put together from lines; line breaks inside quotes are kept.

    ``parts`` has the number of quotes of every part of every file, one row
    for each task that reads it.  Only records that cross from one part into
    another are shuffled, two pieces a part at most.
    """
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("quotes").over(earlier) % 2 == 1, F.lit(False))
    parts = parts.select(F.col("file").alias("_file"), F.col("start").alias("_start"), inside.alias("inside"))
    # A broadcast leaves the lines in their order.
    marked = lines.join(F.broadcast(parts), (F.col("file") == F.col("_file")) & (F.col("start") == F.col("_start"))).select(
        "line", "file", "start", "inside")
    rows = marked.mapInArrow(_joined_lines, "record string, file string, start long, piece int")
    # A record that crosses parts has one piece that starts it; those after it belong to it until the next start.
    order = Window.partitionBy("file").orderBy("start", "piece")
    number = F.count_if(F.col("piece") == 1).over(order)
    crossing = rows.where("piece is not null").withColumn("number", number).groupBy("file", "number").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "record"))), lambda x: x["record"]), "\n").alias("record"),
        F.min("start").alias("start"))
    return rows.where("piece is null").select("record", "file", "start").unionByName(crossing.select("record", "file", "start"))


def _read_text_csv(spark: SparkSession, path: str, trim: bool) -> DataFrame:
    options = {"header": "true", "inferSchema": "false", "mode": "FAILFAST", "escape": QUOTE, "multiLine": "false"}
    if trim:
        options |= {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}
    plain = spark.read.options(**options).csv(path)
    lines = _lines(spark, path)
    quotes = F.length("line") - F.length(F.replace("line", F.lit(QUOTE), F.lit("")))
    parts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"), F.count_if(quotes % 2 == 1).alias("broken"))
    shared_folder(spark)
    parts = parts.checkpoint()
    if not parts.where("broken > 0").head(1):
        return plain
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in plain.columns)
    # Every file of a folder starts with the same line.
    header = lines.first()["line"]
    records = complete_records(lines, parts).where((F.trim("record") != "") & (F.col("record") != header))
    parsed = F.from_csv("record", schema, {k: v for k, v in options.items() if k != "header"})
    return records.select(parsed.alias("fields")).select("fields.*")


def read_trade_csv(spark: SparkSession, path: str) -> DataFrame:
    """Trade estimates from CSV under the trade ingest rules."""
    return normalize_trade(_read_text_csv(spark, path, trim=False))


def read_production_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catch records from CSV under the production ingest rules (fields trimmed)."""
    return normalize_catch(_read_text_csv(spark, path, trim=True))
