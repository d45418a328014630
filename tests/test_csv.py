"""CSV extracts whose quoted fields hold line breaks, read in several tasks."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from catchflow import schemas
from catchflow.session import shared_folder
from catchflow.sources.csv import _lines, read_production_csv, read_trade_csv


@pytest.fixture
def small_parts(spark):
    """Lets tasks read a few hundred bytes each."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _write(spark, name: str, files: list[list[tuple]]) -> str:
    """Stores rows as CSV files with a header and returns their folder."""
    folder = os.path.join(shared_folder(spark), "tests", name)
    os.makedirs(folder)
    for number, rows in enumerate(files):
        text = io.StringIO()
        writer = csv.writer(text, lineterminator="\n")
        writer.writerow(schemas.names(schemas.CATCH))
        writer.writerows(rows)
        with open(f"{folder}/{number}.csv", "w", encoding="utf-8", newline="") as out:
            out.write(text.getvalue())
    return folder


def test_line_breaks_within_fields_keep_their_records_whole(spark, small_parts):
    # Zone labels made up for the test.
    draw = random.Random(1)
    labels = ["Peru", 'a "quoted" sea', "two\nlines", '"\n"', "x,\n\ny", "é\n" * 300 + "end", 'say ""\n', "High Seas", "\n".join('""a"b' * 9)]
    rows = [(i, 2010 + i % 9, "PER", "gadus morhua", draw.choice(labels), i / 4) for i in range(700)]
    path = _write(spark, "line_breaks", [rows[:400], rows[400:401], rows[401:]])
    assert _lines(spark, path).rdd.getNumPartitions() > 8
    got = read_production_csv(spark, path)
    assert got.rdd.getNumPartitions() > 4
    assert sorted(map(tuple, got.collect())) == [(*r[:4], r[4].strip(), r[5]) for r in rows]


def test_extracts_without_line_breaks_use_the_plain_reader(spark, small_parts):
    rows = [(i, 2015, "PER", "gadus morhua", 'a "b", c', 1.0) for i in range(50)]
    got = read_production_csv(spark, _write(spark, "no_line_breaks", [rows]))
    assert sorted(map(tuple, got.collect())) == rows
    assert "MapInArrow" not in got._jdf.queryExecution().toString()


def test_missing_columns_are_refused(spark):
    path = _write(spark, "wrong_columns", [[(1, 2015, "PER", "a", "b\nc", 1.0)]])
    with pytest.raises(Exception, match="exporter_iso3c|source_country_iso3c|hs6"):
        read_trade_csv(spark, path).collect()
