"""Stored stage tables: year replacement, round trips and CSV extracts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from catchflow import schemas
from catchflow.plans import jobs
from catchflow.plans.sinks import read_stored, write_by_year
from catchflow.session import shared_folder
from catchflow.sources import tables
from catchflow.sources.csv import read_production_csv, read_trade_csv
from matching import differences


def _scratch(spark, name):
    return os.path.join(shared_folder(spark), "tests", name)


def test_rerun_of_some_years_replaces_only_those(spark):
    path = _scratch(spark, "by_year")
    first = spark.createDataFrame([(2018, 1.0), (2019, 2.0), (2020, 3.0)], "year int, v double")
    write_by_year(first, path)
    again = spark.createDataFrame([(2019, 20.0), (2019, 21.0), (2020, 99.0)], "year int, v double")
    write_by_year(again, path, years=[2019])
    got = sorted((r.year, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(2018, 1.0), (2019, 20.0), (2019, 21.0), (2020, 3.0)]


def test_stored_allocation_round_trips(spark, small_dir):
    stored = jobs.allocate_trade(spark, small_dir, output_dir=_scratch(spark, "alloc"))
    direct = jobs.Pipeline(spark, small_dir).allocated
    assert stored.columns == schemas.names(schemas.ALLOCATED_TRADE)
    assert not differences([tuple(r) for r in stored.collect()], [tuple(r) for r in direct.collect()])


def test_rerun_of_one_year_keeps_the_rest(spark, small_dir):
    out = _scratch(spark, "alloc_years")
    jobs.allocate_trade(spark, small_dir, output_dir=out)
    before = jobs.allocate_trade(spark, small_dir, output_dir=out, years=[2019]).collect()
    full = jobs.Pipeline(spark, small_dir).allocated.collect()
    assert not differences([tuple(r) for r in before], [tuple(r) for r in full])


def test_csv_extracts_bind_by_name(spark, small_dir):
    catch = tables.read_catch(spark, small_dir)
    trade = tables.read_trade(spark, small_dir)
    catch_csv = _scratch(spark, "catch_csv")
    trade_csv = _scratch(spark, "trade_csv")
    # Columns written in reverse order: the reader must bind them by name.
    catch.select(*reversed(catch.columns)).write.mode("overwrite").option("header", True).csv(catch_csv)
    trade.select(*reversed(trade.columns)).write.mode("overwrite").option("header", True).csv(trade_csv)
    back_catch = read_production_csv(spark, catch_csv)
    back_trade = read_trade_csv(spark, trade_csv)
    assert back_catch.columns == catch.columns and back_trade.columns == trade.columns
    assert not differences([tuple(r) for r in back_catch.collect()], [tuple(r) for r in catch.collect()])
    assert not differences([tuple(r) for r in back_trade.collect()], [tuple(r) for r in trade.collect()])


def test_ingest_normalises_text(spark):
    path = _scratch(spark, "dirty_catch")
    # Made-up dirty rows: padded text, empty text and the literal NA.
    rows = [(1, 2019, " CHN ", "  gadus morhua", " Peru (mainland) ", 1.0), (2, None, "NA", "", "  NA ", None)]
    spark.createDataFrame(rows, schemas.CATCH).write.mode("overwrite").parquet(f"{path}/catch_records.parquet")
    got = sorted(tuple(r) for r in tables.read_catch(spark, path).collect())
    assert got[0] == (1, 2019, "CHN", "gadus morhua", "Peru (mainland)", 1.0)
    assert got[1] == (2, None, None, None, None, None)


def test_stored_tables_read_back_with_declared_schema(spark, small_dir):
    stored = jobs.clean_production(spark, small_dir, output_dir=_scratch(spark, "clean"))
    assert stored.schema == read_stored(spark, _scratch(spark, "clean") + "/clean_production",
                                        schemas.CLEAN_PRODUCTION).schema
    assert 0 < stored.count() == jobs.Pipeline(spark, small_dir).clean.count()


def test_rerun_empties_a_year_without_rows(spark):
    path = _scratch(spark, "emptied")
    rows = spark.createDataFrame([(2018, 1.0), (2019, 2.0), (2020, 3.0)], "year int, live_weight_t double")
    write_by_year(rows, path)
    write_by_year(rows.where("year != 2019"), path, years=[2019, 2020])
    assert sorted(r.year for r in spark.read.schema(rows.schema).parquet(path).collect()) == [2018, 2020]


def test_many_tasks_write_few_files_per_year(spark):
    path = _scratch(spark, "few_files")
    write_by_year(spark.range(2000).selectExpr("int(2010 + id % 5) AS year", "id").repartition(16), path)
    files = spark.read.parquet(path).selectExpr("_metadata.file_path AS f", "year").distinct()
    assert files.count() <= 10


def test_rows_are_not_sorted_to_be_stored_by_year(spark):
    path = _scratch(spark, "unsorted")
    rows = spark.range(0, 1000, 1, 2).selectExpr("int(2010 + id % 5) AS year", "id")
    write_by_year(rows, path, gathered=True)
    assert spark.read.parquet(path).count() == 1000
    spark.sql(f"CREATE TABLE stored_unsorted (id BIGINT, year INT) USING parquet PARTITIONED BY (year) LOCATION '{path}'")
    plan = spark.sql("EXPLAIN INSERT INTO stored_unsorted SELECT id, int(id % 5) FROM range(9)").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan


def test_repeated_runs_of_zones_take_little_space(spark):
    # As allocated trade in the order of its keys: every record repeats the zones and shares of its key.
    rows = spark.range(0, 300_000, 1, 1).selectExpr(
        "2019 AS year", "'Z' || pmod(hash(id % 60, id div 6000), 150) AS zone",
        "pmod(xxhash64(id % 60, id div 6000), 1000003) / 1000003 AS share")
    paths = _scratch(spark, "compact"), _scratch(spark, "plain")
    write_by_year(rows, paths[0], gathered=True)
    rows.write.mode("overwrite").partitionBy("year").option("compression", "snappy").parquet(paths[1])
    size = [spark.read.format("binaryFile").load(f"{p}/year=2019").agg(F.sum("length")).first()[0] for p in paths]
    assert size[0] < 0.6 * size[1]


def test_csv_with_missing_numbers_quotes_and_other_column_order(spark):
    # Made-up extract as a statistics package writes it: NA for missing, quotes doubled inside quotes.
    path = _scratch(spark, "extract.csv")
    lines = ['"sciname","year","live_weight_t","eez","country_iso3_alpha","record_id"',
             '"illex ""x"", y",2019,NA,"Peru","CHN",1', '"gadus",NA,1.5,"","NA",2']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("overwrite").text(path)
    rows = {r.record_id: r for r in read_production_csv(spark, path).collect()}
    assert rows[1].sciname == 'illex "x", y' and rows[1].live_weight_t is None and rows[1].year == 2019
    assert rows[2].year is None and rows[2].eez is None and rows[2].country_iso3_alpha is None
    assert rows[2].live_weight_t == 1.5


def test_end_to_end_runs_store_what_the_single_jobs_return(spark, small_dir):
    root = _scratch(spark, "runs")
    counts = {r[0]: r[1] for r in jobs.distant_water_run(spark, small_dir, root).collect()}
    for name in ("catch_by_flag_species_year", "flow_edges", "zone_flow_edges", "faceted_series", "landings_by_year"):
        want = getattr(jobs, name)(spark, small_dir)
        got = spark.read.parquet(f"{root}/distant_water/reports/{name}")
        assert counts[name] == got.count()
        assert differences(got.select(*want.columns).collect(), want.collect()) == []
    jobs.ingest_audit_run(spark, small_dir, root)
    want = jobs.catch_outside_trade(spark, small_dir)
    assert differences(spark.read.parquet(f"{root}/ingest_audit/catch_outside_trade").collect(), want.collect()) == []
