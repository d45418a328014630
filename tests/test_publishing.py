"""Stored allocated trade is weighed against its origin before it is released."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from catchflow.operators import allocation
from catchflow.plans import jobs
from catchflow.session import shared_folder


@pytest.fixture
def lossy(monkeypatch):
    """Makes allocation lose half of the Spanish trade of 2018 and double that of 2016."""
    whole = allocation.allocate_trade

    def allocate(*args, **options):
        rows = whole(*args, **options)
        lost = (F.col("source_country_iso3c") == "ESP") & (F.col("year") == 2018) & (F.xxhash64("exporter_iso3c") % 2 == 0)
        kept = rows.where(~F.coalesce(lost, F.lit(False)))
        return kept.withColumn("_times", F.explode(F.when(F.col("year") == 2016, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1))))).drop("_times")

    def use():
        monkeypatch.setattr(allocation, "allocate_trade", allocate)
    return use


def test_years_that_do_not_balance_keep_their_earlier_release(spark, small_dir, lossy):
    out = os.path.join(shared_folder(spark), "tests", "publishing")
    first = jobs.publish_allocated_trade(spark, small_dir, out).collect()
    assert all(r.published and r.difference_t == 0 for r in first)
    released = f"{out}/allocated_trade_released"
    before = {r.year: r["count"] for r in spark.read.parquet(released).groupBy("year").count().collect()}
    lossy()
    second = {r.year: r for r in jobs.publish_allocated_trade(spark, small_dir, out).collect()}
    assert {y for y, r in second.items() if not r.published} == {2016, 2018}
    assert second[2018].difference_t < 0 < second[2016].difference_t
    assert {r.year: r["count"] for r in spark.read.parquet(released).groupBy("year").count().collect()} == before


def test_the_whole_run_reports_lost_rows(spark, small_dir, lossy):
    lossy()
    out = os.path.join(shared_folder(spark), "tests", "lossy_run")
    gaps = {r.output: r.difference_t for r in jobs.distant_water_run(spark, small_dir, out).collect()}
    assert gaps["allocated_trade"] > 0 and gaps["flow_edges"] is None


def test_stored_rows_are_released_without_moving_them(spark, small_dir, monkeypatch):
    write, gathered = jobs.write_by_year, {}

    def recorded(df, path, *args, **options):
        gathered[os.path.basename(path)] = options.get("gathered", False)
        write(df, path, *args, **options)

    monkeypatch.setattr(jobs, "write_by_year", recorded)
    jobs.publish_allocated_trade(spark, small_dir, os.path.join(shared_folder(spark), "tests", "unmoved"))
    assert gathered == {"allocated_trade_candidate": True, "allocated_trade_released": True}
