"""Checks of single records on small rows, and the rows that they set aside."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from catchflow import schemas
from catchflow.plans import country_balances, jobs, record_checks
from matching import differences

CLEAN = "year int, prod_iso3 string, sciname string, zone_iso3 string, live_weight_t double, dwf string"


def _trade(spark, *rows):
    """Trade of (year, flag, species, product, weight) from ESP to FRA."""
    return spark.createDataFrame(
        [(y, flag, "ESP", "FRA", species, hs6, "marine", "capture", t) for y, flag, species, hs6, t in rows], schemas.TRADE)


def test_the_first_cause_that_holds_is_named(spark):
    clean = spark.createDataFrame([(2019, "CHN", " Gadus Morhua", "NOR", None, "foreign"),
                                   (None, "PER", "gadus morhua", "PER", 0.0, "domestic")], CLEAN)
    unmatched = _trade(spark, (2019, None, "gadus morhua", None, 1.0), (2019, "CHN", "gadus morhua", None, 1.0),
                       (2019, "CHN", "gadus morhua", None, None), (None, "PER", "Gadus morhua ", None, 1.0),
                       (2019, "PER", "gadus morhua", None, 1.0), (2019, "ESP", "gadus morhua", None, 1.0),
                       (2019, "ESP", "mola mola", None, 1.0))
    found = {(r.year, r.source_country_iso3c, r.sciname): (r.cause, r.n_rows, r.trade_t)
             for r in record_checks.unmatched_trade_causes(unmatched, clean).collect()}
    assert found == {
        (2019, None, "gadus morhua"): ("missing_key", 1, 1.0),
        (2019, "CHN", "gadus morhua"): ("spelling", 2, 1.0),
        (None, "PER", "Gadus morhua "): ("spelling", 1, 1.0),
        (2019, "PER", "gadus morhua"): ("other_year", 1, 1.0),
        (2019, "ESP", "gadus morhua"): ("fleet_never_caught", 1, 1.0),
        (2019, "ESP", "mola mola"): ("species_never_caught", 1, 1.0),
    }


def test_products_are_compared_with_and_without_their_leading_zero(spark):
    taxa = spark.createDataFrame([("030342", "HS12", "thunnus"), ("160414", None, None)], schemas.TAXA_LOOKUP)
    trade = _trade(spark, (2019, "ESP", "thunnus", "30342", 1.0), (2019, "ESP", "gadus", "30342", 1.0),
                   (2019, "ESP", "gadus", "030342", 2.0), (2019, "ESP", "gadus", "160414", None),
                   (2019, "ESP", "gadus", "999999", 1.0), (2019, "ESP", None, "999999", 1.0))
    result = record_checks.product_species_check(record_checks.impossible_products(trade, taxa))
    assert sorted(map(tuple, result.collect())) == [
        ("030342", "gadus", "species_not_listed", 2, 3.0), ("160414", "gadus", "species_not_listed", 1, 0.0),
        ("999999", "gadus", "unknown_code", 1, 1.0)]


@pytest.mark.parametrize("copies", [1, 2, 3, 4, 9])
def test_surplus_trade_is_written_out_in_blocks(spark, monkeypatch, copies):
    monkeypatch.setattr(record_checks, "COPY_BLOCK", 3)
    trade = _trade(spark, *[(2019, None, "gadus", "030342", 1.5)] * copies)
    surplus = record_checks.surplus_records(trade, record_checks.repeated_contents(trade))
    assert surplus.collect() == trade.collect()[1:]


def test_surplus_catch_keeps_the_smallest_record_id(spark):
    rows = [(1, 2019, "ESP", None, "Chile", 1.0), (2, 2019, "ESP", None, "Chile", 1.0), (3, 2019, "ESP", None, "Chile", None),
            (5, 2019, "ESP", None, "Chile", None), (4, 2019, "ESP", None, "Chile", None)]
    catch = spark.createDataFrame(rows, schemas.CATCH)
    surplus = record_checks.surplus_records(catch, record_checks.repeated_contents(catch))
    assert sorted(r.record_id for r in surplus.collect()) == [2, 4, 5]


def test_stored_surplus_records_are_those_counted(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="surplus-")
    counted = jobs.double_count_audit(spark, odd_dir, folder).groupBy("source").agg(F.sum("surplus_rows")).collect()
    assert {"catch", "trade"} == {name for name, _ in counted}
    for name, rows in counted:
        assert rows and spark.read.parquet(f"{folder}/surplus_{name}").count() == rows


def test_retained_fish_adds_up_to_the_landings(spark, small_dir):
    p = jobs.Pipeline(spark, small_dir)
    flows = country_balances.consumption_flows(p.clean, p.totals(jobs.FLOW_COLUMNS))
    sums = flows.groupBy("year", "sciname", "zone_iso3").agg(
        F.sum("retained_t").alias("kept"), F.sum("landed_t").alias("landed"), F.sum("imported_t").alias("moved"))
    off = F.abs(F.col("kept") - F.col("landed")) > 1e-5 * (1 + F.col("landed") + F.col("moved"))
    assert flows.where("exported_t > 0").count() and not sums.where(off).count()


def test_whole_contents_are_held_only_where_a_hash_occurs_again(spark):
    rows = spark.createDataFrame([(1, 2019, 1.0), (2, 2019, 1.0), (3, None, None), (4, None, None), (5, 2020, 1.0)],
                                 "record_id int, year int, live_weight_t double")
    repeated = record_checks.repeated_contents(rows)
    assert {(r.year, r.live_weight_t, r.copies, r.kept_id) for r in repeated.collect()} == {(2019, 1.0, 2, 1), (None, None, 2, 3)}
    plan = repeated._jdf.queryExecution().optimizedPlan().toString()
    # Plans are printed from the last step to the first.
    assert plan.index("Aggregate") < plan.index("LeftSemi")


def test_flows_summed_by_one_country_equal_those_by_pairs(spark, small_dir, monkeypatch):
    p, summed, totals = jobs.Pipeline(spark, small_dir), [], jobs.Pipeline.totals
    want = country_balances.consumption_flows(p.clean, p.totals(jobs.FLOW_COLUMNS))
    monkeypatch.setattr(jobs.Pipeline, "totals", lambda self, by=(), strict=False: summed.append(list(by)) or totals(self, by, strict))
    got = jobs.consumption_flows(spark, small_dir)
    assert summed == [["importer_iso3c"], ["exporter_iso3c"]]
    assert not differences([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()])
