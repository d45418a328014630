"""The allocation worked through on a handful of rows, and its invariants on samples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from catchflow.operators import allocation, countries
from matching import differences
from catchflow.plans import reports
from catchflow.plans.jobs import Pipeline

# Made-up country table and catch and trade rows for the worked example.
COUNTRIES = [
    ("CHN", "China", "china"),
    ("GBR", "United Kingdom", "united kingdom"),
    ("ESP", "Spain", "spain"),
    ("PER", "Peru", "peru"),
    ("CHL", "Chile", "chile"),
    ("MDG", "Madagascar", "madagascar"),
]
CATCH = [
    (1, 2019, "CHN", "illex", "China", 15.0),
    (2, 2019, "CHN", "illex", "China", 10.0),
    (3, 2019, "CHN", "illex", "United Kingdom", 50.0),
    (4, 2019, "CHN", "illex", "High Seas", 25.0),
    (5, 2019, "ESP", "prionace", "Spain", 0.0),
    (6, 2019, "PER", "dosidicus", "Peru", 40.0),
    (7, 2019, "PER", "dosidicus", "Chile", None),
    (8, 2019, None, "katsuwonus", "Madagascar", 0.0625),
]
TRADE = [
    (2019, "CHN", "CHN", "USA", "illex", "30743", "marine", "capture", 80.0),
    (2019, "CHN", "THA", "JPN", "illex", "230120", "marine", "capture", 8.0),
    (2019, "ESP", "ESP", "BRA", "prionace", "30281", "marine", "capture", 5.0),
    (2019, "PER", "PER", "CHN", "dosidicus", "230120", "marine", "capture", 7.0),
    (2019, None, "THA", "FRA", "katsuwonus", "160414", "marine", "capture", 3.0),
    (2018, "CHN", "CHN", "USA", "illex", "230120", "marine", "capture", 9.0),
    (2019, "CHN", "CHN", "USA", "illex", "30743", "marine", "aquaculture", 100.0),
]
CATCH_SCHEMA = "record_id long, year int, country_iso3_alpha string, sciname string, eez string, live_weight_t double"
TRADE_SCHEMA = (
    "year int, source_country_iso3c string, exporter_iso3c string, importer_iso3c string, sciname string, "
    "hs6 string, habitat string, method string, live_weight_t double"
)


@pytest.fixture(scope="module")
def worked(spark):
    country_table = spark.createDataFrame(COUNTRIES, "iso3 string, name string, pattern string")
    catch = spark.createDataFrame(CATCH, CATCH_SCHEMA)
    trade = spark.createDataFrame(TRADE, TRADE_SCHEMA)
    totals = allocation.label_totals(catch)
    dictionary = countries.zone_dictionary(totals, country_table)
    clean = allocation.clean_production(totals, dictionary)
    shares = allocation.zone_shares(clean)
    eligible = allocation.marine_capture(trade)
    allocated = allocation.allocate_trade(eligible, shares)
    unmatched = allocation.unmatched_trade(eligible, shares)
    return {"clean": clean, "shares": shares, "eligible": eligible, "allocated": allocated, "unmatched": unmatched}


def test_clean_production_and_shares(worked):
    shares = {(r.prod_iso3, r.sciname, r.zone_iso3): r.prop_by_catch_eez for r in worked["shares"].collect()}
    assert shares[("CHN", "illex", "CHN")] == pytest.approx(0.25)
    assert shares[("CHN", "illex", "GBR")] == pytest.approx(0.5)
    assert shares[("CHN", "illex", None)] == pytest.approx(0.25)
    assert shares[("ESP", "prionace", "ESP")] is None
    assert shares[("PER", "dosidicus", "PER")] is None
    assert shares[("PER", "dosidicus", "CHL")] is None
    assert shares[(None, "katsuwonus", "MDG")] == pytest.approx(1.0)
    dwf = {(r.prod_iso3, r.zone_iso3): r.dwf for r in worked["clean"].collect()}
    assert dwf[("CHN", "CHN")] == "domestic" and dwf[("CHN", None)] == "foreign"
    assert dwf[(None, "MDG")] == "foreign"


def test_allocation_rows_and_mass(worked):
    rows = worked["allocated"].collect()
    assert len(rows) == 11
    allocated = sum(r.live_weight_t for r in rows if r.live_weight_t is not None)
    assert allocated == pytest.approx(91.0)
    unallocated = worked["unmatched"].agg(F.sum("live_weight_t")).first()[0]
    assert unallocated == pytest.approx(9.0)


def test_reports_on_worked_example(worked):
    terms = allocation.balance_terms(worked["eligible"], worked["shares"])
    balance = reports.mass_balance(terms, "CHN", 2019).first()
    assert balance.difference_t == pytest.approx(0.0)
    per = reports.mass_balance(terms, "PER", 2019).first()
    assert per.difference_t is None
    none = reports.mass_balance(terms, "XXX", 2019).first()
    assert (none.original_t, none.allocated_t, none.allocated_rows, none.unallocated_t) == (0.0, 0.0, 0, 0.0)
    top = reports.top_foreign_species(worked["allocated"], ["CHN"], 2019).collect()
    assert [(r.sciname, r.live_weight_t, r.place) for r in top] == [("illex", pytest.approx(66.0), 1)]
    by_year = {(r.year, r.food_or_fmfo): r.live_weight_t for r in
               reports.fishmeal_by_year(allocation.with_product_tag(worked["allocated"])).collect()}
    assert by_year[(2018, "fishmeal")] == 0.0
    assert by_year[(2019, "fishmeal")] == pytest.approx(8.0)
    assert by_year[(2019, "nonfishmeal")] == pytest.approx(83.0)
    zones = reports.top_fishmeal_zones(allocation.fishmeal_flows(worked["allocated"]), n=2).collect()
    assert sorted((r.source_country_iso3c or "", r.live_weight_t) for r in zones) == [
        ("", pytest.approx(2.0)), ("CHN", pytest.approx(2.0)), ("GBR", pytest.approx(4.0))]


@pytest.fixture(scope="module")
def sample(spark, odd_dir):
    return Pipeline(spark, odd_dir)


def test_shares_sum_to_one_or_are_all_missing(sample):
    groups = sample.shares.groupBy("year", "prod_iso3", "sciname").agg(
        F.count("prop_by_catch_eez").alias("n"), F.count(F.lit(1)).alias("rows"),
        F.sum("prop_by_catch_eez").alias("total"),
    ).collect()
    for g in groups:
        assert g.n == 0 or (g.n == g.rows and math.isclose(g.total, 1.0, rel_tol=1e-9))


def test_allocation_conserves_rows_and_tonnes(sample):
    eligible = sample.eligible
    fanout = allocation.allocation_fanout(eligible, sample.shares).collect()
    assert sum(r.n_trade_rows for r in fanout) == eligible.count()
    expected_rows = sum(max(r.k, 1) * r.n_trade_rows for r in fanout)
    assert sample.allocated.count() == expected_rows
    balance = reports.mass_balance_by_flag_year(sample.balance_terms).collect()
    for r in balance:
        if r.original_t is not None and r.allocated_t is not None:
            assert abs(r.difference_t) <= 1e-6 * abs(r.original_t) + 1e-6


def test_resolution_keeps_every_catch_row(sample):
    assert sample.resolved.count() == sample.catch.count()


def test_shuffle_join_matches_broadcast_join(sample):
    # A zero row limit forces the shuffle join that large share tables take.
    eligible = sample.eligible
    shuffled = allocation.share_lookup(sample.shares, max_rows=0)
    assert not shuffled.fits and sample.share_lookup.fits
    pairs = [
        (allocation.allocate_trade(eligible, shuffled), sample.allocated),
        (allocation.unmatched_trade(eligible, shuffled), sample.unmatched),
        (allocation.allocation_fanout(eligible, shuffled), allocation.allocation_fanout(eligible, sample.share_lookup)),
        (allocation.allocated_totals(eligible, shuffled, ["importer_iso3c"], strict=True),
         sample.totals(["importer_iso3c"], strict=True)),
    ]
    for got, want in pairs:
        assert differences(got.collect(), want.collect()) == []
    plan = shuffled_plan(allocation.allocate_trade(eligible, shuffled))
    assert "Join" in plan and "sequence(" not in plan


def shuffled_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
